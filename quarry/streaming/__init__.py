"""Structured Streaming jobs over line streams (tables, folders or sockets)."""
