"""Preparing text corpora for language-model training: cleaning, deduplication, mixing, packing.

Each module holds one operator that works on any DataFrame with the named columns;
``quarry.llm.queries`` applies the operators to the tables of a data folder.
"""
