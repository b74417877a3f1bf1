"""End-to-end jobs: each reads the tables of a data folder and returns one DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds one ``<table>.parquet`` per table.
Jobs that must write (text folders, quarantines, stream sinks) write under the session's
``spark.checkpoint.dir``.
"""
