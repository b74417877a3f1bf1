"""quarry: breath-test, LibSVM, bitmap and word-stream jobs on Spark.

The package is organised by role:

- ``functions``: column expressions (splitting, number parsing, codebooks, hashing, vectors);
- ``sources``: readers and writers for tables, text folders and raw line formats;
- ``operators``: DataFrame-to-DataFrame jobs and ``pyspark.ml`` model wrappers;
- ``plans``: end-to-end jobs that read a folder of tables and return one DataFrame;
- ``streaming``: Structured Streaming jobs for line streams.
"""

__version__ = "0.1.0"
