"""DataFrame-to-DataFrame jobs and ``pyspark.ml`` model wrappers."""
