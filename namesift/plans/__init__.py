"""Built-in jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory contains the Parquet tables defined in ``namesift.sources.tables``. Jobs that
write files use a new directory under ``spark.checkpoint.dir`` unless ``output`` is given.

If a job's result can be expressed in SQL, a constant next to the job holds a DuckDB reference
query. These queries favour clarity over scalability, and the tests compare the jobs against them.
"""
