"""Built-in jobs that run on a folder of Parquet tables.

Each job takes a Spark session and the folder path, and returns a DataFrame. Jobs that also write
files take an `output` path, which defaults to a location under `spark.checkpoint.dir`. Jobs that
can be expressed in plain SQL have a reference query in `sql/`, and the tests compare the results.
"""
