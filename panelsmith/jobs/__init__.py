"""Jobs that publish tables.

Each job takes a Spark session, the landing directory and an output directory. It publishes a
release to the output directory and returns its main table as persisted. If no output directory is
given, the release is written to a new directory under ``spark.checkpoint.dir``.
"""
