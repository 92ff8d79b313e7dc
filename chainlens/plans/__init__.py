"""Named analytical jobs. Each takes ``(spark, root)``, ``root`` being the folder
that holds the tables as ``<name>.parquet``, and returns a DataFrame."""
