"""Complete jobs. Each public job takes ``(spark, data_dir)``, where ``data_dir``
holds the landed tables as ``<name>.parquet``, and returns a DataFrame."""
