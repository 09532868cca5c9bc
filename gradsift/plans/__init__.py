"""Ready-made jobs. Each takes ``(spark, data_dir)``, reads the named parquet tables in
``data_dir`` and returns a DataFrame; nothing is collected to the driver."""
