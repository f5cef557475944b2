"""Jobs: each function takes ``(spark, tables_dir)``, reads the landed tables there and
returns the result DataFrame. ``tables_dir`` holds one ``<table>.parquet`` per table."""
