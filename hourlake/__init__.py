"""Export an ad server's request log to an hourly Parquet lake, with maintenance and reporting."""
