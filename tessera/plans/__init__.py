"""End-to-end jobs.  Each takes ``(spark, root)``, ``root`` being the folder of
Parquet tables, and returns a DataFrame."""
