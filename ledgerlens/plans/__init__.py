"""Report jobs: each ``(spark, data_dir)`` function reads the tables and composes operators."""
