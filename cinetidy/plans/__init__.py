"""Table pipelines and catalogue reports.

Each report exists twice: as a function over DataFrames (for composition) and as a
job ``name(spark, data_dir)`` that reads the raw tables from ``data_dir`` (one Parquet
file per table, named after the table) and returns a lazy DataFrame.
"""
