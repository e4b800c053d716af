"""Jobs over the line tables and shared tables, and their query entry points.

Each job is a function from DataFrames to a DataFrame; the functions
taking ``(spark, folder)`` load the Parquet tables found in that folder
and run one job over them in full.
"""
