"""End-to-end reports and jobs built from the operators.

Each report has a DataFrame-level form (inputs in, report out) and a
``(spark, data_dir)`` form that reads the tables from a folder of Parquet
files and uses the standard observation period.
"""
