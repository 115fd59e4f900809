"""Operators that prepare text corpora for language-model training.

Each module holds one operator and, at its end, the job that applies it to a
whole table. Operators take DataFrames and column names; jobs take
``(spark, data_dir)``, where ``data_dir`` holds one Parquet table per name.
"""
