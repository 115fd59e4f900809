"""Table access and staging shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sendlist.session import new_work_dir


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so the
    loss of an executor never repeats the work before this point.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
