"""Source scans: every table is read from Parquet with its explicit schema.

``data_dir`` holds one ``<name>.parquet`` per table. Column pruning and
predicate pushdown reach the Parquet scan because each job selects only the
columns it needs and filters before it joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sendlist.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table by its role name, with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def table_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet file ``path``, or the files that arrive in the folder ``path``, as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark streams folders; as a pattern, the path may name a single file too.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).transactions``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
