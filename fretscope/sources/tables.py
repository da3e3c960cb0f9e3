"""Read the Parquet tables in a data directory."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fretscope import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read {data_dir}/{name}.parquet using its schema from `schemas.TABLES`."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", schemas.TABLES[name])


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Arrow passes them to the JVM, so no Python worker is needed."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
