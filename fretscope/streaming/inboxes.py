"""File-based streaming sources. The jobs also accept any other stream with the required columns, such as Kafka."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fretscope.operators.files import FILE_VERSION_COLUMNS
from fretscope.operators.joins import not_in
from fretscope.scratch import checkpoint, checkpoint_and_count
from fretscope.sources import filesystem
from fretscope.sources.tables import read_parquet

# Copied files keep their modification time, and by default Spark would ignore files more than a week old.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_parquet_stream(
    spark: SparkSession, inbox_path: str, schema: StructType
) -> DataFrame:
    """Return a stream of the rows of the Parquet files added at any depth under `inbox_path`."""
    return (
        spark.readStream.schema(schema)
        .options(**_FILE_SOURCE_OPTIONS)
        .parquet(inbox_path)
    )


def stream_file_listing(listing_df: DataFrame, inbox_path: str) -> DataFrame:
    """Append the listing's new or modified entries to `inbox_path`, and return a stream of all entries stored there.

    Spark's own file source would skip empty files and names that start with a dot or an underscore, like _DSC1.jpg.
    """
    spark = listing_df.sparkSession
    filesystem.make_folder(spark, inbox_path)
    existing_df = read_parquet(spark, inbox_path, listing_df.schema)
    new_df, n_new = checkpoint_and_count(
        not_in(checkpoint(listing_df), existing_df, FILE_VERSION_COLUMNS)
    )
    if n_new:
        new_df.write.mode("append").parquet(inbox_path)
    return read_parquet_stream(spark, inbox_path, listing_df.schema)
