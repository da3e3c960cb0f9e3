"""Write valid and quarantined rows to separate partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretscope.sources.store import Table


def write_by_verdict(validated: DataFrame, path: str) -> DataFrame:
    """Partition rows by `is_valid` into verdict=valid and verdict=quarantined, writing both in one pass and commit."""
    with_verdict = validated.withColumn(
        "verdict", F.expr("if(is_valid, 'valid', 'quarantined')")
    )
    return Table(validated.sparkSession, path, partition_by=["verdict"]).replace(
        with_verdict
    )
