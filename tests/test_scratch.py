"""Tests for checkpoint cleanup."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from fretscope import schemas, scratch
from fretscope.plans.catalog import Catalog
from fretscope.scratch import (
    checkpoint,
    new_scratch_path,
    temporary_checkpoints,
    run_checkpointed_stages,
)
from fretscope.session import run_concurrently
from fretscope.sources.tables import create_small_df
from fretscope.streaming.catalog import insert_records
from fretscope.streaming.inboxes import read_parquet_stream
from tests.helpers import collect_by_key, record


@pytest.fixture
def n_checkpoints(tmp_path, monkeypatch):
    """Isolate the shared folder for this test and return a function that counts its checkpoints."""
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: f"{tmp_path}/shared")
    return lambda: len(list(tmp_path.glob("shared/checkpoint-*")))


def test_temporary_checkpoints_removes_only_checkpoints_in_its_scope(
    spark, n_checkpoints
):
    df = spark.range(3)
    existing_df = checkpoint(df)
    with temporary_checkpoints(spark), ThreadPoolExecutor(1) as executor:
        outer_df = checkpoint(df)
        scratch_path = new_scratch_path(spark, "work")
        df.write.parquet(scratch_path)
        with temporary_checkpoints(spark):
            run_concurrently(spark, lambda: checkpoint(df), lambda: checkpoint(df))
            other_thread_df = executor.submit(checkpoint, df).result()
            assert n_checkpoints() == 5
        assert n_checkpoints() == outer_df.count() == 3
    assert n_checkpoints() == 2
    assert (
        existing_df.count()
        == other_thread_df.count()
        == spark.read.parquet(scratch_path).count()
        == 3
    )


def test_stages_remove_intermediate_checkpoints(spark, n_checkpoints):
    def double_ids(df):
        checkpoint_counts.append(n_checkpoints())
        return checkpoint(df).select((2 * F.col("id")).alias("id"))

    checkpoint_counts = []
    result_df = run_checkpointed_stages(spark.range(3), [double_ids] * 4)
    assert checkpoint_counts == [0, 1, 1, 1] and n_checkpoints() == 1
    assert sorted(row.id for row in result_df.collect()) == [0, 16, 32]


def test_failed_stage_keeps_only_input_checkpoint(spark, tmp_path, n_checkpoints):
    input_df = checkpoint(spark.range(3))
    with pytest.raises(Exception, match="broken stage"):
        run_checkpointed_stages(
            input_df,
            [
                checkpoint,
                lambda df: df.filter(F.raise_error("broken stage").cast("boolean")),
            ],
        )
    assert (
        len({file.parent for file in tmp_path.glob("shared/checkpoint-*/part-*")}) == 1
        and input_df.count() == 3
    )


def test_stream_removes_micro_batch_checkpoints(spark, tmp_path, n_checkpoints):
    catalog = Catalog(spark, f"{tmp_path}/catalog")
    input_dir = f"{tmp_path}/inbox"
    for seq in (1, 2):
        create_small_df(spark, [record(seq=seq)], schemas.CATALOG_INSERTS).write.mode(
            "append"
        ).parquet(input_dir)
        insert_records(
            read_parquet_stream(spark, input_dir, schemas.CATALOG_INSERTS), catalog
        ).awaitTermination()
        assert n_checkpoints() == 0
    assert collect_by_key(catalog.read_with_origin(), "id", "seq") == {1: 1, 2: 2}
