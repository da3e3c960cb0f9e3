import weakref
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from fretscope.llm.worker_memory import (
    get_stage_cache,
    kept_for_stage,
    use_small_batches,
)


def test_cached_result_is_reused_within_stage_and_evicted_by_next_stage(monkeypatch):
    def mock_task_context(stage_id: int) -> None:
        monkeypatch.setattr(
            TaskContext, "get", lambda: SimpleNamespace(stageId=lambda: stage_id)
        )

    cached_zeros = kept_for_stage(np.zeros)
    mock_task_context(stage_id=1)
    result_ref = weakref.ref(cached_zeros(3))
    mock_task_context(stage_id=1)
    assert cached_zeros(3) is result_ref() and len(cached_zeros(4)) == 4
    mock_task_context(stage_id=2)
    get_stage_cache()
    assert result_ref() is None


def test_limits_batch_size_without_overriding_user_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.parquet.columnarReaderBatchSize"
    session.conf.set(config_key, "77")
    use_small_batches(session)
    texts_df = session.range(0, 100, 1, 1).selectExpr("repeat('x', 100000)")
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    assert max(batch_sizes_df.collect()).n < 25 and session.conf.get(config_key) == "77"
