"""Streaming classification of submitted images."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fretscope.models.networks import ImageModel
from fretscope.operators import submissions
from fretscope.sources.store import Table
from fretscope.streaming.core import append_batch, deduplicate_stream, start


def score_submissions(
    submitted: DataFrame, model: ImageModel, output: str, every: str | None = None
) -> StreamingQuery:
    """Append each submission once to {output}/predictions, and to {output}/events or {output}/quarantine.

    Images are scored where they are read, so only scores are shuffled and only ids are kept as state. Events and
    quarantine are made from the committed predictions, which keeps them the same if a batch is replayed.
    """
    predictions_table, quarantine_table, events_table = (
        Table(submitted.sparkSession, f"{output}/{name}")
        for name in ("predictions", "quarantine", "events")
    )

    def commit(batch: DataFrame, token: str) -> None:
        committed_df = append_batch(predictions_table, batch, token)
        quarantine_table.append(submissions.get_rejected_inputs(committed_df), token)
        events_table.append(submissions.build_valid_events(committed_df), token)

    predictions_df = deduplicate_stream(
        submissions.predictions(submitted, model), ["submission_id"]
    )
    return start(predictions_df, commit, f"{output}/checkpoints/predictions", every)
