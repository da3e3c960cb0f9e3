"""Incremental catalog updates. The catalog serves as the state: each batch is checked against committed records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fretscope.domain import IMAGE_EXTENSIONS, RAW_FOLDERS
from fretscope.operators import files
from fretscope.plans.catalog import Catalog
from fretscope.scratch import checkpoint
from fretscope.sources.folders import FolderTree
from fretscope.streaming.core import start
from fretscope.streaming.inboxes import stream_file_listing


def insert_records(
    offered: DataFrame, catalog: Catalog, every: str | None = None
) -> StreamingQuery:
    """Merge records that arrive in `seq` order. Replaying a batch is idempotent, even for records without a key."""
    return start(
        offered, catalog.insert_batch, f"{catalog.path}/checkpoints/records", every
    )


def ingest_files(tree: FolderTree, catalog: Catalog) -> StreamingQuery:
    """Catalog the raw images added since the last call, and quarantine the unreadable ones.

    The stream carries only the file listing. Content is read by the tasks that extract the metadata, and files deleted
    since they were listed are skipped.
    """

    def commit(batch: DataFrame, token: str) -> None:
        metadata_df = checkpoint(
            files.file_facts(tree.with_content(tree.as_they_are_now(batch)))
        )
        catalog.add_files(files.with_source_and_label(metadata_df), token)

    stream = stream_file_listing(
        tree.list_files(*RAW_FOLDERS, extensions=IMAGE_EXTENSIONS),
        f"{catalog.path}/arrivals",
    )
    return start(stream, commit, f"{catalog.path}/checkpoints/files")
