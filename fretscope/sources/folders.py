"""Access image files as (path, length, modified_at, content) rows, from a directory tree or a packed table.

Spark's binaryFile source skips names that start with a dot or an underscore and holds the entire listing in one
process. Here the listing is distributed across tasks, and a file's content is read only by the task that needs it.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from fretscope import schemas
from fretscope.functions import paths
from fretscope.operators.joins import broadcast_if_small, prefilter_by_keys
from fretscope.operators.shaping import repartition_if_small
from fretscope.scratch import checkpoint, checkpoint_and_count
from fretscope.session import get_parallelism
from fretscope.shipping import ship_java, ship_package
from fretscope.sources import filesystem
from fretscope.sources.taskfiles import STAGING_FOLDER, FileEntry, TaskFileSystem

_LISTING_SCHEMA = schemas.struct(
    path=schemas.STRING,
    length=schemas.LONG,
    modified_at=schemas.TIMESTAMP,
    is_folder=schemas.BOOLEAN,
)
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 32 * 1024 * 1024

# Target input size per task, which limits recomputation when an executor is lost.
_BYTES_PER_TASK = 256 * 1024 * 1024

# A transform that replaces the `content` column with a small derived result.
FileTransform = Callable[[DataFrame], DataFrame]


class FolderTree:
    """A data root on storage that is accessible from every executor."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.is_mounted = self.root.startswith("file:")
        ship_package(spark.sparkContext)

    def make_folders(self, folders: Iterable[str]) -> None:
        for folder in folders:
            filesystem.make_folder(self.spark, f"{self.root}/{folder}")

    def list_files(
        self,
        *folders: str,
        extensions: Sequence[str] | None = None,
        recursive: bool = False,
    ) -> DataFrame:
        """List (path, length, modified_at) of the files in `folders` (default: the root), including hidden files.

        `extensions` are case-insensitive and the dot is optional. None matches all files; an empty list matches none.
        A missing directory is treated as empty. Recursive listing is breadth-first, with each level's directories
        distributed across all tasks.
        """
        folder_rows = sorted({(folder.strip("/"),) for folder in folders or [""]})
        # A DataFrame created this way has no size estimate. A small one could trigger a broadcast of the full listing.
        levels = [self.entries(self.spark.createDataFrame(folder_rows, "path string"))]
        while recursive:
            levels[-1], n_folders = checkpoint_and_count(levels[-1], F.col("is_folder"))
            if not n_folders:
                break
            levels.append(
                self.entries(
                    levels[-1]
                    .where("is_folder")
                    .repartition(get_parallelism(self.spark), "path")
                )
            )
        files = reduce(DataFrame.union, levels).where("NOT is_folder")
        filtered_df = files.where(
            paths.has_extension(paths.file_name("path"), extensions)
        )
        filtered_df = filtered_df.repartition(get_parallelism(self.spark), "path")
        return (self._measured(filtered_df) if self.is_mounted else filtered_df).drop(
            "is_folder"
        )

    def entries(self, folders: DataFrame) -> DataFrame:
        """List (path, length, modified_at, is_folder) of the direct children of each `path` in `folders`.

        No task holds a full directory listing in memory: remote listings are paginated, and mounted file systems
        stream their names. On a mount, length and modified_at would need a stat call per file, so they are left null.
        """
        root = self.root
        folders = folders.select("path").where(
            paths.file_name("path") != STAGING_FOLDER
        )
        if not self.is_mounted:
            class_loader = ship_java(
                self.spark.sparkContext, __package__, "FolderPages.java"
            )
            lister = class_loader.loadClass("fretscope.FolderPages").newInstance()
            listing = DataFrame(
                lister.entries(
                    folders._jdf, root, self.spark._jsc.hadoopConfiguration()
                ),
                self.spark,
            )
            return listing.selectExpr(
                "path",
                "length",
                "timestamp_millis(modified_millis) AS modified_at",
                "is_folder",
            )

        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs = TaskFileSystem(root)
            folder_paths = (
                folder for batch in batches for folder in batch["path"].to_pylist()
            )
            yield from _to_record_batches(
                chain.from_iterable(map(fs.entries, folder_paths))
            )

        return folders.mapInArrow(list_entries, _LISTING_SCHEMA)

    def as_they_are_now(self, listing: DataFrame) -> DataFrame:
        """Refresh length and modified_at in an earlier listing, dropping files that no longer exist."""
        return self._measured(listing).drop("is_folder")

    def read_files(
        self, *folders: str, extensions: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the files directly under `folders`, including their content."""
        return self.with_content(self.list_files(*folders, extensions=extensions))

    def read_all(self) -> DataFrame:
        """Read all files recursively, including their content."""
        return self.with_content(self.list_files(recursive=True))

    def with_content(self, rows: DataFrame) -> DataFrame:
        """Add a `content` column with the bytes of each `path`. The total `length` determines the partition count."""
        root, observation = self.root, Observation()
        rows = checkpoint(rows.observe(observation, F.sum("length").alias("total")))
        n_tasks = max(
            get_parallelism(self.spark),
            (observation.get["total"] or 0) // _BYTES_PER_TASK,
        )

        def read_contents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs = TaskFileSystem(root)
            for batch in batches:
                contents, n_bytes = [], 0
                for end, path in enumerate(batch["path"].to_pylist(), start=1):
                    contents.append(fs.read(path))
                    n_bytes += len(contents[-1])
                    if n_bytes >= _BYTES_PER_BATCH or end == len(batch):
                        yield batch[end - len(contents) : end].append_column(
                            "content", pa.array(contents, pa.binary())
                        )
                        contents, n_bytes = [], 0

        schema = StructType([*rows.schema, StructField("content", schemas.BINARY)])
        return rows.repartition(n_tasks, "path").mapInArrow(read_contents, schema)

    def map_content(
        self, rows: DataFrame, folders: Sequence[str], digest: FileTransform
    ) -> DataFrame:
        """Add the columns `digest` derives from each file in `rows` (path, length), all directly under `folders`."""
        return digest(self.with_content(rows))

    def copy_files(
        self, rows: DataFrame, folders: Sequence[str] | None, target: "FolderTree"
    ) -> None:
        """Copy the files in `rows` (path, length, new_path) to `target`. `folders` optionally lists their directories."""
        target.write_files(
            self.with_content(rows).selectExpr("new_path AS path", "content")
        )

    def write_files(self, files: DataFrame) -> None:
        """Write rows of (path, content and optionally modified_at) as files. Existing files are never overwritten."""
        self.written(files).write.format("noop").mode("append").save()

    def written(self, files: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return `path` and `passthrough_cols`. Evaluating a row writes its file, as in `write_files`."""
        root = self.root
        file_cols = ["path", "content", "modified_at"]
        output_cols = ["path", *passthrough_cols]

        def write_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs = TaskFileSystem(root)
            for batch in batches:
                for row in batch.select(file_cols).to_pylist():
                    fs.create(**row)
                yield batch.select(output_cols)

        modified_at = (
            F.unix_micros("modified_at")
            if "modified_at" in files.columns
            else F.lit(None).cast("long")
        )
        rows = files.select(*output_cols, "content", modified_at.alias("modified_at"))
        return rows.mapInArrow(write_batches, rows.select(*output_cols).schema)

    def _measured(self, files: DataFrame) -> DataFrame:
        """Stat each `path` in `files` and return entries with length and modified_at, skipping missing files."""
        root = self.root

        def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_paths = (
                path for batch in batches for path in batch["path"].to_pylist()
            )
            yield from _to_record_batches(TaskFileSystem(root).measured(file_paths))

        return files.select("path").mapInArrow(stat_files, _LISTING_SCHEMA)


def _to_record_batches(entries: Iterable[FileEntry]) -> Iterator[pa.RecordBatch]:
    for batch in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.record_batch(
            [list(column) for column in zip(*batch)],
            schema=to_arrow_schema(_LISTING_SCHEMA),
        )


@dataclass
class PackedFiles:
    """A data root packed into a `schemas.IMAGE_FILES` table, which is faster for large numbers of small files."""

    files: DataFrame

    def read_files(
        self, *folders: str, extensions: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the files directly under `folders`, including their content."""
        return repartition_if_small(self.select(folders, extensions))

    def read_all(self) -> DataFrame:
        return repartition_if_small(self.files)

    def map_content(
        self, rows: DataFrame, folders: Sequence[str], digest: FileTransform
    ) -> DataFrame:
        """See `FolderTree.map_content`. Applies `digest` before the join to avoid shuffling file content."""
        return rows.join(
            digest(
                prefilter_by_keys(
                    self.read_files(*folders).select("path", "content"), rows, ["path"]
                )
            ),
            "path",
        )

    def copy_files(
        self, rows: DataFrame, folders: Sequence[str] | None, target: FolderTree
    ) -> None:
        """See `FolderTree.copy_files`. If `rows` is too large to broadcast, the content of `folders` is shuffled once."""
        path_mapping = broadcast_if_small(rows.select("path", "new_path"))
        files = self.read_all() if folders is None else self.read_files(*folders)
        contents = prefilter_by_keys(
            files.select("path", "content"), path_mapping, ["path"]
        )
        target.write_files(
            contents.join(path_mapping, "path").selectExpr(
                "new_path AS path", "content"
            )
        )

    def unpack(self, root: str) -> FolderTree:
        """Extract the files into a directory tree under `root`."""
        tree = FolderTree(self.files.sparkSession, root)
        tree.write_files(repartition_if_small(self.files))
        return tree

    def select(
        self, folders: Sequence[str], extensions: Sequence[str] | None = None
    ) -> DataFrame:
        """Filter the table to the files directly under `folders`."""
        return self.files.where(
            paths.is_direct_child("path", folders)
            & paths.has_extension(paths.file_name("path"), extensions)
        )


FileSource = FolderTree | PackedFiles
