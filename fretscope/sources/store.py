"""Output tables with atomic commits.

Each write is a plain Spark write to a new `commit=...` directory, and becomes visible once Spark creates the _SUCCESS
marker. Nothing is overwritten or deleted, so a failed run leaves the table unchanged. Concurrent writers are not
supported.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fretscope.operators.joins import not_in
from fretscope.scratch import checkpoint
from fretscope.session import preferring
from fretscope.sources import filesystem
from fretscope.sources.tables import create_small_df

LazyDataFrame = DataFrame | Callable[[], DataFrame]

_UPSERTS_PER_SIZE_CHECK = 8


class Commit(NamedTuple):
    path: str
    number: int
    kind: str
    token: str
    mark: int | None = None


def _active_commits(commits: list[Commit]) -> list[Commit]:
    return commits[
        max(
            (i for i, commit in enumerate(commits) if commit.kind == "replace"),
            default=0,
        ) :
    ]


@dataclass
class Table:
    """A table stored as a directory of commits.

    A write may include an idempotency `token` that identifies its unit of work, such as a micro-batch. If the token is
    already committed, the write is skipped and that commit's rows are returned. `rows` may be a callable, which is not
    invoked in that case. A write may also include a `mark`, an integer stored as commit metadata that can be read
    without scanning any data. For tables with many partitions, `rebalance` writes few files per partition and splits
    skewed partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition_by: Sequence[str] = ()
    rebalance: bool = False
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    _known: list[Commit] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def commits(self, before: str = "") -> list[Commit]:
        """Return the completed commits, oldest first. If `before` is set, stop before the commit with that token."""
        self._known = all_commits = self._brought_up_to_date(self._known)
        return list(
            takewhile(lambda commit: not before or commit.token != before, all_commits)
        )

    def exists(self) -> bool:
        return bool(self.commits())

    def has(self, token: str) -> bool:
        return any(commit.token == token for commit in self.commits())

    def read(self, before: str = "") -> DataFrame:
        """Read the last `replace` commit and every later `append`. See `commits` for `before`."""
        return self._load(_active_commits(self.commits(before))).drop("commit")

    def read_latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key, which gives `append` upsert semantics."""
        newest_first = Window.partitionBy(*keys).orderBy(F.desc("commit"))
        ranked_df = self._load(_active_commits(self.commits())).withColumn(
            "_age", F.row_number().over(newest_first)
        )
        return ranked_df.filter("_age = 1").drop("_age", "commit")

    def read_history(self, before: str = "") -> DataFrame:
        """Read every row ever committed, including replaced rows."""
        return self._load(self.commits(before)).drop("commit")

    def append(
        self, rows: LazyDataFrame, token: str = "", mark: int | None = None
    ) -> DataFrame:
        """Append `rows` and return them as stored."""
        return self._commit("append", rows, token, mark)

    def append_new(
        self, rows: DataFrame, keys: Sequence[str], token: str = ""
    ) -> DataFrame:
        """Append the rows whose key is not already in the table, and return them as stored."""
        self.schema = self.schema or rows.schema
        return self.append(
            lambda: self.absent(rows, keys) if self.exists() else rows, token
        )

    def absent(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the table. `rows` must have unique keys.

        If the key includes the first partition column, its distinct values are collected while `rows` is checkpointed
        and used for partition pruning. Files in other partitions are neither read nor listed.
        """
        if not set(self.partition_by[:1]) & set(keys):
            return not_in(checkpoint(rows), self.read(), keys)
        column = self.partition_by[0]
        observation = Observation()
        rows = checkpoint(
            rows.observe(
                observation, F.collect_set(F.col(column).cast("string")).alias("values")
            )
        )
        return not_in(
            rows,
            self._load_folders(self._partitions(column, observation.get["values"])),
            keys,
        )

    def replace(
        self, rows: LazyDataFrame, token: str = "", mark: int | None = None
    ) -> DataFrame:
        """Replace the table's contents with `rows` and return them as stored. `replace(read())` compacts small commits."""
        return self._commit("replace", rows, token, mark)

    def compact_latest(self, keys: Sequence[str]) -> None:
        """Compact to the latest row per key once the total size of the upserts reaches that of the base commit.

        This limits `read_latest` to scanning about twice the table size, at a constant amortized cost per upserted row.
        """
        base, *upserts = _active_commits(self.commits())
        if upserts and len(upserts) % _UPSERTS_PER_SIZE_CHECK == 0:
            base_size, *upsert_sizes = (
                filesystem.size(self.spark, commit.path) for commit in (base, *upserts)
            )
            if sum(upsert_sizes) >= base_size:
                self.replace(self.read_latest(keys))

    def _brought_up_to_date(self, cached_commits: list[Commit]) -> list[Commit]:
        """Refresh the cached commit list incrementally.

        Commit numbers are contiguous, so a stream checks three markers per micro-batch instead of one per earlier
        batch. A full listing is needed on first use, if the last cached commit is missing, or if more than one commit
        has been added since.
        """
        if cached_commits:
            latest = self._finished(
                filesystem.combine_globs(
                    f"{cached_commits[-1].number + offset:09d}" for offset in range(3)
                )
            )
            if latest[:1] == cached_commits[-1:] and len(latest) < 3:
                return cached_commits[:-1] + latest
        return self._finished("*")

    def _finished(self, number_glob: str) -> list[Commit]:
        commits = []
        for marker in filesystem.matching(
            self.spark, f"{self.path}/commit={number_glob}.*/_SUCCESS"
        ):
            folder = marker.removesuffix("/_SUCCESS")
            number, kind, token, _attempt, *mark = folder.rpartition("commit=")[
                2
            ].split(".")
            commits.append(Commit(folder, int(number), kind, token, *map(int, mark)))
        return commits

    def _partitions(self, column: str, values: list[str]) -> list[str]:
        """List the active partition directories that may hold `values`. Characters Spark escapes become wildcards."""
        value_glob = filesystem.combine_globs(
            {re.sub(r"[^\w-]", "*", value) or "*" for value in values}
        )
        active_paths = {commit.path for commit in _active_commits(self.commits())}
        folders = filesystem.matching(
            self.spark, f"{self.path}/commit=*/{column}={value_glob}"
        )
        return [
            folder for folder in folders if folder.rpartition("/")[0] in active_paths
        ]

    def _load(self, commits: list[Commit]) -> DataFrame:
        """Read the given commits, with a `commit` partition column taken from the directory name."""
        return self._load_folders([commit.path for commit in commits])

    def _load_folders(self, paths: list[str]) -> DataFrame:
        schema = self.schema and StructType([*self.schema]).add("commit", StringType())
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"nothing has been committed to {self.path}")
            return create_small_df(self.spark, [], schema)
        rows = self.spark.read.load(
            paths, self.file_format, schema, basePath=self.path, **self.options
        )
        return rows if schema is None else rows.select(*schema.names)

    def _commit(
        self, kind: str, rows: LazyDataFrame, token: str, mark: int | None
    ) -> DataFrame:
        if not re.fullmatch(r"[A-Za-z0-9_-]*", token):
            raise ValueError(
                f"a token may hold letters, digits, '_' and '-' only: {token!r}"
            )
        commits = self.commits()
        if already_committed := [
            commit for commit in commits if token and commit.token == token
        ]:
            if self.schema is None and isinstance(rows, DataFrame):
                self.schema = rows.schema
            return self._load(already_committed).drop("commit")

        rows = rows if isinstance(rows, DataFrame) else rows()
        self.schema = self.schema or rows.schema
        rows = rows.select(*self.schema.names)
        if self.rebalance:
            rows = rows.hint("rebalance", *self.partition_by)
        number = commits[-1].number + 1 if commits else 1
        folder = (
            f"{self.path}/commit={number:09d}.{kind}.{token}.{uuid.uuid4().hex[:8]}"
        )
        folder += "" if mark is None else f".{mark}"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with preferring(
            rows.sparkSession,
            {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"},
        ):
            writer.save(
                folder,
                self.file_format,
                partitionBy=list(self.partition_by),
                **self.options,
            )
        return self._load([Commit(folder, number, kind, token)]).drop("commit")
