"""Tests for catalog storage: I/O cost per request type, and read consistency with interleaved inserts."""

import random
import shutil
from collections import Counter
from itertools import takewhile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fretscope import schemas
from fretscope.operators import catalog as reads
from fretscope.plans.catalog import Catalog
from fretscope.queries import catalog as queries
from fretscope.sources.buckets import BucketedTable, BucketSizing
from fretscope.sources.store import Table
from fretscope.sources.tables import create_small_df
from tests.helpers import (
    at,
    collect_by_key,
    record,
    collect_rows,
    scans,
    read_stored_rows,
    make_uuid,
)
from tests.sequential import (
    answer_requests_sequentially,
    apply_changes_sequentially,
    get_invalid_seqs,
)

N_RECORDS = 8000
SIZING = BucketSizing(bucket_rows=1001, group_rows=50)
RECORD_COLUMNS = (
    "id",
    "seq",
    "source",
    "source_id",
    "label",
    "image_url",
    "original_filename",
)


def make_numbered_record(i: int) -> dict:
    """Build record i, ingested 30 * i minutes after the base time, with scrambled keys and one of 3 UTC offsets."""
    hours, offset = [(0, ""), (9, "+09:00"), (-5, "-05:00")][i % 3]
    key = i * 7919 % 100_003
    timestamp = at(minutes=30 * i, hours=hours).strftime("%Y-%m-%dT%H:%M:%S") + offset
    label = "electric" if i % 4 else "acoustic"
    return record(
        id=i,
        internal_id=make_uuid(key),
        source_id=f"s{key}" if i % 10 else None,
        ingested_at=timestamp,
        label=label,
    )


INITIAL_RECORDS = [make_numbered_record(i) for i in range(1, N_RECORDS + 1)]


@pytest.fixture(scope="module")
def imported(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("imported") / "catalog"
    Catalog(
        spark,
        str(path),
        create_small_df(spark, INITIAL_RECORDS, schemas.CATALOG),
        SIZING,
    ).version()
    return path


@pytest.fixture
def catalog(spark, imported, tmp_path, settings) -> Catalog:
    """A copy of the imported catalog: 8 buckets of about 20 row groups each."""
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
        }
    )
    return Catalog(
        spark,
        str(shutil.copytree(imported, tmp_path / "the owner's catalog")),
        sizing=SIZING,
    )


def list_data_files(catalog: Catalog) -> set[Path]:
    return {
        file
        for name in ("records", "source_ids")
        for file in Path(catalog.path, name).rglob("*.parquet")
    }


def make_requests_df(spark, *rows: dict):
    return create_small_df(
        spark,
        [{"request_id": i} | row for i, row in enumerate(rows)],
        schemas.CATALOG_REQUESTS,
    )


def test_batch_insert_joins_stored_keys_without_shuffling_them(
    spark, catalog, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "11",
        }
    )
    inserts = [
        record(
            seq=i,
            internal_id=make_numbered_record(7700 + i)["internal_id"].upper(),
            source_id=make_numbered_record(17 * i)["source_id"],
        )
        for i in range(900)
    ]
    batch_df = create_small_df(spark, inserts, schemas.CATALOG_INSERTS)
    file_scans = scans(catalog.version().key_holders(batch_df))
    assert len(file_scans) == 2
    for scan in file_scans:
        below_join = list(takewhile(lambda node: "Join" not in node, scan.above))
        assert "Bucketed: true" in scan.description and below_join != scan.above
        assert (
            not any("Exchange" in node for node in below_join)
            and "original_filename" not in scan.description
        )

    expected_receipts, expected_records = apply_changes_sequentially(
        INITIAL_RECORDS, inserts
    )
    assert (
        collect_by_key(catalog.insert_batch(batch_df).receipts, "seq", "outcome", "id")
        == expected_receipts
    )
    assert (
        collect_by_key(Catalog(spark, catalog.path).read_with_origin(), "id", "seq")
        == expected_records
    )
    assert not spark.catalog.listTables()


def test_point_lookup_reads_single_row_group(spark, catalog):
    assert (
        sum(pq.ParquetFile(file).num_row_groups for file in list_data_files(catalog))
        > 300
    )
    target = make_numbered_record(4321)
    version = catalog.version()
    for table, key in (
        (version.records, "internal_id"),
        (version.source_ids, "source_id"),
    ):
        (hit_scan,) = scans(table.read().filter(F.col(key) == target[key]))
        assert 0 < hit_scan.n_rows <= SIZING.group_rows
        # These keys sort between stored keys, so only a Bloom filter can rule them out.
        missing_keys = [
            {key: make_numbered_record(i)[key] + "x"} for i in range(1, 400, 10)
        ]
        (miss_scan,) = scans(table.matching(make_requests_df(spark, *missing_keys)))
        assert miss_scan.n_rows <= SIZING.group_rows
        assert len(table.matching(make_requests_df(spark, target)).inputFiles()) == 1
    result = catalog.get_by_internal_id(target["internal_id"].upper())
    assert result == tuple(map(target.get, schemas.CATALOG.names))
    assert catalog.get_by_source_id("REDDIT", target["source_id"]).id == 4321
    assert catalog.get_by_source_id("MYSELF", target["source_id"]) is None


def test_batch_lookup_of_mostly_new_keys_skips_most_row_groups(spark, tmp_path):
    df = spark.range(0, 20_000, 1, 2).selectExpr(
        "id", "string(id * 7919 % 100003) AS name"
    )
    sizing = BucketSizing(bucket_rows=3000, group_rows=25)
    table = BucketedTable(
        spark, tmp_path.as_uri(), df.schema, "name", "id", sizing
    ).changed(df, 20_000)
    existing_df = df.filter("id % 1000 = 7")
    new_df = df.filter("id < 600").withColumn("name", F.concat("name", F.lit("x")))
    matched_df = table.matching(
        existing_df.union(new_df)
        .union(existing_df)
        .union(df.limit(1).selectExpr("id", "NULL"))
    )
    file_scans = scans(matched_df)
    assert sum(scan.n_rows for scan in file_scans) < 20_000 / 10
    assert sum(scan.n_files for scan in file_scans) < table.n_buckets + len(file_scans)
    assert collect_by_key(matched_df, "id", "name") == collect_by_key(
        existing_df, "id", "name"
    )


def test_single_insert_or_delete_writes_one_bucket_per_key(spark, catalog):
    files_before = list_data_files(catalog)
    catalog.insert_strict(
        create_small_df(
            spark, [record(seq=1, source_id="new")], schemas.CATALOG_INSERTS
        )
    )
    assert [
        pq.read_metadata(file).num_rows
        for file in list_data_files(catalog) - files_before
    ] == [1, 1]

    files_before, to_delete = list_data_files(catalog), make_numbered_record(77)
    assert collect_by_key(
        catalog.delete(make_requests_df(spark, to_delete)), "request_id", "id"
    ) == {0: 77}
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in list_data_files(catalog) - files_before
    ]
    assert len(row_counts) == 2 and max(row_counts) < N_RECORDS / 6

    reopened = Catalog(spark, catalog.path)
    assert set(collect_by_key(reopened.read(), "id")) == set(
        range(1, N_RECORDS + 2)
    ) - {77}
    indexed = collect_by_key(
        reopened.version().source_ids.read(), "id", "internal_id", "source_id"
    )
    assert indexed == collect_by_key(
        reopened.read().dropna(subset="source_id"), "id", "internal_id", "source_id"
    )
    assert (
        reopened.count(),
        reopened.count(label="acoustic"),
        reopened.count("MYSELF"),
    ) == (N_RECORDS, 2001, 0)


def test_delete_failing_before_commit_leaves_catalog_unchanged(
    spark, catalog, monkeypatch
):
    deletes = make_requests_df(spark, make_numbered_record(1), make_numbered_record(2))
    files_before = list_data_files(catalog)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Table, "replace")
        catalog.delete(deletes, "tidy")
    assert (
        list_data_files(catalog) > files_before
        and Catalog(spark, catalog.path).read().count() == N_RECORDS
    )
    for _ in range(2):
        assert collect_by_key(catalog.delete(deletes, "tidy"), "request_id", "id") == {
            0: 1,
            1: 2,
        }
    assert (
        catalog.count() == N_RECORDS - 2
        and catalog.read(before="tidy").count() == N_RECORDS
    )


@pytest.mark.parametrize(
    ("label", "limit", "offset"),
    [(None, 60, 0), ("acoustic", 30, 500), (None, 100, 5000)],
)
def test_page_bounds_are_pushed_down_to_scan(
    catalog, monkeypatch, label, limit, offset
):
    captured_dfs = []
    number_in_order = reads.number_in_order
    monkeypatch.setattr(
        reads,
        "number_in_order",
        lambda df, *args, **kwargs: captured_dfs.append(df)
        or number_in_order(df, *args, **kwargs),
    )
    page = catalog.page(label=label, limit=limit, offset=offset)
    ids = [
        row["id"] for row in reversed(INITIAL_RECORDS) if label in (None, row["label"])
    ]
    expected = {
        position: (i, at(minutes=30 * i))
        for position, i in enumerate(ids[offset : offset + limit], offset + 1)
    }
    assert collect_by_key(page, "position", "id", "ingested_at") == expected
    (scan,) = scans(captured_dfs[0] if captured_dfs else page)
    assert (
        "GreaterThanOrEqual(ingested_micros" in scan.description
        and scan.n_rows < N_RECORDS / 8
    )


def test_appends_are_compacted_and_bucket_count_grows_with_table(spark, tmp_path):
    df = spark.range(0, 240, 1, 1).selectExpr("id", "string(id) AS name")
    table = BucketedTable(
        spark, tmp_path.as_uri(), df.schema, "name", "id", BucketSizing(bucket_rows=20)
    )
    for start in range(0, 240, 20):
        table = table.changed(df.filter(F.col("id").between(start, start + 19)), 20)
        assert len(table.parts) <= 3
    assert table.n_buckets == 16 and set(collect_by_key(table.read(), "id")) == set(
        range(240)
    )
    after_delete = table.changed(df.limit(0), 0, df.filter("id > 0"))
    assert collect_rows(after_delete.matching(df.union(df))) == [{"id": 0, "name": "0"}]


def test_migration_from_plain_table_preserves_records_and_last_id(spark, tmp_path):
    plain_table = Table(
        spark, f"{tmp_path}/records", schemas.CATALOG, partition_by=["source", "label"]
    )
    plain_table.append(
        create_small_df(spark, INITIAL_RECORDS[:4], schemas.CATALOG), mark=9
    )
    catalog = Catalog(spark, str(tmp_path))
    assert catalog.last_id() == 9 and collect_by_key(
        catalog.read(), "id"
    ) == collect_by_key(plain_table.read(), "id")


def expected_responses(matches: dict) -> dict:
    return {
        request_id: (bool(row), *map((row or {}).get, RECORD_COLUMNS))
        for request_id, row in matches.items()
    }


def test_requests_see_point_in_time_state_across_runs(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(5)
    kinds = ["get_by_internal_id", "get_by_source_id", "delete"] * 4 + ["drop", None]

    def make_random_keys() -> dict:
        return {
            "internal_id": rng.choice(
                [
                    None,
                    make_uuid(0),
                    make_uuid(rng.randrange(9)).upper(),
                    make_uuid(rng.randrange(9)),
                ]
            ),
            "source_id": rng.choice([None, "", str(rng.randrange(6))]),
            "source": rng.choice(["REDDIT"] * 5 + ["MYSELF", "reddit"]),
        }

    initial_rows = [
        record(id=2 * i, internal_id=make_uuid(i), source_id=str(i // 2))
        for i in range(1, 6)
    ]
    inserts = [record(seq=2 * i, **make_random_keys()) for i in range(150)]
    requests = [
        {
            "request_id": i,
            "after_seq": rng.randrange(-5, 310),
            "request_kind": rng.choice(kinds),
            **make_random_keys(),
        }
        for i in range(900)
    ]
    invalid_seqs = {row["seq"] for row in inserts if row["source"] == "reddit"}
    expected = expected_responses(
        answer_requests_sequentially(initial_rows, inserts, requests, invalid_seqs)
    )
    assert len({row[1] for row in expected.values()}) > 40

    for run_id, is_first_batch in (("first", True), ("first", True), ("second", False)):
        catalog = Catalog(
            spark, str(tmp_path), create_small_df(spark, initial_rows, schemas.CATALOG)
        )
        batch_rows = [row for row in inserts if (row["seq"] < 150) == is_first_batch]
        batch_df = create_small_df(spark, batch_rows, schemas.CATALOG_INSERTS)
        catalog.serve(
            batch_df,
            make_requests_df(
                spark,
                *[
                    row
                    for row in requests
                    if (row["after_seq"] < 150) == is_first_batch
                ],
            ),
            run_id,
        )
    assert (
        collect_by_key(catalog.answers.read(), "request_id", "found", *RECORD_COLUMNS)
        == expected
    )
    inserted_ids = set(
        collect_by_key(catalog.receipts.read().dropna(subset="id"), "id")
    ) | {row["id"] for row in initial_rows}
    deleted_ids = {
        expected[row["request_id"]][1]
        for row in requests
        if row["request_kind"] == "delete"
    }
    assert set(
        collect_by_key(catalog.read(), "id")
    ) == inserted_ids - deleted_ids and catalog.count() == len(
        inserted_ids - deleted_ids
    )
    assert set(collect_by_key(catalog.invalid_records.read(), "seq")) == invalid_seqs


def test_serving_stored_requests_matches_sequential_reference(spark, data_dir):
    tables = (
        read_stored_rows(data_dir, name)
        for name in ("image_catalog", "catalog_inserts", "catalog_requests")
    )
    expected = expected_responses(
        answer_requests_sequentially(*tables, get_invalid_seqs(data_dir))
    )
    assert (
        collect_by_key(
            queries.serve_catalog_requests(spark, data_dir),
            "request_id",
            "found",
            *RECORD_COLUMNS,
        )
        == expected
    )
    assert min(Counter(row[0] for row in expected.values()).values()) > 20
