"""Tests for catalog inserts, deletes and replays, checked against a sequential reference implementation."""

import random
import re
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretscope import schemas
from fretscope.operators import catalog_changes as changes
from fretscope.operators import unique_keys
from fretscope.plans.catalog import Catalog, InsertRejectedError
from fretscope.queries import catalog as queries
from fretscope.queries.common_sql import UUID_PATTERN
from fretscope.scratch import checkpoint_and_count
from fretscope.sources.store import Table
from fretscope.sources.tables import create_small_df
from tests.helpers import (
    collect_by_key,
    record,
    collect_rows,
    read_stored_rows,
    make_uuid,
)
from tests.sequential import (
    apply_changes_sequentially,
    get_invalid_seqs,
    find_connected_components,
)


@pytest.fixture(autouse=True)
def few_partitions(settings):
    """Reduce the partition count to speed up the tests, since the iterative passes write many tiny tables."""
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "3",
        }
    )


def make_inserts_df(spark, rows):
    return create_small_df(spark, rows, schemas.CATALOG_INSERTS)


def stored(spark, rows):
    return create_small_df(spark, rows, schemas.CATALOG)


def make_requests_df(spark, rows):
    return create_small_df(spark, rows, schemas.CATALOG_REQUESTS)


def make_conflicting_records(seed: int, size: int) -> list[dict]:
    """Generate records with a mix of random, null, upper-case and hot keys."""
    rng = random.Random(seed)
    return [
        record(
            seq=3 * i,
            internal_id=rng.choice(
                [
                    None,
                    make_uuid(rng.randrange(size // 4)).upper(),
                    *[make_uuid(rng.randrange(size // 4))] * 6,
                ]
            ),
            source_id=rng.choice([None, "", "", *[str(rng.randrange(size // 4))] * 4]),
        )
        for i in range(size)
    ]


def make_chained_records(length: int, start: int) -> list[dict]:
    """Generate records that each share one key with the previous record and the other key with the next."""
    return [
        record(
            seq=start + i,
            internal_id=make_uuid(start + i // 2),
            source_id=f"c{start + (i + 1) // 2}",
        )
        for i in range(length)
    ]


def test_skipped_record_does_not_block_later_inserts(spark, tmp_path):
    catalog = Catalog(
        spark,
        str(tmp_path),
        stored(spark, [record(id=7, internal_id=make_uuid(9), source_id="held")]),
    )
    inserts = [
        record(seq=1, internal_id=make_uuid(1), source_id="s1"),
        record(seq=2, internal_id=make_uuid(1).upper(), source_id="s2"),
        record(seq=3, internal_id=make_uuid(2), source_id="s2"),
        record(seq=4, internal_id=make_uuid(3), source_id="s3", label="Electric"),
        record(seq=5, internal_id=make_uuid(3), source_id="held"),
        record(
            seq=6, internal_id=make_uuid(3).upper(), source_id="held", source="MYSELF"
        ),
        record(seq=7),
        record(seq=8),
    ]
    report = catalog.insert_batch(make_inserts_df(spark, inserts))

    assert collect_by_key(report.receipts, "seq", "id") == {
        1: 8,
        2: None,
        3: 9,
        4: None,
        5: None,
        6: 10,
        7: 11,
        8: 12,
    }
    assert (report.inserted, report.skipped, report.invalid) == (5, 2, 1)
    assert collect_by_key(catalog.invalid_records.read(), "seq", "violations") == {
        4: ["label"]
    }
    internal_ids = collect_by_key(
        Catalog(spark, str(tmp_path)).read(), "internal_id", "id"
    )
    assert sorted(internal_ids.values()) == list(range(7, 13))
    assert all(
        re.fullmatch(UUID_PATTERN, internal_id) and internal_id.islower()
        for internal_id in internal_ids
    )


@pytest.mark.parametrize("task_rows", [30, 1000])
def test_resolves_overlapping_conflicts_and_long_chains(
    spark, as_on_a_cluster, task_rows
):
    existing = [
        record(id=i, internal_id=make_uuid(i), source_id=str(i + 5))
        for i in range(1, 4)
    ]
    inserts = (
        make_conflicting_records(1, 200)
        + make_chained_records(101, 1000)
        + make_chained_records(20, 2000)
        + make_chained_records(21, 3000)
    )
    expected, _ = apply_changes_sequentially(existing, inserts)
    outcomes_df = changes.resolve_inserts(
        make_inserts_df(spark, inserts), stored(spark, existing), task_rows
    )
    assert (
        collect_by_key(
            changes.assign_new_ids(outcomes_df, "seq", 3)[0], "seq", "outcome", "id"
        )
        == expected
    )


def test_checkpointed_rows_scale_linearly_with_chain_length(spark, monkeypatch):
    row_counts = []

    def checkpoint_spy(df):
        checkpointed_df, count = checkpoint_and_count(df)
        row_counts.append(count)
        return checkpointed_df

    monkeypatch.setattr(unique_keys, "checkpoint", checkpoint_spy)
    key_exprs = "id div 2 * 2 AS a", "(id + 1) div 2 * 2 - 1 AS b"
    claims_df = spark.range(1, 601).selectExpr(
        "id AS seq", "999L AS held_until", *key_exprs
    )
    partial_dfs = [
        df.select("seq", "accepted")
        for df in unique_keys._resolve_by_component(claims_df, 150)
    ]
    result_df = reduce(DataFrame.union, partial_dfs)
    assert collect_by_key(result_df.dropna(), "seq", "accepted") == {
        seq: seq % 2 == 1 for seq in range(1, 601)
    }
    block_row_counts = row_counts[-12:]
    assert max(block_row_counts) == 150 and max(block_row_counts[2::3]) <= 1


def test_id_assigned_and_deleted_during_replay_is_not_reused(
    spark, tmp_path, monkeypatch
):
    catalog = Catalog(spark, str(tmp_path))
    inserts_df = make_inserts_df(
        spark, [record(seq=seq, internal_id=make_uuid(seq)) for seq in (1, 2)]
    )
    catalog.replay(
        inserts_df,
        make_requests_df(spark, [{"internal_id": make_uuid(2), "after_seq": 2}]),
    )
    catalog.insert_batch(make_inserts_df(spark, [record(seq=3)]))
    assert collect_by_key(catalog.read_with_origin(), "id", "seq") == {1: 1, 3: 3}
    monkeypatch.delattr(Table, "_load")
    assert Catalog(spark, str(tmp_path)).last_id() == 3


@pytest.mark.parametrize(("seed", "task_rows"), [(2, 60), (3, 100_000), (4, 100_000)])
def test_deletes_release_both_unique_keys(spark, as_on_a_cluster, seed, task_rows):
    rng = random.Random(seed)
    existing = [
        record(id=i, internal_id=make_uuid(i), source_id=str(i + 5))
        for i in range(1, 15)
    ]
    inserts = make_conflicting_records(seed, 200)
    deletes = [
        {
            "internal_id": make_uuid(rng.randrange(50)).upper(),
            "after_seq": rng.randrange(-9, 600),
        }
        for _ in range(150)
    ]
    deletes += [{"internal_id": None, "after_seq": 5}, *deletes[:9]]
    expected, final_state = apply_changes_sequentially(existing, inserts, deletes)

    outcomes_df = changes.replay_changes(
        make_inserts_df(spark, inserts),
        make_requests_df(spark, deletes),
        stored(spark, existing),
        task_rows,
    )
    with_ids_df, _ = changes.assign_new_ids(outcomes_df, "seq", 14)
    assert collect_by_key(with_ids_df, "seq", "outcome", "id") == expected
    active_seq_by_id = collect_by_key(
        with_ids_df.filter("id IS NOT NULL AND held_until IS NULL"), "id", "seq"
    )
    assert active_seq_by_id == {
        row_id: seq for row_id, seq in final_state.items() if seq is not None
    }


@pytest.mark.parametrize("task_rows", [20, 1000])
def test_conflict_groups_match_connected_components_for_long_chains(spark, task_rows):
    inserts = (
        make_conflicting_records(5, 80)
        + make_chained_records(300, 1000)
        + make_chained_records(2, 2000)
    )
    groups_df = changes.find_conflict_groups(make_inserts_df(spark, inserts), task_rows)
    assert collect_by_key(
        groups_df, "seq", "group_seq", "group_size"
    ) == find_connected_components(inserts)


def test_record_validation(spark):
    cases = [
        (
            {
                "original_filename": "",
                "width": -1,
                "acquired_at": "2024-02-29T23:59:59.1234567Z",
            },
            [],
        ),
        (
            {"internal_id": make_uuid(1) + "\n", "source": "reddit"},
            ["internal_id", "source"],
        ),
        (
            {
                "acquired_at": "2025-02-29T00:00:00",
                "ingested_at": "2025-01-01 00:00:00",
            },
            ["acquired_at", "ingested_at"],
        ),
        (
            {
                "acquired_at": "2025-01-01T24:00:00",
                "ingested_at": "2025-01-01T00:00:60",
            },
            ["acquired_at", "ingested_at"],
        ),
        (
            {
                "acquired_at": "0000-01-01T00:00:00",
                "ingested_at": "2025-01-01T00:00:00+09:60",
            },
            ["acquired_at", "ingested_at"],
        ),
        (
            dict.fromkeys(["label", "height", "filesize_bytes"]),
            ["filesize_bytes", "height", "label"],
        ),
    ]
    validated_df = changes.validate_records(
        make_inserts_df(
            spark, [record(seq=i, **fields) for i, (fields, _) in enumerate(cases)]
        )
    )
    assert collect_by_key(validated_df, "seq", "violations") == {
        i: expected for i, (_, expected) in enumerate(cases)
    }


def test_strict_insert_is_atomic(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path))
    ids_df = catalog.insert_strict(
        make_inserts_df(
            spark,
            [record(seq=9, source_id="a"), record(seq=4, internal_id=make_uuid(1))],
        )
    )
    assert collect_by_key(ids_df, "seq", "id") == {4: 1, 9: 2}

    conflicting_records = [
        record(seq=1, source_id="new"),
        record(seq=2, source_id="new"),
        record(seq=3, internal_id=make_uuid(1), source_id="a"),
    ]
    with pytest.raises(InsertRejectedError) as exc_info:
        catalog.insert_strict(make_inserts_df(spark, conflicting_records))
    conflicting_ids = collect_by_key(
        exc_info.value.offenders, "seq", "internal_id_holder", "source_id_holder"
    )
    assert conflicting_ids == {1: (None, None), 2: (None, None), 3: (1, 2)}
    assert catalog.read().count() == 2

    result_df = catalog.insert_conflict_free(
        make_inserts_df(
            spark, [*conflicting_records, record(seq=4, label=None), record(seq=5)]
        )
    )
    assert collect_by_key(result_df, "seq", "accepted") == {
        1: True,
        2: True,
        3: False,
        4: False,
        5: True,
    }
    assert (
        collect_by_key(result_df.filter("id IS NOT NULL"), "seq", "id") == {5: 3}
        and catalog.read().count() == 3
    )


def test_delete_reports_each_request_and_ids_are_not_reused(spark, tmp_path):
    existing = [record(id=i, internal_id=make_uuid(i)) for i in (1, 5)]
    catalog = Catalog(spark, str(tmp_path), stored(spark, existing))
    internal_ids = [make_uuid(5).upper(), make_uuid(5), None, " " + make_uuid(1)]
    deletes_df = make_requests_df(
        spark,
        [
            {"request_id": i, "internal_id": internal_id}
            for i, internal_id in enumerate(internal_ids)
        ],
    )

    assert collect_by_key(catalog.delete(deletes_df), "request_id", "id") == {
        0: 5,
        1: None,
        2: None,
        3: None,
    }
    assert collect_rows(catalog.read()) == collect_rows(stored(spark, existing[:1]))
    assert catalog.delete(deletes_df).filter("deleted").isEmpty()
    assert collect_by_key(
        catalog.insert_strict(
            make_inserts_df(spark, [record(seq=1, internal_id=make_uuid(5))])
        ),
        "seq",
        "id",
    ) == {1: 6}


def test_failed_insert_leaves_catalog_unchanged_and_retry_is_idempotent(
    spark, tmp_path
):
    catalog = Catalog(spark, str(tmp_path))
    catalog.insert_batch(make_inserts_df(spark, [record(seq=1)]))
    inserts_df = make_inserts_df(spark, [record(seq=2), record(seq=3)]).repartition(2)
    with pytest.raises(Exception, match="disk full"):
        catalog.insert_batch(
            inserts_df.withColumn(
                "license", F.expr("if(seq = 3, raise_error('disk full'), 'free')")
            ),
            "load",
        )
    assert catalog.read().count() == 1

    for _ in range(2):
        assert collect_by_key(
            catalog.insert_batch(inserts_df, "load").receipts, "seq", "id"
        ) == {2: 2, 3: 3}
    assert catalog.read().count() == 3


def test_stored_inserts_match_reference(spark, data_dir):
    inserts = read_stored_rows(data_dir, "catalog_inserts")
    expected, _ = apply_changes_sequentially(
        read_stored_rows(data_dir, "image_catalog"),
        inserts,
        invalid=get_invalid_seqs(data_dir),
    )
    assert (
        collect_by_key(
            queries.catalog_insert_batch(spark, data_dir), "seq", "outcome", "id"
        )
        == expected
    )

    rejected_seqs = set(
        collect_by_key(
            queries.catalog_insert_strict(spark, data_dir).filter("NOT accepted"), "seq"
        )
    )
    stats_by_batch = collect_by_key(queries.insert_stats(spark, data_dir), "batch_id")
    assert set(stats_by_batch) == {row["batch_id"] for row in inserts}
    for batch_id, row in stats_by_batch.items():
        seqs = [insert["seq"] for insert in inserts if insert["batch_id"] == batch_id]
        counts = {
            outcome: [expected[seq][0] for seq in seqs].count(outcome)
            for outcome in ("inserted", "skipped", "invalid")
        }
        assert row == {
            "batch_id": batch_id,
            "offered": len(seqs),
            **counts,
            "skipped_by_catalog": len(rejected_seqs & set(seqs)),
        }


def test_replay_of_stored_requests_matches_reference(spark, data_dir):
    existing = read_stored_rows(data_dir, "image_catalog")
    inserts = read_stored_rows(data_dir, "catalog_inserts")
    deletes = [
        row
        for row in read_stored_rows(data_dir, "catalog_requests")
        if row["request_kind"] == "delete"
    ]
    _, final_state = apply_changes_sequentially(
        existing, inserts, deletes, get_invalid_seqs(data_dir)
    )
    replayed_by_id = collect_by_key(queries.catalog_replay(spark, data_dir), "id")
    assert {row_id: row["seq"] for row_id, row in replayed_by_id.items()} == final_state

    inserts_by_seq = {row["seq"]: row for row in inserts}
    existing_by_id = {row["id"]: row for row in existing}
    for row_id, row in replayed_by_id.items():
        source_row = (
            existing_by_id[row_id] if row["seq"] is None else inserts_by_seq[row["seq"]]
        )
        assert row["given_internal_id"] == (
            source_row["internal_id"] and source_row["internal_id"].lower()
        )
        assert all(
            row[column] == source_row[column]
            for column in ("source", "source_id", "label")
        )


def test_conflict_groups_of_stored_inserts_match_reference(spark, data_dir):
    invalid_seqs = get_invalid_seqs(data_dir)
    expected = find_connected_components(
        [
            row
            for row in read_stored_rows(data_dir, "catalog_inserts")
            if row["seq"] not in invalid_seqs
        ]
    )
    assert (
        collect_by_key(
            queries.catalog_conflict_groups(spark, data_dir),
            "seq",
            "group_seq",
            "group_size",
        )
        == expected
    )
