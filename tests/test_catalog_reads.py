import pytest
from pyspark.sql import functions as F

from fretscope import schemas
from fretscope.operators import catalog
from fretscope.sources.tables import read_table, create_small_df
from tests.helpers import (
    get_final_plan,
    collect_by_key,
    record,
    collect_rows,
    make_uuid,
)


@pytest.fixture
def records(spark):
    """Records with ids 1 to 4, oldest to newest. The timestamp strings sort in reverse; 2 and 3 are the same instant."""
    timestamps = [
        "2025-01-02T08:00:00+09:00",
        "2025-01-02T00:00:00",
        "2025-01-02T00:00:00+00:00",
        "2025-01-01T20:00:00-05:00",
    ]
    rows = [
        record(id=i, internal_id=make_uuid(i), source_id=f"s{i}", ingested_at=ts)
        for i, ts in enumerate(timestamps, start=1)
    ]
    return create_small_df(spark, rows, schemas.CATALOG)


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ({}, {1: 4, 2: 3, 3: 2, 4: 1}),
        ({"limit": 2, "offset": -3}, {1: 4, 2: 3}),
        ({"limit": 2, "offset": 1}, {2: 3, 3: 2}),
        ({"limit": 10**6, "offset": 3}, {4: 1}),
        ({"limit": -1, "offset": 2}, {3: 2, 4: 1}),
        ({"limit": 0}, {}),
        ({"offset": 9}, {}),
        ({"label": "electric"}, {}),
    ],
)
def test_pagination_orders_by_parsed_timestamp(
    records, as_on_a_cluster, arguments, expected
):
    assert (
        collect_by_key(catalog.page(records, **arguments), "position", "id") == expected
    )


def test_deep_pagination_ranks_only_overlapping_days(spark, monkeypatch):
    df = spark.range(3000).selectExpr(
        "id", "date_add('2025-01-01', int(id div 100)) || 'T00:00:00' AS ingested_at"
    )
    number_in_order = catalog.number_in_order
    row_counts = []

    def number_in_order_spy(candidates_df, *args, **kwargs):
        row_counts.append(candidates_df.count())
        return number_in_order(candidates_df, *args, **kwargs)

    monkeypatch.setattr(catalog, "number_in_order", number_in_order_spy)
    page = catalog.page(df, limit=50, offset=1980)
    assert collect_by_key(page, "position", "id") == {
        position: 3000 - position for position in range(1981, 2031)
    }
    assert row_counts == [200]


def test_point_lookups(records):
    assert list(
        collect_by_key(
            catalog.record_by_internal_id(records, make_uuid(2).upper()), "id"
        )
    ) == [2]
    assert list(
        collect_by_key(catalog.record_by_source_id(records, "REDDIT", "s3"), "id")
    ) == [3]
    assert catalog.record_by_source_id(records, "MYSELF", "s3").isEmpty()
    with pytest.raises(ValueError, match="source must be one of"):
        catalog.filter_catalog(records, source="reddit")


def test_batch_lookup_returns_one_row_per_request(spark, records):
    duplicated_df = records.union(records.withColumn("id", F.col("id") + 10))
    keys = [
        {"internal_id": make_uuid(2).upper(), "source": "REDDIT", "source_id": "s3"}
    ] * 2 + [{"source": "REDDIT"}]
    requests = create_small_df(
        spark,
        [{"request_id": i} | row for i, row in enumerate(keys)],
        schemas.CATALOG_REQUESTS,
    )
    assert collect_by_key(
        catalog.look_up_internal_ids(duplicated_df, requests), "request_id", "id"
    ) == {0: 2, 1: 2, 2: None}
    assert collect_by_key(
        catalog.look_up_source_ids(duplicated_df, requests), "request_id", "id"
    ) == {0: 3, 1: 3, 2: None}


def test_small_page_uses_top_k_with_filter_pushdown(spark, data_dir):
    plan = get_final_plan(
        catalog.page(
            read_table(spark, data_dir, "image_catalog"), "REDDIT", limit=5, offset=5
        ).select("id")
    )
    assert "TakeOrderedAndProject(limit=10" in plan and "EqualTo(source,REDDIT)" in plan


def test_empty_catalog_returns_zero_counts(spark):
    empty_df = create_small_df(spark, [], schemas.CATALOG)
    assert [
        row["n_images"] for row in collect_rows(catalog.counts_by_filter(empty_df))
    ] == [0] * 15
    balance = collect_by_key(
        catalog.class_balance(empty_df),
        "label",
        "n_images",
        "n_distinct",
        "share",
        "shortfall",
    )
    assert balance == {"acoustic": (0, 0, None, 250), "electric": (0, 0, None, 250)}
