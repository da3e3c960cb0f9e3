"""Test queries against hand-computed results on small synthetic datasets with ties, nulls and edge cases."""

import hashlib
import math
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pytest import approx

from fretscope import schemas
from fretscope.queries import catalog, collection, datasets, evaluation, events, scoring
from tests.helpers import at, event, record, collect_rows, make_uuid
from tests.pictures import file_row

A, E = "acoustic", "electric"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns tuples sorted by their string values."""

    def run_query(query, *columns: str, **tables: list[dict]) -> list[tuple]:
        for name, rows in tables.items():
            table = pa.Table.from_pylist(rows, to_arrow_schema(schemas.TABLES[name]))
            pq.write_table(table, tmp_path / f"{name}.parquet")
        rows = collect_rows(query(spark, str(tmp_path)).select(*columns or "*"))
        return sorted(
            (tuple(row.values()) for row in rows), key=lambda row: list(map(str, row))
        )

    return run_query


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def make_class_probabilities(
    acoustic: float, electric: float, not_guitar: float = 0.0
) -> dict:
    return {
        "all_class_probabilities": {A: acoustic, E: electric, "not_guitar": not_guitar}
    }


def make_run_outputs(*rows: tuple) -> list[dict]:
    columns = ("run_id", "epoch", "split", "image_id", "logits")
    return [
        dict(zip(columns, row), output_id=output_id)
        for output_id, row in enumerate(rows)
    ]


def test_catalog_scan(run):
    records = [
        record(
            id=1,
            ingested_at="2025-01-02T00:00:00.000001+09:00",
            original_filename=" B.JPG",
            license="",
        ),
        record(
            id=2, ingested_at="2025-01-02T00:00:00.000000", source="MYSELF", width=-1
        ),
    ]
    columns = "id", "acquired_at", "ingested_iso", "raw_path", "license", "width"
    acquired_at = datetime(2025, 1, 1, tzinfo=UTC)
    assert run(catalog.catalog_scan, *columns, image_catalog=records) == [
        (
            1,
            acquired_at,
            "2025-01-01T15:00:00.000001+00:00",
            "raw/reddit/acoustic/ B.JPG",
            "",
            4,
        ),
        (
            2,
            acquired_at,
            "2025-01-02T00:00:00+00:00",
            "raw/myself/acoustic/a.jpg",
            None,
            -1,
        ),
    ]


def test_catalog_growth_daily(run):
    records = [
        record(id=1, ingested_at="2025-01-01T14:59:59"),
        record(id=2, ingested_at="2025-01-01T15:00:00", filesize_bytes=-30),
        record(id=3, ingested_at="2025-01-02T23:59:59+09:00"),
        record(id=4, ingested_at="2025-01-04T00:00:00+09:00", label=E),
    ]
    assert run(catalog.catalog_growth_daily, image_catalog=records) == [
        (A, date(2025, 1, 1), 1, 100, 1),
        (A, date(2025, 1, 2), 2, 70, 3),
        (E, date(2025, 1, 4), 1, 100, 1),
    ]


def test_catalog_duplicate_content(run):
    records = [
        record(id=1, image_hash="h", ingested_at="2025-01-01T01:00:00"),
        record(id=2, image_hash="h", ingested_at="2025-01-01T09:00:00+09:00"),
        record(id=3, image_hash="h", ingested_at="2025-01-01T00:00:00", label=E),
        *[
            record(id=i, image_hash=image_hash)
            for i, image_hash in enumerate(["H", None, None, "g", "g"], 4)
        ],
    ]
    assert run(catalog.catalog_duplicate_content, image_catalog=records) == [
        (1, "h", 3, 2, False, True),
        (2, "h", 3, 2, True, True),
        (3, "h", 3, 2, False, True),
        (7, "g", 2, 7, True, False),
        (8, "g", 2, 7, False, False),
    ]


def test_catalog_file_reconcile(run):
    cases = [
        ("raw/a", 1, sha256(b"x")),
        ("raw/a", 1, None),
        ("raw/a", 2, None),
        ("raw/a", 1, "h"),
        ("raw/A", 1, None),
    ]
    records = [
        record(id=i, path=path, filesize_bytes=size, image_hash=h)
        for i, (path, size, h) in enumerate(cases)
    ]
    files = [
        file_row(path)
        for path in ("raw/a", "raw/deep/er/b.txt", "curated/c", "rawish/d")
    ]
    assert run(
        catalog.catalog_file_reconcile,
        image_catalog=[*records, record(id=9)],
        image_files=files,
    ) == [
        ("raw/A", 4, "missing"),
        ("raw/a", 0, "ok"),
        ("raw/a", 1, "ok"),
        ("raw/a", 2, "changed"),
        ("raw/a", 3, "changed"),
        ("raw/deep/er/b.txt", None, "uncatalogued"),
    ]


def test_init_data_layout(run):
    paths = [
        "curated/acoustic/.a",
        "curated/acoustic/b",
        "curated/acoustic/c/d",
        "curated/Acoustic/e",
    ]
    rows = run(
        collection.init_data_layout,
        image_files=[file_row(path, b"abc") for path in paths],
    )
    assert rows[:2] == [
        ("curated/acoustic", "curated", 2, 6),
        ("curated/electric", "curated", 0, 0),
    ]
    assert [row[1:] for row in rows[2:]] == [("raw", 0, 0)] * 8 + [("splits", 0, 0)] * 6


def test_layout_scan(run):
    unmatched_fields = (False, None, None, None, None)
    expected = [
        ("a", "a", *unmatched_fields),
        ("curated/electric/.b", ".b", True, "curated", None, None, E),
        ("raw/Reddit/acoustic/c", "c", *unmatched_fields),
        ("raw/reddit/acoustic/d", "d", True, "raw", "reddit", None, A),
        ("splits/val/acoustic/e", "e", True, "splits", None, "val", A),
        ("splits/val/acoustic/f/g", "g", *unmatched_fields),
    ]
    assert (
        run(collection.layout_scan, image_files=[file_row(row[0]) for row in expected])
        == expected
    )


def test_source_id_collisions(run):
    files = [
        file_row("raw/unsplash/electric/x-abcdefghijk-unsplash.jpg", b"1"),
        file_row("raw/unsplash/acoustic/y-abcdefghijk-unsplash.png", b""),
        file_row("raw/unsplash/acoustic/abcdefghijk.PNG", b"1"),
        file_row("raw/unsplash/acoustic/abcdefghijk.txt"),
        file_row("raw/reddit/acoustic/abcdefghijk.png"),
    ]
    assert run(collection.source_id_collisions, image_files=files) == [
        ("UNSPLASH", "abcdefghijk", 3, 2, 2, "raw/unsplash/acoustic/abcdefghijk.PNG")
    ]


def test_split_folder_audit(run):
    folders = {
        b"fine": ["curated/electric", "splits/val/acoustic", "splits/val/acoustic"],
        b"leaked": [
            "curated/acoustic",
            "splits/train/acoustic",
            "splits/test/acoustic",
        ],
        b"torn": [
            "splits/val/acoustic",
            "splits/val/electric",
            "curated/acoustic/deeper",
        ],
        b"unused": ["curated/acoustic", "curated/electric"],
    }
    files = [
        file_row(f"{folder}/{content}{i}", content)
        for content in folders
        for i, folder in enumerate(folders[content])
    ]
    assert run(collection.split_folder_audit, image_files=files) == sorted(
        [
            (sha256(b"leaked"), 1, 0, 1, True, False, False),
            (sha256(b"torn"), 0, 2, 0, False, True, True),
        ]
    )


def test_split_balance(run):
    rows = [
        ("u", A, "train"),
        ("u", A, "train"),
        (None, A, "train"),
        ("u", A, "val"),
        ("w", "Electric", "val"),
    ]
    manifests = [
        dict(zip(("image_url", "label", "split"), row), dataset_version="v")
        for row in rows
    ]
    assert run(datasets.split_balance, split_manifests=manifests) == [
        ("v", A, "test", 0, 0, 0.0),
        ("v", A, "train", 3, 1, 0.75),
        ("v", A, "val", 1, 1, 0.25),
        *[("v", E, split, 0, 0, None) for split in ("test", "train", "val")],
    ]


def test_batch_predict(run):
    head = {
        "model_version": "h",
        "input_kind": "features",
        "fc_weight": [1.0] * 64 + [0.0] * 64,
        "fc_bias": [0.0, 1.0],
    }
    vectors = [
        [0.0] * 64,
        [1 / 64] * 64,
        [0.0] * 63,
        [math.nan] * 64,
        [None] * 64,
        None,
    ]
    features = [
        {"image_id": image_id, "features": vector}
        for image_id, vector in enumerate(vectors)
    ]
    weights = [head, head | {"model_version": "p", "input_kind": "pixels"}]
    assert run(
        scoring.batch_predict, image_features=features, model_weights=weights
    ) == [
        (0, "h", 0.2689, 0.7311, E, 0.7311),
        (1, "h", 0.5, 0.5, A, 0.5),
        *[(image_id, "h", None, None, None, None) for image_id in range(2, 6)],
    ]


def test_scores_to_rows(run):
    assert run(
        events.scores_to_rows,
        inference_events=[event(1, **make_class_probabilities(0.2, 0.9))] * 2,
    ) == [
        (make_uuid(1), A, 0.2, True),
        (make_uuid(1), E, 0.9, False),
        (make_uuid(1), "not_guitar", 0.0, False),
    ]


def test_event_consistency_audit(run):
    rows = [
        event(1, **make_class_probabilities(0.9, 0.1005)),
        event(2, **make_class_probabilities(0.9, 0.102)),
        event(3, confidence_score=0.2, **make_class_probabilities(0.2, 0.2, 0.6)),
        event(
            4,
            confidence_score=0.5,
            predicted_class=E,
            **make_class_probabilities(0.5, 0.5),
        ),
        event(5, confidence_score=0.900001),
    ]
    assert run(events.event_consistency_audit, inference_events=rows * 2) == [
        (make_uuid(2), "beta", True, False, False),
        (make_uuid(4), "beta", False, True, False),
        (make_uuid(5), "beta", False, False, True),
    ]


def test_event_metrics_by_field(run):
    second_event = event(
        2,
        image_format="png",
        input_method=None,
        confidence_score=0.5,
        inference_latency_ms=2.5,
    )
    first_metrics = (1, 0.9, 12.5, 12.5)
    second_metrics = (1, 0.5, 2.5, 2.5)
    combined_metrics = (2, approx(0.7), 7.5, 12.5)
    assert run(
        events.event_metrics_by_field,
        inference_events=[event(1), event(1), second_event],
    ) == [
        ("image_format", "PNG", *first_metrics),
        ("image_format", "png", *second_metrics),
        ("input_method", "unknown", *second_metrics),
        ("input_method", "upload", *first_metrics),
        ("model_version", "beta", *combined_metrics),
        ("num_channels", "3", *combined_metrics),
        ("predicted_class", A, *combined_metrics),
    ]


def test_frequent_images(run):
    rows = [
        event(0, image_hash="twice"),
        event(1, image_hash="twice"),
        *map(event, range(2, 400)),
        *[event(2)] * 50,
    ]
    assert run(events.frequent_images, inference_events=rows) == [("twice", 2, 0.005)]


def test_model_version_agreement(run):
    predictions = [
        ("B", "x", 1, A),
        ("B", "x", 0, E),
        ("a", "x", 0, A),
        ("a", "x", 0, E),
    ]
    predictions += [("B", "y", 0, E), ("a", "y", 0, E), ("c", "z", 0, A)]
    rows = [
        event(
            i,
            at(days=day),
            model_version=version,
            image_hash=image_hash,
            predicted_class=predicted_class,
        )
        for i, (version, image_hash, day, predicted_class) in enumerate(predictions)
    ]
    assert run(events.model_version_agreement, inference_events=rows * 2) == [
        ("B", "a", 2, 1, 0, 0.5)
    ]


def test_confidence_drift_weekly(run):
    rows = [
        event(1, at(microseconds=-1), confidence_score=1.0),
        event(2, at(days=0), confidence_score=0.9, predicted_class=E),
        event(3, at(days=13), confidence_score=0.5),
    ]
    assert run(events.confidence_drift_weekly, inference_events=rows * 2) == [
        ("beta", date(2025, 2, 24), 1, 0.0, 0.0),
        ("beta", date(2025, 3, 3), 1, 1.0, 0.0),
        ("beta", date(2025, 3, 10), 1, 0.0, approx(2 * (1.5 - 0.5) / 6 * math.log(3))),
    ]


LABELLED_RECORDS = [
    record(id=i, image_hash="aaefcc"[i], label=label)
    for i, label in enumerate([A, A, E, E, A, E])
]
EVALUATION_EVENTS = [
    event(i, image_hash=image_hash, confidence_score=confidence)
    for i, (image_hash, confidence) in enumerate(
        zip("aeefcu", [1.0, 0.9, 0.5, 0.9, 0.99, 0.99])
    )
]


def test_confidence_calibration(run):
    assert run(
        evaluation.confidence_calibration,
        inference_events=EVALUATION_EVENTS * 2,
        image_catalog=LABELLED_RECORDS,
    ) == [
        ("beta", 5, 1, 0.25, 0.5, 0.0),
        ("beta", 9, 3, 0.75, approx(2.8 / 3), approx(1 / 3)),
    ]


def test_confident_errors(run):
    assert run(
        evaluation.confident_errors,
        inference_events=EVALUATION_EVENTS * 2,
        image_catalog=LABELLED_RECORDS,
    ) == [
        ("beta", 1, "e", 2, E, 0.9, 2),
        ("beta", 2, "f", 3, E, 0.9, 1),
    ]


def test_learning_curves(run):
    rows = make_run_outputs(
        (1, 1, "val", 0, [2.0, 2.0]),
        (1, 1, "val", 2, [3e38, -3e38]),
        (1, 1, "val", 99, [1.0, 0.0]),
        (1, 1, "val", 0, [math.inf, 0.0]),
        (1, 2, "val", 0, [1.0]),
    )
    assert run(
        evaluation.learning_curves, run_outputs=rows * 2, image_catalog=LABELLED_RECORDS
    ) == [
        (1, 1, "val", 2, 2, 0.5, approx((math.log(2) + 15 * math.log(10)) / 2)),
        (1, 2, "val", 0, 1, None, None),
    ]


def test_best_run_per_dataset(run):
    run_specs = [
        ("v", "FAILED"),
        ("v", "FINISHED"),
        ("v", "FINISHED"),
        (None, "FINISHED"),
        ("w", "FINISHED"),
    ]
    runs = [
        {
            "run_id": run_id,
            "dataset_version": version,
            "run_status": status,
            "batch_size": 8 * run_id,
        }
        for run_id, (version, status) in enumerate(run_specs)
    ]
    correct, incorrect = [1.0, 0.0], [0.0, 1.0]
    val_outputs = [
        (0, 1, correct),
        (1, 1, incorrect),
        (1, 2, correct),
        (1, 3, correct),
        (2, 1, correct),
        (3, 1, correct),
        (4, 1, incorrect),
    ]
    test_outputs = [(1, 2, "test", 0, incorrect), (1, 3, "test", 0, correct)]
    rows = make_run_outputs(
        *[(run_id, epoch, "val", 0, logits) for run_id, epoch, logits in val_outputs],
        *test_outputs,
    )
    assert run(
        evaluation.best_run_per_dataset,
        training_runs=runs,
        run_outputs=rows,
        image_catalog=LABELLED_RECORDS,
    ) == [
        ("v", 1, 2, None, 8, 1.0, 0.0),
        ("w", 4, 1, None, 32, 0.0, None),
    ]
