"""Helpers for building test data and comparing results. All default values below are synthetic."""

import json
import math
import uuid
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

START = datetime(2025, 3, 3, tzinfo=UTC)


def at(**offset) -> datetime:
    return START + timedelta(**offset)


def make_uuid(number: int) -> str:
    return str(uuid.UUID(int=0xABCDEF << 96 | number))


def record(**fields) -> dict:
    """Build a valid catalog record, with optional field overrides."""
    return {
        "batch_id": 1,
        "internal_id": None,
        "source": "REDDIT",
        "label": "acoustic",
        "source_id": None,
        "original_filename": "a.jpg",
        "acquired_at": "2025-01-01T00:00:00",
        "ingested_at": "2025-01-02T00:00:00+09:00",
        "width": 4,
        "height": 3,
        "filesize_bytes": 100,
    } | fields


def event(number: int, captured: datetime = START, **fields) -> dict:
    """Build a valid stored event, with optional field overrides."""
    return {
        "event_id": make_uuid(number),
        "image_capture_timestamp": captured,
        "session_id": make_uuid(0),
        "model_version": "beta",
        "image_filename": "2025_03_03__00_00_00",
        "image_hash": f"hash{number}",
        "image_width_px": 4,
        "image_height_px": 3,
        "image_format": "PNG",
        "image_file_size_bytes": 100,
        "num_channels": 3,
        "predicted_class": "acoustic",
        "confidence_score": 0.9,
        "all_class_probabilities": {
            "acoustic": 0.9,
            "electric": 0.1,
            "not_guitar": 0.0,
        },
        "inference_latency_ms": 12.5,
        "input_method": "upload",
        "logged_at": captured,
    } | fields


def message(number: int, without: tuple[str, ...] = (), **fields) -> str:
    """Serialize a valid event as JSON, optionally overriding or omitting fields."""
    payload = event(number) | fields
    excluded_fields = {"input_method", "logged_at", *without}
    return json.dumps(
        {name: value for name, value in payload.items() if name not in excluded_fields},
        default=datetime.isoformat,
    )


def line(log_id: int, text: str | None, **fields) -> dict:
    return {
        "log_id": log_id,
        "received_at": START,
        "ddtags": "env:prod,model_version:beta",
        "message": text,
    } | fields


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each unique key to its full row, a single column's value, or a tuple of values, depending on `columns`."""
    rows = collect_rows(df)
    assert len({row[key] for row in rows}) == len(rows)
    if len(columns) == 1:
        return {row[key]: row[columns[0]] for row in rows}
    return {
        row[key]: tuple(row[name] for name in columns) if columns else row
        for row in rows
    }


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table().to_pylist()


def _sort_key(row: dict) -> tuple:
    value_reprs = [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in row.values()
    ]
    is_float = [isinstance(value, float) for value in row.values()]
    return (
        tuple("" if skip else text for text, skip in zip(value_reprs, is_float)),
        value_reprs,
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to nine significant digits."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for name, value in expected_row.items():
            if isinstance(value, float) and actual_row[name] is not None:
                assert math.isclose(
                    actual_row[name], value, rel_tol=1e-9, abs_tol=1e-12
                ), (name, actual_row, expected_row)
            else:
                assert actual_row[name] == value, (name, actual_row, expected_row)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_formatted_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which lists the columns of every operator."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


class Scan(NamedTuple):
    description: str
    n_files: int
    n_rows: int
    above: list[str]


def scans(df: DataFrame) -> list[Scan]:
    """Execute the DataFrame and return each file scan's metrics and ancestor operator names, nearest first."""

    def find_scans(node, ancestors: list[str]) -> list[Scan]:
        name = node.getClass().getSimpleName()
        if name == "FileSourceScanExec":
            counts = (
                node.metrics().apply(metric).value()
                for metric in ("numFiles", "numOutputRows")
            )
            return [Scan(node.verboseStringWithOperatorId(), *counts, ancestors)]
        if name == "AdaptiveSparkPlanExec" or name.endswith("QueryStageExec"):
            return find_scans(
                node.executedPlan() if name == "AdaptiveSparkPlanExec" else node.plan(),
                ancestors,
            )
        children = node.children()
        return [
            scan
            for i in range(children.size())
            for scan in find_scans(children.apply(i), [name, *ancestors])
        ]

    df.collect()
    return find_scans(df._jdf.queryExecution().executedPlan(), [])
