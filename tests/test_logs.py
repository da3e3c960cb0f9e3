"""Tests for log ingestion and shipping. The malformed messages are synthetic."""

import json
import math
from datetime import date, datetime

import pytest

from fretscope import schemas
from fretscope.operators import logs
from fretscope.plans import logs as jobs
from fretscope.plans import monitoring
from fretscope.plans.validation import write_by_verdict
from fretscope.queries import logs as queries
from fretscope.queries.streams_sql import STORED_RECORDS
from fretscope.sources import store
from fretscope.sources.logs import FolderSink, read_json_lines
from fretscope.sources.store import Table
from fretscope.sources.tables import read_table, create_small_df
from tests.helpers import (
    at,
    event,
    get_final_plan,
    collect_by_key,
    line,
    message,
    collect_rows,
    run_sql,
    read_stored_rows,
    make_uuid,
)


def lines(spark, *messages: str):
    return create_small_df(
        spark, [line(i, text) for i, text in enumerate(messages)], schemas.LOG_LINES
    )


def events(spark, *rows: dict):
    return create_small_df(spark, rows, schemas.STORED_EVENTS)


def test_rejects_messages_that_are_not_json_objects(spark):
    valid_json = message(1)
    malformed = [
        None,
        "",
        "null",
        "3",
        "[]",
        f"[{valid_json}]",
        "stopped",
        valid_json[:-1],
        valid_json[:150],
        valid_json + " x",
        valid_json + "}",
    ]
    malformed += [
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        valid_json + "]}",
        valid_json.replace('"', "'"),
        valid_json[:-1] + ",}",
    ]
    malformed += [
        valid_json + ',{"end_of_line":1}]} any garbage',
        f'{valid_json}],"items":[{valid_json}',
    ]
    assert list(
        collect_by_key(
            logs.parse_log_lines(lines(spark, *malformed)), "log_id", "violations"
        ).values()
    ) == [["message"]] * len(malformed)


@pytest.mark.parametrize("lenient", ["false", "true"])
def test_field_validation_is_independent_of_session_config(spark, settings, lenient):
    settings(
        {
            "spark.sql.variant.allowDuplicateKeys": lenient,
            "spark.sql.json.enablePartialResults": lenient,
        }
    )
    probabilities = {"acoustic": 1, "electric": 0.5}
    invalid_values = {
        "event_id": [None, 7, make_uuid(1).replace("-", ""), make_uuid(1) + "\n"],
        "session_id": [None, "anonymous"],
        "image_capture_timestamp": [
            "2025-03-03T00:00:00",
            "2025-02-30T00:00:00Z",
            1741000000,
        ],
        "model_version": [None, 1.0, ["beta"], {"name": "beta"}, True],
        "image_width_px": [0, "4", 4.0, 4.5, True, -(2**70), math.nan],
        "image_file_size_bytes": [-1, 1e3],
        "num_channels": [None, 0, 5],
        "predicted_class": ["Electric", "not_guitar"],
        "confidence_score": [-0.01, 1.01, "0.9", "NaN", math.nan, True, [0.9]],
        "inference_latency_ms": [-1, math.nan, -math.inf, "Infinity"],
        "all_class_probabilities": [
            None,
            1,
            [1, 0],
            {},
            json.dumps(probabilities),
            probabilities | {"not_guitar": None},
            probabilities | {"electric": "0"},
        ],
    }
    cases = [
        (message(1, **{name: value}), [name])
        for name, values in invalid_values.items()
        for value in values
    ]
    cases += [
        (
            message(
                1,
                without=("event_id", "num_channels"),
                all_class_probabilities=probabilities,
                extra={"a": [None]},
            ),
            [],
        ),
        (
            f" \n{message(1, confidence_score=1, inference_latency_ms=0, image_hash='', session_id=make_uuid(1).upper())}\n",
            [],
        ),
        (
            message(1, num_channels=9)[:-1]
            + ', "num_channels": 1, "note": {"a": 1, "a": 2}}',
            [],
        ),
        (message(1, image_capture_timestamp="2025-03-03T10:00:00,5Z"), []),
        (message(1).replace('{"acoustic"', '{"electric": 7, "acoustic"'), []),
        (message(1, image_width_px=2**31, image_file_size_bytes=2**70), []),
        (
            message(1, event_id={"a": {"b": 1}}).replace('"b": 1', '"b": 1, "b": 2'),
            ["event_id"],
        ),
        (
            message(1, all_class_probabilities=[], num_channels=0),
            ["all_class_probabilities", "num_channels"],
        ),
        (
            message(1, without=("image_hash", "confidence_score")),
            ["confidence_score", "image_hash"],
        ),
        ("{}", sorted(set(schemas.EVENT.names) - {"event_id", "num_channels"})),
    ]
    parsed_df = logs.parse_log_lines(lines(spark, *[text for text, _ in cases]))
    assert collect_by_key(parsed_df, "message", "violations") == dict(cases)


def test_filtered_plan_parses_each_message_once(spark, data_dir):
    valid_df = logs.parse_log_lines(read_table(spark, data_dir, "event_logs")).filter(
        "is_valid AND confidence_score > 0.5"
    )
    assert (
        get_final_plan(valid_df).count("ArrayType(StructType(StructField(event_id") == 1
    )


def test_integer_overflow_is_quarantined_on_load_but_not_in_monitoring(spark, tmp_path):
    logs_df = lines(
        spark, message(1, image_width_px=2**31), message(2, image_width_px=2**31 - 1)
    )
    assert collect_by_key(
        jobs.load_events(logs_df, f"{tmp_path}/load"), "log_id", "image_width_px"
    ) == {1: 2**31 - 1}
    assert collect_by_key(
        Table(spark, f"{tmp_path}/load/quarantine").read(), "log_id", "violations"
    ) == {0: ["image_width_px"]}
    assert (
        monitoring.monitor_confidence(logs_df, f"{tmp_path}/monitor").first().n_events
        == 2
    )


def test_output_is_partitioned_by_verdict(spark, tmp_path):
    write_by_verdict(logs.parse_log_lines(lines(spark, message(1), "x")), str(tmp_path))
    for verdict, log_id in (("valid", 0), ("quarantined", 1)):
        assert list(
            collect_by_key(
                spark.read.parquet(f"{tmp_path}/*/verdict={verdict}"), "log_id"
            )
        ) == [log_id]


def test_load_keeps_first_valid_delivery_and_assigns_stable_ids(spark, tmp_path):
    message_without_id = message(
        0,
        without=("event_id", "num_channels"),
        all_class_probabilities={"acoustic": 1, "electric": 0},
    )
    first_valid = message(
        1,
        event_id=make_uuid(1).upper(),
        image_capture_timestamp="2025-03-03T09:00:00.000001+09:00",
    )
    logs_df = lines(
        spark,
        message(1, num_channels=0),
        first_valid,
        message(1, confidence_score=0.6),
        message_without_id,
        message_without_id,
    )

    loaded = collect_by_key(jobs.load_events(logs_df, str(tmp_path)), "log_id")
    assert {log_id: row["sent_event_id"] for log_id, row in loaded.items()} == {
        1: make_uuid(1),
        3: None,
        4: None,
    }
    assert len({row["event_id"] for row in loaded.values()}) == 3
    assert loaded[1]["image_capture_timestamp"] == at(microseconds=1)
    assert (
        loaded[3]["num_channels"],
        loaded[3]["all_class_probabilities"]["not_guitar"],
    ) == (3, 0.0)
    assert collect_by_key(jobs.load_events(logs_df, str(tmp_path)), "log_id") == loaded
    quarantine = collect_by_key(
        Table(spark, f"{tmp_path}/quarantine").read(), "message", "violations"
    )
    assert quarantine == {message(1, num_channels=0): ["num_channels"]}


def test_merge_inserts_only_new_events(spark, tmp_path):
    existing_df = events(spark, event(1), event(1), event(2))
    logs_df = lines(
        spark,
        message(1, confidence_score=0.5),
        message(3, confidence_score=0.5),
        message(0, without=("event_id",)),
    )
    report = collect_rows(jobs.merge_into_events(logs_df, str(tmp_path), existing_df))
    assert report == [
        {
            "day": date(2025, 3, 3),
            "n_stored": 2,
            "n_matched": 1,
            "n_added": 2,
            "mean_confidence": pytest.approx(0.8),
        }
    ]

    assert (
        collect_rows(jobs.merge_into_events(logs_df, str(tmp_path), existing_df))[0][
            "n_added"
        ]
        == 0
    )
    merged = collect_by_key(Table(spark, f"{tmp_path}/events").read(), "event_id")
    assert len(merged) == 4 and merged[make_uuid(1)] == event(1)
    assert merged[make_uuid(3)] == event(3, confidence_score=0.5, input_method=None)


def test_store_records_handles_overlapping_loads_and_late_events(spark, tmp_path):
    jobs.store_records(
        events(spark, event(1), event(1), event(2, at(days=1))), str(tmp_path)
    )
    initial_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    late_event = event(3, at(microseconds=-1), logged_at=at(days=5), input_method=None)
    records_df = jobs.store_records(
        events(spark, event(2, at(days=1)), late_event), str(tmp_path)
    )
    assert collect_by_key(records_df, "event_id", "record_date") == {
        make_uuid(1): date(2025, 3, 3),
        make_uuid(2): date(2025, 3, 4),
        make_uuid(3): date(2025, 3, 2),
    }
    assert all(path.read_bytes() == content for path, content in initial_files.items())
    assert len(list(tmp_path.glob("*/record_date=2025-03-02"))) == 1


def test_store_records_reads_only_affected_partitions(spark, tmp_path, monkeypatch):
    day_offsets = [-365, -200, -30, -2, -1, 0]
    jobs.store_records(
        events(spark, *[event(-offset, at(days=offset)) for offset in day_offsets]),
        str(tmp_path),
    )
    original_not_in, scanned_files = store.not_in, []
    monkeypatch.setattr(
        store,
        "not_in",
        lambda *args: scanned_files.extend(args[1].inputFiles())
        or original_not_in(*args),
    )
    records_df = jobs.store_records(
        events(spark, event(0), event(998), event(999, at(days=-365))), str(tmp_path)
    )
    assert sorted(path.split("/")[-2] for path in scanned_files) == [
        "record_date=2024-03-03",
        "record_date=2025-03-03",
    ]
    assert len(collect_by_key(records_df, "event_id")) == len(day_offsets) + 2


def test_log_sender_rejects_unknown_environment():
    with pytest.raises(ValueError, match="DEV, PROD"):
        logs.Sender("staging")


def test_failed_delivery_does_not_block_other_events(spark, tmp_path, settings, caplog):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    folder_sink = FolderSink(spark, f"{tmp_path}/logs")
    failing_event_id = make_uuid(3).encode()

    def flaky_sink(payload: bytes) -> None:
        if failing_event_id in payload:
            raise ConnectionError("refused")
        folder_sink(payload)

    undelivered_df = jobs.ship_events(
        events(spark, *map(event, range(1, 7))),
        logs.Sender("prod"),
        str(tmp_path),
        flaky_sink,
    )
    assert collect_by_key(undelivered_df, "event_id", "error") == {
        make_uuid(3): "ConnectionError: refused"
    }
    assert read_json_lines(spark, f"{tmp_path}/logs").count() == 5
    assert "1 events were not delivered" in caplog.text


def test_confidence_monitor_alerts_once_per_episode(spark, tmp_path):
    confidence_by_day = {0: 0.84, 1: 0.84, 2: 0.84, 3: 0.5, 4: 0.9, 10: 0.9, 30: 0.1}
    rows = [
        line(
            day,
            message(
                day, image_capture_timestamp=at(days=day), confidence_score=confidence
            ),
        )
        for day, confidence in confidence_by_day.items()
    ]
    rows += [
        line(98, message(98, confidence_score=0), ddtags="env:prod-eu"),
        line(99, "stopped"),
    ]
    monitoring.monitor_confidence(
        create_small_df(spark, rows[:4], schemas.LOG_LINES), str(tmp_path)
    )
    for _ in range(2):
        trend_df = monitoring.monitor_confidence(
            create_small_df(spark, rows[3:], schemas.LOG_LINES), str(tmp_path)
        )
        assert [row["below"] for row in collect_rows(trend_df.orderBy("day"))] == [
            False,
            False,
            False,
            True,
            True,
            False,
            True,
        ]
        alerts = collect_by_key(
            Table(spark, f"{tmp_path}/prod/confidence_alerts").read(),
            "day",
            "rolling_n",
        )
        assert alerts == {at(days=3).date(): 4, at(days=30).date(): 1}


def test_error_monitor_alerts_when_rate_exceeds_25_percent(spark, tmp_path):
    rows = [line(i, message(i) if i else "x") for i in range(4)] + [
        line(9, None, ddtags=None)
    ]
    for _ in range(2):
        error_rates_df = monitoring.monitor_log_errors(
            create_small_df(spark, rows, schemas.LOG_LINES), str(tmp_path)
        )
        assert collect_by_key(error_rates_df, "env", "error_rate", "alert") == {
            "prod": (0.25, False),
            "unknown": (1.0, True),
        }
        assert list(
            collect_by_key(Table(spark, f"{tmp_path}/error_alerts").read(), "env")
        ) == ["unknown"]


def test_shipped_messages_round_trip_to_stored_events(spark, data_dir):
    shipped = collect_by_key(queries.ship_event_logs(spark, data_dir), "event_id")
    stored = {
        row["event_id"]: row for row in read_stored_rows(data_dir, "inference_events")
    }
    assert set(shipped) == set(stored)
    for event_id, envelope in shipped.items():
        payload = json.loads(envelope["message"])
        assert payload["image_capture_timestamp"].endswith("Z")
        payload["image_capture_timestamp"] = datetime.fromisoformat(
            payload["image_capture_timestamp"]
        )
        assert payload == {name: stored[event_id][name] for name in schemas.EVENT.names}
        assert (
            envelope["ddtags"] == f"env:prod,model_version:{payload['model_version']}"
        )


def test_loaded_events_match_stored_messages(spark, data_dir):
    loaded = collect_by_key(queries.load_event_logs(spark, data_dir), "log_id")
    assert set(loaded) == {row["log_id"] for row in run_sql(STORED_RECORDS, data_dir)}
    assert len({row["event_id"] for row in loaded.values()} - {None}) == len(loaded)
    messages = {
        row["log_id"]: row["message"]
        for row in read_stored_rows(data_dir, "event_logs")
    }
    for log_id, row in loaded.items():
        payload = json.loads(messages[log_id])
        expected = (
            {"num_channels": 3, "not_guitar": 0, "log_id": log_id}
            | payload
            | payload["all_class_probabilities"]
        )
        expected["sent_event_id"] = (
            payload["event_id"].lower() if "event_id" in payload else None
        )
        expected["event_id"] = expected["sent_event_id"] or row["event_id"]
        expected["session_id"] = payload["session_id"].lower()
        expected["image_capture_timestamp"] = datetime.fromisoformat(
            payload["image_capture_timestamp"]
        )
        assert row == {name: expected[name] for name in row}
