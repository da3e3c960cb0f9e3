import math
import random
import uuid
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from fretscope import schemas
from fretscope.functions import identity, paths, scores, tags, times
from fretscope.sources.tables import create_small_df
from tests.helpers import collect_by_key


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over column `x` and collects the results in input order."""

    def evaluate_expression(expression, values, data_type=schemas.STRING):
        df = create_small_df(
            spark,
            [{"i": i, "x": x} for i, x in enumerate(values)],
            schemas.struct(i=schemas.INT, x=data_type),
        )
        results = collect_by_key(df.select("i", expression.alias("y")), "i", "y")
        return [results[i] for i in range(len(results))]

    return evaluate_expression


def test_stem_and_suffix(evaluate):
    names = [
        "a.tar.gz",
        "UP.JPG",
        ".hidden",
        "dot.",
        "plain",
        "..jpg",
        "木目🎸.png",
        "two\nlines.a\n",
        "",
    ]
    assert evaluate(paths.suffix("x"), names) == [
        ".gz",
        ".JPG",
        "",
        "",
        "",
        ".jpg",
        ".png",
        ".a\n",
        "",
    ]
    assert evaluate(paths.stem("x"), names) == [
        "a.tar",
        "UP",
        ".hidden",
        "dot.",
        "plain",
        ".",
        "木目🎸",
        "two\nlines",
        "",
    ]


def test_infer_source_id(evaluate):
    unmatched = [
        "0123456789-unsplash",
        "abcdefghijk-Unsplash",
        "abcdefghijk-unsplash\n",
        "abcdeéfghijk-unsplash",
    ]
    stems = ["by-me-Ab_-0123456-unsplash", "guitar-on-stage-unsplash", *unmatched]
    assert evaluate(paths.infer_source_id("x"), stems) == [
        "Ab_-0123456",
        "ar-on-stage",
        *unmatched,
    ]


@pytest.mark.parametrize(
    ("extensions", "expected"),
    [
        (None, [True] * 4),
        ([], [False] * 4),
        (["jpg", ".PNG"], [True, False, False, False]),
        ([""], [False] * 4),
    ],
)
def test_extension_filter(evaluate, extensions, expected):
    assert (
        evaluate(
            paths.has_extension("x", extensions), ["a.JPG", "a.png.txt", ".png", None]
        )
        == expected
    )


def test_time_functions_ignore_session_time_zone_and_dst(evaluate):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 15, 0, 1, 50, tzinfo=UTC),
    ]
    assert evaluate(times.format_iso_timestamp("x"), timestamps, schemas.TIMESTAMP) == [
        ts.isoformat() for ts in timestamps
    ]
    assert (
        evaluate(
            times.parse_catalog_timestamp(times.format_iso_timestamp("x")),
            timestamps,
            schemas.TIMESTAMP,
        )
        == timestamps
    )
    assert evaluate(times.timestamp_filename("x"), timestamps, schemas.TIMESTAMP) == [
        "2025_03_09__02_30_00",
        "1969_12_31__15_00_01",
    ]
    tokyo_dates = evaluate(
        times.to_local_date("x", "Asia/Tokyo").cast("string"),
        timestamps,
        schemas.TIMESTAMP,
    )
    assert tokyo_dates == ["2025-03-09", "1970-01-01"]


def test_event_timestamp_requires_utc_offset(evaluate):
    valid = [
        "2025-01-01T09:00:00+09:00",
        "2024-12-31T19:00:00.000-0500",
        "2025-01-01t00:00z",
        "2025-01-01 01:00+01",
    ]
    invalid = [
        "2025-01-01T00:00:00",
        "2025-01-01",
        "2025-02-30T00:00:00Z",
        "2025-01-01T00:00:00 UTC",
        " 2025-01-01T00:00:00Z",
    ]
    assert (
        evaluate(times.parse_event_timestamp("x"), valid + invalid)
        == [datetime(2025, 1, 1, tzinfo=UTC)] * 4 + [None] * 5
    )


def test_deterministic_uuid_matches_uuid5(evaluate):
    values = [*map(str, range(20)), "", None]
    expected = [
        str(uuid.uuid5(identity.UUID_NAMESPACE, "-" if x is None else f"{len(x)}:{x}"))
        for x in values
    ]
    assert evaluate(identity.deterministic_uuid("x"), values) == expected


def test_assign_split_matches_target_ratios(spark):
    n = 100_000
    counts = dict(
        spark.range(n)
        .groupBy(identity.assign_split(F.col("id").cast("string")))
        .count()
        .collect()
    )
    for split, ratio in {"train": 0.7, "val": 0.15, "test": 0.15}.items():
        assert abs(counts[split] - n * ratio) < 4 * math.sqrt(n * ratio * (1 - ratio))
    with pytest.raises(ValueError, match="add up to 1"):
        identity.assign_split("id", {"train": 0.7, "test": 0.2})


def test_latency_rounding_matches_python_near_ties(evaluate):
    rng = random.Random(0)
    seconds = (
        [rng.random() for _ in range(200)]
        + [(10 * i + 5) / 1e5 for i in range(500)]
        + [
            0.03125,
            -0.00015,
            1e200,
        ]
    )
    assert evaluate(scores.latency_ms(F.col("x")), seconds, schemas.DOUBLE) == [
        1000 * round(x, 4) for x in seconds
    ]
    assert (
        evaluate(
            scores.latency_ms(F.col("x")),
            [None, math.nan, math.inf, -math.inf],
            schemas.DOUBLE,
        )
        == [None] * 4
    )


def test_is_finite_vector(evaluate):
    vectors = [
        [0.0, -3e38],
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    assert (
        evaluate(scores.is_finite_vector("x", 2), vectors, schemas.FLOAT_ARRAY)
        == [True] + [False] * 8
    )


def test_tag_parsing(evaluate):
    tag_strings = ["zone:b,env:prod,env:dev", "env:prod-eu", "myenv:prod", "env:", None]
    assert evaluate(tags.extract_environment("x"), tag_strings) == [
        "prod",
        "prod-eu",
        "unknown",
        "",
        "unknown",
    ]
    assert evaluate(tags.has_tag("x", "env:prod"), tag_strings) == [
        True,
        False,
        False,
        False,
        None,
    ]
