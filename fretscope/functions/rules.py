"""Field-level validation rules for catalog records and prediction events."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fretscope.domain import CLASSES, LABELS, SOURCES
from fretscope.functions.identity import UUID_PATTERN
from fretscope.functions.times import parse_catalog_timestamp

_RECORD_RULES = {
    "internal_id": f"internal_id IS NULL OR internal_id RLIKE r'{UUID_PATTERN}'",
    "source": f"source IN {SOURCES}",
    "label": f"label IN {LABELS}",
    "original_filename": "original_filename IS NOT NULL",
    "width": "width IS NOT NULL",
    "height": "height IS NOT NULL",
    "filesize_bytes": "filesize_bytes IS NOT NULL",
}

_EVENT_RULES = {
    "event_id": f"event_id RLIKE r'{UUID_PATTERN}'",
    "image_capture_timestamp": "image_capture_timestamp IS NOT NULL",
    "session_id": f"session_id RLIKE r'{UUID_PATTERN}'",
    "model_version": "model_version IS NOT NULL",
    "image_filename": "image_filename IS NOT NULL",
    "image_hash": "image_hash IS NOT NULL",
    "image_width_px": "image_width_px >= 1",
    "image_height_px": "image_height_px >= 1",
    "image_format": "image_format IS NOT NULL",
    "image_file_size_bytes": "image_file_size_bytes >= 0",
    "num_channels": "num_channels BETWEEN 1 AND 4",
    "predicted_class": f"predicted_class IN {LABELS}",
    "confidence_score": "confidence_score BETWEEN 0 AND 1",
    "all_class_probabilities": " AND ".join(
        f"all_class_probabilities.{name} BETWEEN 0 AND 1" for name in CLASSES
    ),
    # Spark orders NaN above every number, so a lower bound alone would let it pass.
    "inference_latency_ms": "inference_latency_ms >= 0 AND NOT isnan(inference_latency_ms)",
}


def _failed_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return the sorted names of the rules that evaluate to false or null."""
    failed_names = F.array(
        *[F.when(rules[name], None).otherwise(name) for name in sorted(rules)]
    )
    return F.array_except(failed_names, F.array(F.lit(None).cast("string")))


def record_violations() -> Column:
    """Return the names of the columns that fail validation in an incoming catalog record."""
    timestamp_rules = {
        name: parse_catalog_timestamp(name).isNotNull()
        for name in ("acquired_at", "ingested_at")
    }
    return _failed_rule_names(
        {name: F.expr(rule) for name, rule in _RECORD_RULES.items()} | timestamp_rules
    )


def event_violations() -> Column:
    """Return the names of the fields that fail validation in a typed event."""
    return _failed_rule_names(
        {name: F.expr(rule) for name, rule in _EVENT_RULES.items()}
    )
