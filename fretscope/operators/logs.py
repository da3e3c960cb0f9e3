"""Serialize events into log envelopes, and parse raw log lines back into validated events."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fretscope import schemas
from fretscope.functions import tags
from fretscope.functions.identity import deterministic_uuid
from fretscope.functions.rules import event_violations
from fretscope.functions.times import (
    JSON_TIME_OPTIONS,
    to_local_date,
    parse_event_timestamp,
)
from fretscope.operators.ordering import first_per_key
from fretscope.operators.shaping import expand_struct

# SQL default values for optional message fields. event_id is also optional, but is generated when missing.
_DEFAULTS = {"num_channels": "3", "not_guitar": "0D"}

_INTEGER_FIELDS = [
    field for field in schemas.EVENT if field.dataType in (schemas.INT, schemas.LONG)
]


@dataclass(frozen=True)
class Sender:
    """Sender metadata for log envelopes. The environment must be DEV or PROD (case-insensitive)."""

    environment: str
    ddsource: str = "image-app"
    hostname: str = "app-1.example"
    service: str = "image-classifier"

    def __post_init__(self):
        tags.environment_tag(self.environment)


def build_envelopes(events: DataFrame, sender: Sender) -> DataFrame:
    """Return each event's id and log envelope, with the event serialized as JSON in `message`."""
    return events.select(
        "event_id",
        F.lit(sender.ddsource).alias("ddsource"),
        tags.event_tags(sender.environment, "model_version").alias("ddtags"),
        F.lit(sender.hostname).alias("hostname"),
        F.to_json(F.struct(*schemas.EVENT.names), JSON_TIME_OPTIONS).alias("message"),
        F.lit(sender.service).alias("service"),
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse log lines, adding the event fields (with defaults applied), sent_event_id, `violations` and is_valid.

    A missing event id is derived deterministically from the line, so reloading is idempotent. Validation puts no upper
    bound on sizes; a value that overflows its column becomes null, and `flag_integer_overflow` marks the line invalid.
    """
    parsed = _with_json_fields(lines)
    cast_exprs = [
        f"{_cast_json_field_sql(f'sent.{field.name}', field)} AS {field.name}"
        for field in schemas.EVENT
    ]
    typed = parsed.selectExpr(
        *lines.columns,
        *cast_exprs,
        "isnotnull(sent) AS is_object",
        "isnull(sent.event_id) AS lacks_id",
    )
    generated_id = deterministic_uuid("log_id", F.unix_micros("received_at"), "message")
    events = typed.withColumns(
        {
            "sent_event_id": F.lower("event_id"),
            "event_id": F.when(F.col("lacks_id"), generated_id).otherwise(
                F.lower("event_id")
            ),
            "session_id": F.lower("session_id"),
            "image_capture_timestamp": parse_event_timestamp("image_capture_timestamp"),
        }
    )
    violations = F.when(F.col("is_object"), event_violations()).otherwise(
        F.array(F.lit("message"))
    )
    validated = expand_struct(events, F.struct(violations.alias("violations"))).drop(
        "is_object", "lacks_id"
    )
    downcasts = {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in _INTEGER_FIELDS
    }
    return validated.withColumns({**downcasts, "is_valid": F.size("violations") == 0})


def flag_integer_overflow(parsed_lines: DataFrame) -> DataFrame:
    """Add a violation to otherwise valid lines for each integer that overflows its column in the event table."""
    names = sorted(field.name for field in _INTEGER_FIELDS)
    overflowed_fields = F.array_compact(
        F.array(*[F.when(F.col(name).isNull(), name) for name in names])
    )
    violations = F.when(F.col("is_valid"), overflowed_fields).otherwise(
        F.col("violations")
    )
    return parsed_lines.withColumn("violations", violations).withColumn(
        "is_valid", F.size("violations") == 0
    )


def _with_json_fields(lines: DataFrame) -> DataFrame:
    """Add `sent`, a struct of the message's fields as variants; null unless the message is one complete JSON object.

    A typed from_json can't distinguish a missing field from null or 3 from "3", and ignores trailing text. The message
    is therefore parsed as the first element of an array whose second element is a sentinel that the parser must reach.
    The array and the sentinel use a random key, so a message can't spoof them.

    A field with an unexpected structure can fail that parse, in ways that depend on the session config. The few
    messages that fail despite being valid JSON are parsed again, one field at a time.
    """
    sentinel = f"s{uuid.uuid4().hex}"
    wrapped = f"""concat('{{"{sentinel}":[', message, ',{{"{sentinel}":true}}]}}')"""
    field_types = {field.name: _json_type(field) for field in schemas.EVENT}

    def from_json_sql(json_sql: str, schema_ddl: str) -> str:
        return f"from_json({json_sql}, '{schema_ddl}, {sentinel}_broken string', {options})"

    def parse_wrapped_sql(*field_ddls: str) -> str:
        return from_json_sql(
            wrapped,
            f"{sentinel} array<struct<{', '.join([*field_ddls, f'{sentinel} boolean'])}>>",
        )

    def is_complete_sql(parsed: str) -> str:
        return f"{parsed}.{sentinel}_broken IS NULL AND size({parsed}.{sentinel}) = 2 AND get({parsed}.{sentinel}, 1).{sentinel}"

    def parse_field_sql(name: str) -> str:
        parsed = from_json_sql("message", f"{name} {field_types[name]}")
        invalid_value = "true::variant" if field_types[name] == "variant" else "NULL"
        return f"transform(array({parsed}), it -> if(it.{sentinel}_broken IS NULL, it.{name}, {invalid_value}))[0] AS {name}"

    options = f"map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', '{sentinel}_broken')"
    first_pass = expand_struct(
        lines,
        F.expr(
            f"struct({parse_wrapped_sql(*map(' '.join, field_types.items()))} AS at_once)"
        ),
    )
    per_field_sql = (
        f"struct({', '.join(map(parse_field_sql, field_types))}, true AS {sentinel})"
    )
    fallback_sql = f"transform(array({parse_wrapped_sql()}), syntax -> if({is_complete_sql('syntax')}, {per_field_sql}, NULL))[0]"
    payload_sql = (
        f"if({is_complete_sql('at_once')}, get(at_once.{sentinel}, 0), {fallback_sql})"
    )
    return expand_struct(first_pass, F.expr(f"struct({payload_sql} AS sent)")).drop(
        "at_once"
    )


def _json_type(field: StructField) -> str:
    if isinstance(field.dataType, StructType):
        return (
            f"struct<{', '.join(f'{name} variant' for name in field.dataType.names)}>"
        )
    return "variant"


def _cast_json_field_sql(field_path: str, field: StructField) -> str:
    """Build SQL that casts a JSON value to the field's type, or to null on a type mismatch.

    Timestamps remain strings, and integers are widened to decimal(38, 0).
    """
    json_type = f"schema_of_variant({field_path})"
    if field.dataType in (schemas.STRING, schemas.TIMESTAMP):
        value = f"if({json_type} = 'STRING', string({field_path}), NULL)"
    elif field in _INTEGER_FIELDS:
        is_integer = (
            rf"{json_type} = 'BIGINT' OR {json_type} RLIKE r'^DECIMAL\((19|[23]\d),0'"
        )
        value = f"if({is_integer}, try_cast({field_path} AS decimal(38, 0)), NULL)"
    elif field.dataType == schemas.DOUBLE:
        value = f"if({json_type} IN ('STRING', 'BOOLEAN'), NULL, try_cast({field_path} AS double))"
    else:
        nested_casts = (
            f"{_cast_json_field_sql(f'{field_path}.{child.name}', child)} AS {child.name}"
            for child in field.dataType
        )
        value = f"struct({', '.join(nested_casts)})"
    return (
        f"if({field_path} IS NULL, {_DEFAULTS[field.name]}, {value})"
        if field.name in _DEFAULTS
        else value
    )


def quarantined(parsed_lines: DataFrame) -> DataFrame:
    """Return the invalid lines in their raw form, with their violations."""
    return parsed_lines.filter("NOT is_valid").select(
        *schemas.LOG_LINES.names, "violations"
    )


def deduplicate_deliveries(parsed_lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines by event_id, keeping the first by log_id even if later deliveries differ."""
    columns = ["log_id", "received_at", "ddtags", "sent_event_id", *schemas.EVENT.names]
    return first_per_key(
        parsed_lines.filter("is_valid").select(*columns), ["event_id"], ["log_id"]
    )


def to_stored_events(logged_events: DataFrame) -> DataFrame:
    """Convert logged events to the event table schema. input_method is null because logs don't record it."""
    return logged_events.selectExpr(
        *schemas.EVENT.names, "string(NULL) AS input_method", "received_at AS logged_at"
    )


def error_rates(parsed_lines: DataFrame, max_rate: float) -> DataFrame:
    """Compute the rate of invalid lines per UTC arrival day and environment, flagging rates above `max_rate`."""
    return (
        parsed_lines.groupBy(
            to_local_date("received_at").alias("day"),
            tags.extract_environment("ddtags").alias("env"),
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(~F.col("is_valid")).alias("n_invalid"),
            F.count_if(F.array_contains("violations", "message")).alias("n_unparsed"),
        )
        .withColumn("error_rate", F.col("n_invalid") / F.col("n_lines"))
        .withColumn("alert", F.col("error_rate") > max_rate)
    )
