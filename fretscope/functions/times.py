"""Column expressions for ISO timestamp parsing and formatting, and for time zone and date conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# JSON writer options that format timestamps in UTC with microsecond precision.
JSON_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_CATALOG_TIME_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d(\.\d+)?"
_EVENT_TIME_PATTERN = (
    _DATE_PATTERN + r"[Tt ]\d\d:\d\d(:\d\d([.,]\d+)?)?([Zz]|[+-]\d\d(:?\d\d)?)\z"
)
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)\z"


def parse_catalog_timestamp(text: Column | str) -> Column:
    """Parse a catalog timestamp, assuming UTC if it has no offset; null if it is invalid."""
    with_offset = F.when(
        F.regexp_like(text, F.lit(_CATALOG_TIME_PATTERN + _UTC_OFFSET_PATTERN)),
        F.concat(text),
    ).when(
        F.regexp_like(text, F.lit(_CATALOG_TIME_PATTERN + r"\z")),
        F.concat(text, F.lit("Z")),
    )
    return with_offset.try_cast("timestamp")


def parse_event_timestamp(text: Column | str) -> Column:
    """Parse an event's ISO timestamp; null if it has no Z or offset, since the sender's time zone is unknown."""
    with_seconds = F.regexp_replace(
        F.replace(F.upper(text), F.lit(","), F.lit(".")), r"\A(.{16})(?!:)", "$1:00"
    )
    return F.when(
        F.regexp_like(text, F.lit(_EVENT_TIME_PATTERN)),
        with_seconds.try_cast("timestamp"),
    )


def to_local_timestamp(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Convert a timestamp to local time in `time_zone`, as a TIMESTAMP_NTZ."""
    utc = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )
    return (
        utc
        if time_zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc)
    )


def to_local_date(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    return to_local_timestamp(timestamp, time_zone).cast("date")


def utc_start_of_day(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * MICROS_PER_DAY)


def _format_to_seconds(timestamp: Column | str, separator: str) -> Column:
    return F.replace(
        F.substring_index(to_local_timestamp(timestamp).cast("string"), ".", 1),
        F.lit(" "),
        F.lit(separator),
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as YYYY-MM-DDTHH:MM:SS.ffffff+00:00, omitting the fraction when it is zero."""
    micros = F.pmod(F.unix_micros(timestamp), F.lit(MICROS_PER_SECOND))
    fraction = F.when(micros == 0, "").otherwise(
        F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    )
    return F.concat(_format_to_seconds(timestamp, "T"), fraction, F.lit("+00:00"))


def timestamp_filename(timestamp: Column | str) -> Column:
    """Build a YYYY_MM_DD__HH_MM_SS file name in UTC. It contains no user information and may not be unique."""
    return F.translate(_format_to_seconds(timestamp, "__"), "-:", "__")
