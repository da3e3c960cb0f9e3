"""DuckDB SQL fragments shared by the reference queries."""


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def parse_catalog_timestamp(column: str) -> str:
    """Return SQL that parses an ISO 8601 string as a timestamp, assuming UTC if it has no offset."""
    has_offset = f"regexp_matches({column}, '(Z|[+-][0-9][0-9]:[0-9][0-9])$')"
    return f"try_cast(if({has_offset}, {column}, {column} || 'Z') AS TIMESTAMPTZ)"


def suffix(file_name: str) -> str:
    return f"regexp_extract({file_name}, '(?s).([.][^.]+)$', 1)"


def clipped_log_loss(probability: str) -> str:
    return f"-ln(greatest(least({probability}, 1 - 1e-15), 1e-15))"


UUID_PATTERN = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
IMAGE_SUFFIXES = "('.jpg', '.jpeg', '.png', '.webp')"

UNIQUE_EVENTS_CTE = f"""unique_events AS (
    SELECT DISTINCT *, {utc_day("image_capture_timestamp")} AS day FROM inference_events)"""
