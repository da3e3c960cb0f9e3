"""Build and parse the comma-separated name:value tags of a log line."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fretscope.domain import ENVIRONMENTS


def environment_tag(environment: str) -> str:
    """Validate the environment name (case-insensitive) and return its env tag."""
    if environment.upper() not in ENVIRONMENTS:
        raise ValueError(
            f"the environment must be one of {', '.join(ENVIRONMENTS)}, not {environment!r}"
        )
    return f"env:{environment.lower()}"


def event_tags(environment: str, model_version: Column | str) -> Column:
    return F.concat(
        F.lit(f"{environment_tag(environment)},model_version:"), model_version
    )


def has_tag(tags: Column | str, tag: str) -> Column:
    return F.find_in_set(F.lit(tag), tags) > 0


def extract_environment(tags: Column | str) -> Column:
    """Return the value of the first env tag, or 'unknown' if there is none."""
    pattern = r"(?:\A|,)env:([^,]*)"
    return F.when(
        F.regexp_like(tags, F.lit(pattern)), F.regexp_extract(tags, pattern, 1)
    ).otherwise("unknown")
