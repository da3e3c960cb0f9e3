"""Deterministic hashes, ids and splits derived from row content, stable across retries, reruns and row order."""

import uuid
from collections.abc import Mapping
from itertools import accumulate
from math import isclose

from pyspark.sql import Column
from pyspark.sql import functions as F

from fretscope.domain import SPLIT_RATIOS

UUID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)
UUID_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_DNS, "fretscope.example")


def content_hash(content: Column | str) -> Column:
    """Return the SHA-256 digest as lower-case hex."""
    return F.sha2(content, 256)


def encode_key_parts(*parts: Column | str) -> Column:
    """Encode a composite key as an unambiguous length-prefixed string, distinguishing nulls from empty strings."""
    string_cols = [
        (F.col(part) if isinstance(part, str) else part).cast("string")
        for part in parts
    ]
    return F.concat(
        *[
            F.coalesce(F.concat(F.octet_length(col), F.lit(":"), col), F.lit("-"))
            for col in string_cols
        ]
    )


def deterministic_uuid(*parts: Column | str) -> Column:
    """Return a name-based (version 5) UUID that is unique to the key parts and stable across runs."""
    digest = F.sha1(
        F.concat(F.lit(UUID_NAMESPACE.bytes), encode_key_parts(*parts).cast("binary"))
    )
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    replacement = F.concat(F.lit("$1-$2-5$3-"), variant, F.lit("$4-$5"))
    return F.regexp_replace(
        digest, F.lit("(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"), replacement
    )


def assign_split(
    key: Column | str, ratios: Mapping[str, float] = SPLIT_RATIOS
) -> Column:
    """Assign a dataset split by hashing the key, so adding or removing rows never reassigns an image."""
    if not isclose(sum(ratios.values()), 1) or min(ratios.values()) < 0:
        raise ValueError(
            f"split shares must be non-negative and add up to 1: {dict(ratios)}"
        )
    hash_fraction = F.conv(F.substring(F.sha2(key, 256), 1, 12), 16, 10).cast(
        "long"
    ) / float(16**12)
    *split_names, last_split = ratios
    split = F.lit(last_split)
    for name, upper_bound in reversed(
        list(zip(split_names, accumulate(ratios.values())))
    ):
        split = F.when(hash_fraction < upper_bound, name).otherwise(split)
    return split
