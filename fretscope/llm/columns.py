"""Column helpers for the operators that use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and apply `func` to it. Inside a lambda, Spark would re-evaluate it for every element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def sliding_windows(words: Column, size: int) -> Column:
    """Return a struct (w0, w1, ...) of the `size` words starting at each position, null-padded past the end."""
    return F.arrays_zip(
        *[
            F.slice(words, offset + 1, F.size(words)).alias(f"w{offset}")
            for offset in range(size)
        ]
    )


def shingles(words: Column, size: int) -> Column:
    """Return only the complete windows of `sliding_windows`. Avoids lambdas so that Spark can use code generation."""
    return F.slice(
        sliding_windows(words, size), 1, F.greatest(F.size(words) - size + 1, F.lit(0))
    )
