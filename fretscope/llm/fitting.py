"""Shared training utilities for the small classifiers: bounded sampling and gradient descent."""

import logging
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fretscope.scratch import checkpoint

logger = logging.getLogger(__name__)

_SAMPLE_HASH_RANGE = 1 << 52


def draw(*columns: str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1). It is deterministic, so task retries get the same value."""
    return F.pmod(F.xxhash64(*columns), F.lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE


def bounded_sample(
    df: DataFrame, text_col: str, max_rows: int, max_chars: int
) -> list[Row]:
    """Collect up to `max_rows` distinct rows of any length, with at most `max_chars` total characters in `text_col`.

    The sample is independent of partitioning, and only about twice `max_rows` rows are shuffled. Rows are taken in hash
    order, skipping any that exceed the remaining character budget. Logs a warning if there are rows but none fits.
    """
    fraction = 2 * max_rows / max(df.count(), 1)
    sample_key = draw(*df.columns)
    candidates_df = checkpoint(df.filter(sample_key < fraction).distinct())
    sizes = (
        candidates_df.select(sample_key, F.length(text_col)).orderBy(1).take(max_rows)
    )
    selected_keys = []
    remaining_chars = max_chars
    for key, size in sizes:
        if size <= remaining_chars:
            selected_keys.append(key)
            remaining_chars -= size
    if sizes and not selected_keys:
        logger.warning(
            "no sampled %s fits into %d characters, so none is trained on",
            text_col,
            max_chars,
        )
    is_selected = F.array_contains(F.lit(np.array(selected_keys, float)), sample_key)
    return candidates_df.filter(is_selected).orderBy(sample_key).take(max_rows)


def minimize_adagrad(
    gradient_fn: Callable[..., tuple[np.ndarray, ...]],
    shapes: list[tuple[int, ...]],
    steps: int,
    penalty: float,
) -> list[np.ndarray]:
    """Minimise an L2-regularised loss with AdaGrad, starting from zero weights of the given shapes."""
    weights = [np.zeros(shape) for shape in shapes]
    accumulators = [np.full(shape, 1e-8) for shape in shapes]
    for _ in range(steps):
        for weight, accumulator, gradient in zip(
            weights, accumulators, gradient_fn(*weights)
        ):
            gradient = gradient + penalty * weight
            accumulator += gradient**2
            weight -= gradient / np.sqrt(accumulator)
    return weights
