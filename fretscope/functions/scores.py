"""Column expressions that turn model logits into scores, predicted classes, losses and display values."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from fretscope.domain import LABELS

# Scores and elapsed seconds are reported to four decimal places.
_ROUNDING_SCALE = 1e4

# Probabilities are clipped to [epsilon, 1 - epsilon] before taking the logarithm.
_PROBABILITY_EPSILON = 1e-15

# Scale factor for fixed-point confidence values, which can be summed exactly.
FIXED_POINT_SCALE = 1e15

CONFIDENCE_BANDS = 10


def is_finite_vector(vector_col: str, size: int) -> Column:
    """Check whether the array has exactly `size` elements, all finite. Never returns null."""
    # array_contains returns null, rather than false, for an array that contains a null.
    return F.expr(
        f"""coalesce(
            size({vector_col}) = {size} AND NOT array_contains({vector_col}, float('NaN'))
            AND array_min({vector_col}) > float('-Infinity') AND array_max({vector_col}) < float('Infinity'), false)"""
    )


def softmax(logits: Column | str, num_classes: int) -> list[Column]:
    """Return one double-precision probability per class. The maximum logit is subtracted to avoid overflow."""
    logit_cols = [F.get(logits, i).cast("double") for i in range(num_classes)]
    max_logit = F.greatest(*logit_cols)
    exp_logits = [F.exp(logit - max_logit) for logit in logit_cols]
    total = reduce(add, exp_logits)
    return [exp_logit / total for exp_logit in exp_logits]


def rounded_score(probability: Column) -> Column:
    return F.rint(probability * _ROUNDING_SCALE) / _ROUNDING_SCALE


def top_class(scores: Sequence[Column], classes: Sequence[str] = LABELS) -> Column:
    """Return the highest-scoring class, breaking ties by class order; null if all scores are null."""
    max_score = F.greatest(*scores)
    return F.coalesce(
        *[F.when(score == max_score, name) for score, name in zip(scores, classes)]
    )


def value_for_class(
    class_name: Column | str, values: Sequence[Column], classes: Sequence[str] = LABELS
) -> Column:
    """Return the element of `values` that corresponds to `class_name`."""
    class_name = F.col(class_name) if isinstance(class_name, str) else class_name
    return F.coalesce(
        *[F.when(class_name == label, value) for label, value in zip(classes, values)]
    )


def clipped_log_loss(probability: Column) -> Column:
    """Return -ln(p), clipping p so that a probability of 0 gives a large but finite loss. Nulls propagate."""
    clipped = (
        F.when(probability < _PROBABILITY_EPSILON, _PROBABILITY_EPSILON)
        .when(probability > 1 - _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON)
        .otherwise(probability)
    )
    return -F.ln(clipped)


def confidence_band(confidence_col: str) -> Column:
    """Bucket a confidence into one of ten equal-width bins, numbered 0 to 9."""
    return F.expr(
        f"int(least(floor({confidence_col} * {CONFIDENCE_BANDS}), {CONFIDENCE_BANDS - 1}))"
    )


def to_fixed_point(confidence_col: str) -> Column:
    """Convert a confidence to fixed point, so sums are order-independent and alerts at the threshold are stable."""
    return (
        F.rint(F.col(confidence_col) * FIXED_POINT_SCALE)
        .cast("long")
        .cast("decimal(28, 0)")
    )


def fixed_point_mean(total: Column, count: Column) -> Column:
    """Return the mean confidence from a sum of `to_fixed_point` values and their count."""
    return (total / count).cast("double") / FIXED_POINT_SCALE


def format_percent(confidence: Column) -> Column:
    """Format a fraction as a percentage with one decimal place, e.g. '93.1%'."""
    return F.concat((confidence * 100).cast("decimal(4, 1)").cast("string"), F.lit("%"))


def latency_ms(seconds: Column) -> Column:
    """Convert seconds to milliseconds, rounded to 0.1 ms; null for non-finite input.

    Floating-point error in scaling can turn a near tie into an exact rounding tie. Splitting the value into high and
    low parts, whose products are exact, recovers that error and determines the correct rounding direction.
    """
    scaled = seconds * _ROUNDING_SCALE
    high_part = seconds.cast("float").cast("double")
    scaling_error = (high_part * _ROUNDING_SCALE - scaled) + (
        seconds - high_part
    ) * _ROUNDING_SCALE
    tie_adjustment = F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, F.signum(scaling_error) / 2
    ).otherwise(0.0)
    rounded = F.when(
        F.abs(scaled) < 2.0**52, F.rint(scaled + tie_adjustment) / _ROUNDING_SCALE
    )
    return rounded.when(F.abs(seconds) < float("inf"), seconds) * 1000
