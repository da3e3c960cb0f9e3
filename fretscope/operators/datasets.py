"""Manifests, fingerprints, split balance and version diffs for published datasets."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fretscope.domain import IMAGE_EXTENSIONS, LABELS, SPLITS
from fretscope.functions import paths
from fretscope.functions.identity import assign_split, content_hash, encode_key_parts
from fretscope.operators.joins import broadcast_if_small, skew_safe_join
from fretscope.scratch import checkpoint

MANIFEST_COLUMNS = ("image_url", "label", "split")


def assign_splits_by_url(catalog: DataFrame) -> DataFrame:
    """Return (id, image_url, label, split) for records that have a URL. The split depends only on the URL."""
    published = catalog.filter("image_url IS NOT NULL")
    return published.select(
        "id", "image_url", "label", assign_split("image_url").alias("split")
    )


def compute_fingerprints(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (), *aggregates: Column
) -> DataFrame:
    """Compute `n_rows` and an order-independent `fingerprint` (multiset hash) of `columns` for each group.

    Each row's SHA-256 digest is hashed to four 64-bit integers, which are summed (Bellare and Micciancio, Eurocrypt
    1997). Addition is commutative, so no sort or collect is needed and each task shuffles one row per group.
    """
    hashed = df.withColumn("_digest", content_hash(encode_key_parts(*columns)))
    sum_exprs = ", ".join(
        f"sum(cast(xxhash64({seed}, _digest) AS decimal(28, 0)))" for seed in range(4)
    )
    fingerprint = content_hash(
        F.expr(f"concat_ws(',', cast(array(count(*), {sum_exprs}) AS array<string>))")
    )
    return hashed.groupBy(*keys).agg(
        *aggregates, F.count("*").alias("n_rows"), fingerprint.alias("fingerprint")
    )


def build_version_registry(manifests: DataFrame) -> DataFrame:
    """Return each dataset version with its fingerprint and `same_as`, the earliest version with identical content."""
    committed_at = F.min("committed_at").alias("committed_at")
    versions = compute_fingerprints(
        manifests, MANIFEST_COLUMNS, ["dataset_version"], committed_at
    )
    first_version_expr = "first(dataset_version) OVER (PARTITION BY fingerprint ORDER BY committed_at, dataset_version)"
    return versions.selectExpr("*", f"{first_version_expr} AS same_as")


def split_balance(manifests: DataFrame) -> DataFrame:
    """Count manifest lines and distinct URLs per version, label and split, including zero counts."""
    counts = manifests.groupBy("dataset_version", "label", "split").agg(
        F.count("*").alias("n_lines"), F.count_distinct("image_url").alias("n_urls")
    )
    cell_exprs = ", ".join(
        f"""struct('{label}' AS label, '{split}' AS split,
            sum(if(label = '{label}' AND split = '{split}', n_lines, 0)) AS n_lines,
            sum(if(label = '{label}' AND split = '{split}', n_urls, 0)) AS n_urls)"""
        for label, split in product(LABELS, SPLITS)
    )
    grid = counts.groupBy("dataset_version").agg(
        F.expr(f"array({cell_exprs}) AS cells")
    )
    return grid.selectExpr("dataset_version", "inline(cells)").selectExpr(
        "*",
        "try_divide(n_lines, sum(n_lines) OVER (PARTITION BY dataset_version, label)) AS share_of_label",
    )


def diff_versions(manifests: DataFrame) -> DataFrame:
    """Return the URLs that each version added, removed, relabelled or moved to another split since the previous one.

    Each line emits its label and split twice: on the new side of its own version's diff and on the old side of the
    next version's. A value that appears on only one side is a change, which avoids collecting and comparing sets.
    """
    old_mask, new_mask, both_mask = 1, 2, 3
    # The unpartitioned window is safe because there is only one row per version.
    version_window = "OVER (ORDER BY committed_at, dataset_version)"
    versions = broadcast_if_small(
        manifests.groupBy("dataset_version")
        .agg(F.min("committed_at").alias("committed_at"))
        .selectExpr(
            "dataset_version",
            f"row_number() {version_window} AS step",
            f"lag(dataset_version) {version_window} AS previous_version",
            f"lead(dataset_version) {version_window} IS NULL AS is_last",
        )
    )
    lines = manifests.filter("image_url IS NOT NULL").join(versions, "dataset_version")
    diff_sides = lines.selectExpr(
        *MANIFEST_COLUMNS,
        f"stack(2, step, {new_mask}, if(is_last, NULL, step + 1), {old_mask}) AS (step, side)",
    ).filter("step > 1")
    value_diffs = (
        diff_sides.selectExpr(
            "step",
            "image_url",
            "side",
            "stack(2, true, label, false, split) AS (is_label, value)",
        )
        .groupBy("step", "image_url", "is_label", "value")
        .agg(F.bit_or("side").alias("sides"))
        .withColumn("differs", F.expr(f"value IS NOT NULL AND sides != {both_mask}"))
    )
    per_url = (
        value_diffs.filter("is_label OR differs")
        .groupBy("step", "image_url")
        .agg(
            F.bit_or("sides").alias("sides"),
            F.expr(
                f"bit_or(sides) = {both_mask} AND bool_or(is_label AND differs) AS label_changed"
            ),
            F.expr(
                f"bit_or(sides) = {both_mask} AND bool_or(NOT is_label AND differs) AS split_changed"
            ),
        )
    )
    changes = per_url.filter(f"sides != {both_mask} OR label_changed OR split_changed")
    return changes.join(versions, "step").selectExpr(
        "dataset_version",
        "image_url",
        "previous_version",
        f"CASE sides WHEN {new_mask} THEN 'added' WHEN {old_mask} THEN 'removed' ELSE 'changed' END AS change_kind",
        "label_changed",
        "split_changed",
    )


def manifest_line_error() -> Column:
    """Return the validation error code for a manifest line, or null if the line is valid."""
    return F.expr(f"""CASE WHEN image_url IS NULL THEN 'no_url'
                 WHEN (label IN {LABELS}) IS NOT TRUE THEN 'unknown_label'
                 WHEN (split IN {SPLITS}) IS NOT TRUE THEN 'unknown_split' END""")


def restoration(
    manifests: DataFrame, catalog: DataFrame, file_hashes: DataFrame
) -> DataFrame:
    """Map each distinct valid manifest line to its catalog record, source file in `file_hashes` and restore path.

    A URL resolves to its record with the lowest id. If that record has a hash, the first file with the same hash is
    'verified', regardless of its current location. Otherwise the file at the record's path is 'unverified'. A line is
    'missing' if no file matches, and 'unknown' if its URL is not in the catalog.
    """
    grouped_lines = manifests.filter(manifest_line_error().isNull()).groupBy(
        "dataset_version", *MANIFEST_COLUMNS
    )
    locator_expr = "coalesce('hash:' || image_hash, 'path:' || path) AS locator"
    by_url = catalog.filter("image_url IS NOT NULL").groupBy("image_url")
    records = by_url.agg(
        F.expr(f"min(struct(id AS catalog_id, {locator_expr})) AS first")
    ).select("image_url", "first.*")
    first_per_hash = file_hashes.groupBy("image_hash").agg(
        F.expr("min(struct(path, length)) AS first")
    )
    files = first_per_hash.selectExpr(
        "'hash:' || image_hash AS locator", "'verified' AS outcome", "first.*"
    ).union(file_hashes.selectExpr("'path:' || path", "'unverified'", "path", "length"))
    resolved = skew_safe_join(checkpoint(records), files, ["locator"]).fillna(
        {"outcome": "missing"}
    )

    file_name = paths.file_name("path")
    suffix = F.when(
        paths.has_extension(file_name, IMAGE_EXTENSIONS),
        F.lower(paths.suffix(file_name)),
    ).otherwise("")
    restored_path = F.when(
        F.col("path").isNotNull(),
        paths.split_path("split", "label", F.concat("catalog_id", suffix)),
    )
    return (
        grouped_lines.agg(F.count("*").alias("n_lines"))
        .join(resolved, "image_url", "left")
        .fillna({"outcome": "unknown"})
        .select(
            "dataset_version",
            *MANIFEST_COLUMNS,
            "n_lines",
            "catalog_id",
            "outcome",
            "path",
            "length",
        )
        .withColumn("restored_path", restored_path)
    )
