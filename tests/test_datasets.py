import csv
import math
import re
from collections import Counter

from fretscope import schemas
from fretscope.domain import SPLIT_RATIOS
from fretscope.operators import datasets
from fretscope.plans.datasets import export_manifests
from fretscope.queries import datasets as queries
from fretscope.sources.store import Table
from fretscope.sources.tables import create_small_df
from tests.helpers import at, collect_by_key, record, collect_rows, read_stored_rows


def make_manifests_df(spark, versions: dict[str, list[tuple]]):
    rows = [
        {
            "dataset_version": version,
            "committed_at": at(days=day),
            **dict(zip(datasets.MANIFEST_COLUMNS, entry)),
        }
        for day, (version, entries) in enumerate(versions.items())
        for entry in entries
    ]
    return create_small_df(spark, rows, schemas.SPLIT_MANIFESTS)


def test_manifests_round_trip_through_standard_csv_reader(spark, tmp_path):
    urls = [
        'https://a.example/?crop=0,0&alt="front view"',
        " padded ",
        "木目\\",
        "two\nlines",
        "carriage\rreturn",
        "#first",
        "",
        "same",
        "same",
    ]
    catalog = create_small_df(
        spark,
        [record(id=i, image_url=url) for i, url in enumerate([*urls, None])],
        schemas.CATALOG,
    )
    assignments = collect_rows(export_manifests(catalog, str(tmp_path)).drop("id"))
    assert sorted(row["image_url"] for row in assignments) == sorted(urls)

    written_rows = []
    for path in tmp_path.glob("manifests/*/list=*/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            csv_rows = list(csv.DictReader(file))
        assert {f"list={row['split']}" for row in csv_rows} == {path.parent.name}
        written_rows += csv_rows
    assert Counter(tuple(row.items()) for row in written_rows) == Counter(
        tuple(row.items()) for row in assignments
    )
    assert list(
        collect_by_key(Table(spark, f"{tmp_path}/without_url").read(), "id")
    ) == [len(urls)]
    assert sum(
        row["n_images"]
        for row in collect_rows(Table(spark, f"{tmp_path}/counts").read())
    ) == len(urls)


def test_fingerprints_depend_on_content_but_not_row_order(spark):
    a = ("a", "acoustic", "train")
    b = ("b", "electric", "val")
    distinct_versions = {
        "plain": [a, b],
        "repeated": [a, b, a, a],
        "other_repeats": [a, b, b, b],
        "swapped": [("a", "electric", "train"), ("b", "acoustic", "val")],
        "null": [(None, "x", "y")],
        "empty": [("", "x", "y")],
        "shifted": [("x", "", "y")],
        "dash": [("-", "x", "y")],
    }
    manifests_df = make_manifests_df(spark, distinct_versions | {"a_revert": [b, a]})
    registry = collect_by_key(
        datasets.build_version_registry(manifests_df),
        "dataset_version",
        "fingerprint",
        "same_as",
    )
    assert {version: same_as for version, (_, same_as) in registry.items()} == {
        **{v: v for v in distinct_versions},
        "a_revert": "plain",
    }
    assert all(
        re.fullmatch("[0-9a-f]{64}", fingerprint)
        for fingerprint, _ in registry.values()
    )
    repartitioned_registry_df = datasets.build_version_registry(
        manifests_df.repartition(3)
    )
    assert (
        collect_by_key(
            repartitioned_registry_df, "dataset_version", "fingerprint", "same_as"
        )
        == registry
    )


def test_diff_versions_compares_sets_and_ignores_nulls(spark):
    versions = {
        "z_old": [
            ("kept", "acoustic", "train"),
            ("kept", None, "val"),
            ("gone", None, None),
            ("moved", "acoustic", "train"),
        ],
        "a_new": [
            ("kept", "acoustic", "val"),
            ("kept", "acoustic", "train"),
            ("moved", "acoustic", None),
            (None, "x", "y"),
        ],
        "empty": [(None, None, None)],
    }
    changes = {
        tuple(row.values())
        for row in collect_rows(
            datasets.diff_versions(make_manifests_df(spark, versions))
        )
    }
    assert changes == {
        ("a_new", "gone", "z_old", "removed", False, False),
        ("a_new", "moved", "z_old", "changed", False, True),
        ("empty", "kept", "a_new", "removed", False, False),
        ("empty", "moved", "a_new", "removed", False, False),
    }


def test_version_registry_on_stored_manifests(spark, data_dir):
    contents = {}
    for row in sorted(
        read_stored_rows(data_dir, "split_manifests"),
        key=lambda row: (row["committed_at"], row["dataset_version"]),
    ):
        contents.setdefault(row["dataset_version"], Counter())[
            row["image_url"], row["label"], row["split"]
        ] += 1
    expected = {
        version: (
            content.total(),
            next(other for other in contents if contents[other] == content),
        )
        for version, content in contents.items()
    }
    assert (
        collect_by_key(
            queries.dataset_version(spark, data_dir),
            "dataset_version",
            "n_rows",
            "same_as",
        )
        == expected
    )


def test_split_assignment_on_stored_catalog(spark, data_dir):
    assignments = collect_by_key(
        queries.export_split_manifests(spark, data_dir),
        "id",
        "image_url",
        "label",
        "split",
    )
    assert set(assignments) == {
        row["id"]
        for row in read_stored_rows(data_dir, "image_catalog")
        if row["image_url"] is not None
    }
    for target_label in ("acoustic", "electric"):
        counts = Counter(
            split
            for _, label, split in set(assignments.values())
            if label == target_label
        )
        for split, ratio in SPLIT_RATIOS.items():
            assert abs(counts[split] - counts.total() * ratio) <= 1 + 4 * math.sqrt(
                counts.total() * ratio * (1 - ratio)
            )
