"""Tests for folder trees and the ingest, curation and split jobs."""

import hashlib
import math
from collections import Counter
from pathlib import Path

import pytest

from fretscope import schemas
from fretscope.domain import (
    CURATED_FOLDERS,
    IMAGE_EXTENSIONS,
    LAYOUT_FOLDERS,
    RAW_FOLDERS,
    SPLIT_FOLDERS,
    SPLIT_RATIOS,
)
from fretscope.operators.shaping import is_auto_broadcastable
from fretscope.plans import collection
from fretscope.plans.catalog import Catalog
from fretscope.plans.datasets import restore_versions
from fretscope.queries import collection as queries
from fretscope.queries.collection_sql import NAME_PARTS
from fretscope.shipping import ship_java
from fretscope.sources import folders
from fretscope.sources.folders import FolderTree, PackedFiles
from fretscope.sources.store import Table
from fretscope.sources.tables import create_small_df
from fretscope.sources.taskfiles import STAGING_FOLDER, TaskFileSystem
from tests.helpers import (
    at,
    collect_by_key,
    record,
    collect_rows,
    run_sql,
    read_stored_rows,
    make_uuid,
)
from tests.pictures import file_row, gif_header, random_pixels, png

EDGE_CASE_FILENAMES = [
    ".hidden.jpg",
    "_under.JPG",
    "a b%20[1]*.png",
    "木目:é.webp",
    ".x.jpg.crc",
    "packed.gz",
    "_SUCCESS",
]


def packed(spark, rows) -> PackedFiles:
    return PackedFiles(create_small_df(spark, rows, schemas.IMAGE_FILES))


def picture(seed: int) -> bytes:
    return png(random_pixels(3, 4, seed=seed))


def read_file_tree(root: Path) -> dict[str, bytes]:
    return {
        path.relative_to(root).as_posix(): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def test_unpack_and_read_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "_BYTES_PER_BATCH", 3)
    rows = [
        file_row(f"raw/{name}", b"x" * i, at(microseconds=i))
        for i, name in enumerate(EDGE_CASE_FILENAMES + list("abcdefghijk"))
    ]
    tree = packed(spark, rows).unpack(f"{tmp_path}/my data")
    assert collect_by_key(tree.read_files("raw"), "path") == {
        row["path"]: row for row in rows
    }


def test_list_files_filters_by_folder_extension_and_depth(spark, tmp_path):
    paths = [
        "top.jpg",
        "a/one.JPG",
        "a/two.txt",
        "a/b.jpg/c/d/e/f/deep.jpg",
        "ab/other.jpg",
    ]
    tree = packed(spark, map(file_row, paths)).unpack(f"{tmp_path}/data")
    tree.make_folders(["a/empty"])
    assert set(collect_by_key(tree.list_files(recursive=True), "path")) == set(paths)
    assert set(collect_by_key(tree.list_files(), "path")) == {"top.jpg"}
    assert set(
        collect_by_key(
            tree.list_files("a/", extensions=["jpg"], recursive=True), "path"
        )
    ) == {paths[1], paths[3]}
    assert set(
        collect_by_key(tree.list_files("a", "missing", extensions=[".jpg"]), "path")
    ) == {paths[1]}


def test_remote_listing_matches_local_listing(spark, tmp_path):
    paths = [".hidden.jpg", "a/_under.JPG", "a/b%20[1] é/_SUCCESS", "a/b/c/d/e/.deep"]
    local_tree = packed(
        spark, [file_row(path, b"x" * i) for i, path in enumerate(paths)]
    ).unpack(f"{tmp_path}/data")
    (tmp_path / "data" / STAGING_FOLDER / "half").write_bytes(b"written")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.images.link./mount", tmp_path.as_uri()
    )
    remote_tree = FolderTree(spark, "viewfs://images/mount/data")
    listing = collect_by_key(remote_tree.list_files(recursive=True), "path")
    assert set(listing) == set(paths) and listing == collect_by_key(
        local_tree.list_files(recursive=True), "path"
    )
    assert set(
        collect_by_key(remote_tree.list_files("a", "missing", ".hidden.jpg"), "path")
    ) == {"a/_under.JPG"}


def test_large_folder_listing_is_paginated(spark):
    loader = ship_java(spark.sparkContext, "tests", "PagedStore.java")
    configuration = spark._jvm.org.apache.hadoop.conf.Configuration()
    configuration.set("fs.paged.impl", "tests.PagedStore")
    configuration.setClassLoader(loader)
    spark._jvm.org.apache.hadoop.fs.Path("paged:/store").getFileSystem(configuration)

    tree = FolderTree(spark, "paged:/store")
    huge_listing_df = tree.entries(
        spark.createDataFrame([(str(10**15),)], "path string")
    )
    assert [row.path[17] for row in huge_listing_df.take(4)] == ["_", ".", "_", "."]
    totals = (
        tree.list_files("300000")
        .selectExpr("count(DISTINCT path)", "sum(length)")
        .first()
    )
    assert totals == (300_000, sum(range(300_000)))


def test_listing_is_not_auto_broadcast(spark, tmp_path):
    assert not is_auto_broadcastable(
        FolderTree(spark, str(tmp_path)).list_files().select("path")
    )


def test_create_rejects_overwrite_and_path_traversal(tmp_path):
    fs = TaskFileSystem(f"file:{tmp_path}/data")
    fs.create("a/b", b"first")
    fs.create("a/b", b"first")
    with pytest.raises(FileExistsError):
        fs.create("a/b", b"other")
    with pytest.raises(ValueError, match="leaves its root"):
        fs.create("a/../../escaped", b"")
    assert read_file_tree(tmp_path) == {"data/a/b": b"first"}


def test_init_layout_is_idempotent(spark, tmp_path):
    collection.init_layout(spark, str(tmp_path))
    (tmp_path / "curated/electric/a.png").write_bytes(b"kept")
    collection.init_layout(spark, str(tmp_path))
    assert sum((tmp_path / folder).is_dir() for folder in set(LAYOUT_FOLDERS)) == 16
    assert read_file_tree(tmp_path) == {"curated/electric/a.png": b"kept"}


def test_ingest_reports_outcomes_and_is_idempotent(spark, tmp_path):
    files = {
        "raw/reddit/acoustic/same.jpg": (b"", ("unreadable", None)),
        "raw/reddit/acoustic/same.png": (picture(1), ("inserted", 42)),
        "raw/reddit/electric/same.png": (picture(2), ("skipped", None)),
        "raw/reddit/electric/held.png": (picture(3), ("skipped", None)),
        "raw/myself/electric/_held.WEBP": (gif_header(2, 2), ("inserted", 41)),
        "raw/unsplash/electric/x-abcdefghijk-unsplash.png": (
            picture(1),
            ("inserted", 43),
        ),
    }
    ignored_files = [
        file_row(path, picture(4))
        for path in (
            "raw/reddit/Electric/a.png",
            "raw/reddit/electric/b/c.png",
            "raw/reddit/electric/d",
        )
    ]
    tree = packed(
        spark,
        [file_row(path, content) for path, (content, _) in files.items()]
        + ignored_files,
    ).unpack(f"{tmp_path}/data")
    initial_df = create_small_df(
        spark,
        [record(id=40, internal_id=make_uuid(1), source_id="held")],
        schemas.CATALOG,
    )

    outcomes = collection.ingest(spark, tree.root, f"{tmp_path}/catalog", initial_df)
    assert collect_by_key(outcomes, "path", "outcome", "id") == {
        path: expected for path, (_, expected) in files.items()
    }
    catalog = Catalog(spark, f"{tmp_path}/catalog")
    first_run = collect_by_key(catalog.read(), "internal_id")
    assert sorted(row["source_id"] for row in first_run.values()) == [
        "_held",
        "abcdefghijk",
        "held",
        "same",
    ]

    assert (
        collection.ingest(spark, tree.root, f"{tmp_path}/catalog")
        .filter("outcome = 'inserted'")
        .isEmpty()
    )
    assert collect_by_key(catalog.read(), "internal_id") == first_run
    assert collect_by_key(catalog.unreadable_files.read(), "path", "violations") == {
        "raw/reddit/acoustic/same.jpg": ["height", "width"]
    }


def test_incremental_ingest_reads_only_new_and_changed_files(
    spark, tmp_path, monkeypatch
):
    tree = packed(
        spark, [file_row(f"raw/reddit/acoustic/{name}.png") for name in "ab"]
    ).unpack(f"{tmp_path}/data")
    collection.ingest(spark, tree.root, f"{tmp_path}/catalog")
    for name in "bc":
        (tmp_path / f"data/raw/reddit/acoustic/{name}.png").write_bytes(picture(1))
    with_content = FolderTree.with_content
    files_read = []
    monkeypatch.setattr(
        FolderTree,
        "with_content",
        lambda tree, df: files_read.extend(collect_rows(df)) or with_content(tree, df),
    )
    outcomes = collect_by_key(
        collection.ingest(spark, tree.root, f"{tmp_path}/catalog"),
        "source_id",
        "outcome",
    )
    assert outcomes == {"a": "unreadable", "b": "inserted", "c": "inserted"}
    assert sorted(row["path"][-5:] for row in files_read) == ["b.png", "c.png"]


def test_read_partition_count_scales_with_total_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "_BYTES_PER_TASK", 10)
    tree = packed(spark, [file_row(name, b"x" * 500) for name in "ab"]).unpack(
        str(tmp_path)
    )
    assert tree.read_files().rdd.getNumPartitions() == 100


def test_ingest_directory_rejects_unknown_source_or_label_before_writing(
    spark, tmp_path
):
    tree = FolderTree(spark, str(tmp_path))
    catalog = Catalog(spark, f"{tmp_path}/catalog")
    for source, label in (("reddit", "electric"), ("REDDIT", None)):
        with pytest.raises(ValueError, match="must be one of"):
            collection.ingest_directory(tree, "", source, label, catalog)
    assert not list(tmp_path.iterdir())


def test_ingest_directory_on_stored_files(spark, data_dir):
    catalog = read_stored_rows(data_dir, "image_catalog")
    probes = collect_by_key(queries.probe_files(spark, data_dir), "path", "width")
    existing_keys = {(row["source"], row["source_id"]) for row in catalog}
    last_id = max(row["id"] for row in catalog)
    parsed_files = sorted(run_sql(NAME_PARTS, data_dir), key=lambda file: file["path"])
    expected = []
    for call_no, (directory, source, label) in enumerate(
        queries._DIRECTORY_CALLS, start=1
    ):
        for file in parsed_files:
            if (
                file["path"].rpartition("/")[0] == directory
                and file["suffix"].lower()[1:] in IMAGE_EXTENSIONS
            ):
                key = source, file["source_id"]
                outcome = (
                    "unreadable"
                    if probes[file["path"]] is None
                    else "skipped" if key in existing_keys else "inserted"
                )
                if outcome == "inserted":
                    existing_keys = existing_keys | {key}
                    last_id = last_id + 1
                new_id = last_id if outcome == "inserted" else None
                expected.append((call_no, file["path"], source, label, outcome, new_id))
    outcomes = queries.ingest_directory(spark, data_dir).select(
        "call_no", "path", "source", "label", "outcome", "id"
    )
    assert sorted(outcomes.collect()) == expected


def test_ingest_creates_missing_layout_and_catalog(spark, tmp_path):
    assert collection.ingest(spark, f"{tmp_path}/data", f"{tmp_path}/catalog").isEmpty()
    assert (tmp_path / "data/splits/val/acoustic").is_dir()
    assert Catalog(spark, f"{tmp_path}/catalog").versions.exists()


@pytest.mark.parametrize("as_tree", [False, True])
def test_curation_keeps_oldest_duplicate_and_resolves_name_collisions(
    spark, tmp_path, as_tree
):
    source = packed(
        spark,
        [
            file_row("raw/reddit/acoustic/young.png", picture(1), at(days=1)),
            file_row("raw/unsplash/electric/a.png", picture(1), at(days=0)),
            file_row("raw/myself/electric/a.png", picture(2), at(days=2)),
            file_row("raw/reddit/electric/a.png", picture(3), at(days=2)),
            file_row("raw/reddit/electric/moving.png", gif_header(2, 2)),
        ],
    )
    source = source.unpack(f"{tmp_path}/old") if as_tree else source
    for _ in range(2):
        decisions = collect_rows(
            collection.curate(spark, source, f"{tmp_path}/new", f"{tmp_path}/report")
        )
        written = read_file_tree(tmp_path / "new")
        assert sorted(written.values()) == sorted(map(picture, (1, 2, 3)))
        assert written["curated/electric/a.png"] == picture(1)
        assert {row["curated_path"] for row in decisions} == {None, *written}
        assert Counter(row["outcome"] for row in decisions) == {
            "kept": 3,
            "duplicate": 1,
            "invalid": 1,
        }
        assert {row["reason"] for row in decisions} == {
            None,
            "copy_of_kept_file",
            "unsupported_format",
        }


def test_splits_group_duplicates_and_are_stable_across_runs(spark, tmp_path):
    rows = [
        file_row(f"{CURATED_FOLDERS[i % 2]}/{i}.png", picture(i % 5)) for i in range(15)
    ]
    first_run = collect_rows(
        collection.build_splits(
            spark, packed(spark, rows[:7]), f"{tmp_path}/new", f"{tmp_path}/report"
        )
    )
    second_run = collect_rows(
        collection.build_splits(
            spark, packed(spark, rows[::-1]), f"{tmp_path}/new", f"{tmp_path}/report"
        )
    )
    assert all(row in second_run for row in first_run)
    assert len({(row["image_hash"], row["split"]) for row in second_run}) == 5
    content_by_path = {row["path"]: row["content"] for row in rows}
    assert read_file_tree(tmp_path / "new") == {
        row["split_path"]: content_by_path[row["path"]] for row in second_run
    }
    assert all((tmp_path / "new" / folder).is_dir() for folder in SPLIT_FOLDERS)
    assert FolderTree(spark, f"{tmp_path}/new").list_files(recursive=True).count() == 15


@pytest.mark.parametrize("as_tree", [False, True])
def test_restore_versions_locates_images_by_hash_or_path(spark, tmp_path, as_tree):
    files = {
        "moved/one.PNG": picture(1),
        "raw/one.png": picture(2),
        "z/copy.png": picture(1),
        "raw/three": picture(3),
    }
    source = packed(spark, [file_row(*file) for file in files.items()])
    source = source.unpack(f"{tmp_path}/old") if as_tree else source
    records = [
        record(
            id=1,
            image_url="one",
            path="raw/one.png",
            image_hash=hashlib.sha256(picture(1)).hexdigest(),
        ),
        record(id=2, image_url="one", path="raw/three"),
        record(id=3, image_url="three", path="raw/three"),
        record(id=4, image_url="changed", path="raw/three", image_hash="0" * 64),
    ]
    entries = [("v1", "one", "electric", "train")] * 2 + [
        ("v1", "one", "acoustic", "val")
    ]
    entries += [
        ("v1", url, "acoustic", "val") for url in ("three", "changed", "other", None)
    ]
    entries += [
        ("../v2", "one", "Electric", "train"),
        ("../v2", "one", "electric", None),
    ]
    manifest_rows = [
        dict(zip(("dataset_version", "image_url", "label", "split"), entry))
        for entry in entries
    ]
    tables = create_small_df(
        spark, manifest_rows, schemas.SPLIT_MANIFESTS
    ), create_small_df(spark, records, schemas.CATALOG)
    for _ in range(2):
        restored_df = restore_versions(
            *tables, source, f"{tmp_path}/new", f"{tmp_path}/report"
        )
        assert read_file_tree(tmp_path / "new") == {
            "version-v1/splits/train/electric/1.png": picture(1),
            "version-v1/splits/val/acoustic/1.png": picture(1),
            "version-v1/splits/val/acoustic/3": picture(3),
        }
    counts = collect_by_key(
        restored_df.groupBy("outcome").sum("n_lines"), "outcome", "sum(n_lines)"
    )
    assert counts == {"verified": 3, "unverified": 1, "missing": 1, "unknown": 1}
    assert all(
        (tmp_path / "new/version-..%2Fv2" / folder).is_dir() for folder in SPLIT_FOLDERS
    )
    reasons = collect_by_key(
        Table(spark, f"{tmp_path}/report/left_out").read(), "reason"
    )
    assert set(reasons) == {
        "no_url",
        "unknown_label",
        "unknown_split",
        "missing",
        "unknown",
    }


def test_build_splits_reads_each_file_once(spark, tmp_path, monkeypatch):
    source = packed(
        spark, [file_row(f"{CURATED_FOLDERS[0]}/{i}.png", picture(i)) for i in range(6)]
    )
    curated_df = source.read_files(*CURATED_FOLDERS)
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        PackedFiles,
        "read_files",
        lambda *_: curated_df.mapInArrow(count_rows, curated_df.schema),
    )
    assert (
        collection.build_splits(
            spark, source, f"{tmp_path}/new", f"{tmp_path}/report"
        ).count()
        == 6
    )
    assert n_read.value == 6


@pytest.fixture(scope="module")
def candidates(spark, data_dir) -> list[dict]:
    """Stored raw files with an image extension, merged with probe results and filename parts, sorted by path."""
    probes = collect_by_key(queries.probe_files(spark, data_dir), "path")
    name_parts = {row["path"]: row for row in run_sql(NAME_PARTS, data_dir)}
    enriched_files = [
        file | probes[file["path"]] | name_parts[file["path"]]
        for file in read_stored_rows(data_dir, "image_files")
    ]
    raw_files = [
        file
        for file in enriched_files
        if file["path"].rpartition("/")[0] in RAW_FOLDERS
    ]
    return sorted(
        (
            file
            for file in raw_files
            if file["suffix"].lower() in (".jpg", ".jpeg", ".png", ".webp")
        ),
        key=lambda file: file["path"],
    )


def test_ingest_on_stored_files(spark, data_dir, candidates):
    catalog = read_stored_rows(data_dir, "image_catalog")
    existing_keys = {(row["source"], row["source_id"]) for row in catalog}
    last_id = max(row["id"] for row in catalog)
    expected = {}
    for file in candidates:
        key = (file["path"].split("/")[1].upper(), file["source_id"])
        outcome = (
            "unreadable"
            if file["width"] is None
            else "skipped" if key in existing_keys else "inserted"
        )
        if outcome == "inserted":
            existing_keys.add(key)
            last_id += 1
        expected[file["path"]] = (
            *key,
            file["length"],
            file["modified_at"],
            outcome,
            last_id if outcome == "inserted" else None,
        )
    outcomes = queries.ingest_raw_folders(spark, data_dir)
    assert (
        collect_by_key(
            outcomes,
            "path",
            "source",
            "source_id",
            "filesize_bytes",
            "acquired_at",
            "outcome",
            "id",
        )
        == expected
    )


def test_curation_on_stored_files(spark, data_dir, candidates):
    oldest_path_by_hash = {}
    for file in sorted(candidates, key=lambda file: file["modified_at"]):
        oldest_path_by_hash.setdefault(
            file["image_hash"], file["path"] if file["is_valid"] else None
        )
    decisions = collect_by_key(queries.curate_raw_images(spark, data_dir), "path")
    assert {path: row["kept_path"] for path, row in decisions.items()} == {
        file["path"]: oldest_path_by_hash[file["image_hash"]] for file in candidates
    }
    assert len({row["curated_path"] for row in decisions.values()}) == len(
        {None, *oldest_path_by_hash.values()}
    )


def test_build_splits_on_stored_files(spark, data_dir):
    assignments = collect_by_key(queries.build_split_folders(spark, data_dir), "path")
    curated_files = [
        file
        for file in read_stored_rows(data_dir, "image_files")
        if file["path"].rpartition("/")[0] in CURATED_FOLDERS
    ]
    assert {path: row["image_hash"] for path, row in assignments.items()} == {
        file["path"]: hashlib.sha256(file["content"]).hexdigest()
        for file in curated_files
    }
    counts = Counter(
        {row["image_hash"]: row["split"] for row in assignments.values()}.values()
    )
    for split, ratio in SPLIT_RATIOS.items():
        assert abs(counts[split] - counts.total() * ratio) <= 1 + 4 * math.sqrt(
            counts.total() * ratio * (1 - ratio)
        )
