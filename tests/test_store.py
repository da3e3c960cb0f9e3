import pytest

from fretscope.sources import filesystem
from fretscope.sources.store import Table
from tests.helpers import collect_by_key


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_append_and_replace(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(2))
    table.append_new(spark.range(4), ["id"])
    assert ids(table.read()) == [0, 1, 2, 3]

    table.replace(table.read().filter("id > 1"), "trim")
    table.append(spark.range(9, 10))
    reopened = Table(spark, str(tmp_path))
    assert ids(reopened.read()) == [2, 3, 9]
    assert ids(reopened.read(before="trim")) == [0, 1, 2, 3]
    assert ids(reopened.read_history()) == [0, 1, 2, 2, 3, 3, 9]


def test_append_is_idempotent_per_token(spark, tmp_path):
    Table(spark, str(tmp_path)).append(spark.range(2), "batch-0")
    assert ids(
        Table(spark, str(tmp_path)).append(
            lambda: pytest.fail("computed again"), "batch-0"
        )
    ) == [0, 1]
    with pytest.raises(ValueError, match="token"):
        Table(spark, str(tmp_path)).append(spark.range(2), "../elsewhere")


def test_read_ignores_incomplete_commits(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(80).selectExpr("if(id = 79, raise_error('lost'), id) AS id")
        )
    no_marker_writer = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{tmp_path}/commit=000000002.replace..stopped")
    assert ids(table.read()) == [0, 1]


def test_read_latest_returns_latest_row_per_key(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(2).selectExpr("id", "'old' AS state"))
    table.append(spark.range(1, 3).selectExpr("id", "'new' AS state"))
    assert collect_by_key(table.read_latest(["id"]), "id", "state") == {
        0: "old",
        1: "new",
        2: "new",
    }


def test_compaction_bounds_read_cost_across_upserts(spark, tmp_path):
    table, rows_read = Table(spark, str(tmp_path)), []
    for batch in range(18):
        table.append(spark.range(0, 3, 1, 1).selectExpr("id", f"{batch} AS state"))
        table.compact_latest(["id"])
        rows_read.append(3 * len(table.read().inputFiles()))
    assert max(rows_read) == 24 and collect_by_key(
        table.read_latest(["id"]), "id", "state"
    ) == dict.fromkeys(range(3), 17)


def test_empty_partitioned_commit_is_readable(spark, tmp_path):
    df = spark.range(3).selectExpr("id", "string(id % 2) AS part")
    table = Table(spark, str(tmp_path), partition_by=["part"])
    assert ids(table.append(df.limit(0))) == []
    assert ids(table.append_new(df, ["part", "id"])) == [0, 1, 2]
    assert ids(table.append_new(df, ["part", "id"])) == []
    assert ids(table.append_new(df.limit(0), ["part", "id"])) == []
    assert collect_by_key(table.read(), "id", "part") == {0: "0", 1: "1", 2: "0"}


def test_success_marker_checks_do_not_grow_with_commit_count(
    spark, tmp_path, monkeypatch
):
    for number in range(1, 301):
        (tmp_path / f"commit={number:09d}.append.batch-{number}.0").mkdir()
        (tmp_path / f"commit={number:09d}.append.batch-{number}.0/_SUCCESS").touch()
    table = Table(spark, str(tmp_path))
    original_matching = filesystem.matching
    glob_results = []
    assert len(table.commits()) == 300
    monkeypatch.setattr(
        filesystem,
        "matching",
        lambda *args: glob_results.append(original_matching(*args)) or glob_results[-1],
    )
    for token in ("batch-301", "batch-302"):
        table.append(spark.range(1), token)
    assert table.has("batch-7") and len(table.commits("batch-302")) == 301
    assert max(map(len, glob_results)) == 2


def test_reader_detects_new_and_rolled_back_commits(spark, tmp_path):
    reader = Table(spark, str(tmp_path))
    writer = Table(spark, str(tmp_path))
    for n_appends in (1, 1, 3):
        for _ in range(n_appends):
            writer.append(spark.range(1))
        assert reader.commits() == Table(spark, str(tmp_path)).commits()
    max(tmp_path.glob("commit=*/_SUCCESS")).unlink()
    assert [commit.number for commit in reader.commits()] == [1, 2, 3, 4]
