import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from fretscope import schemas
from fretscope.domain import CLASSES, LABELS, RAW_FOLDERS, SPLIT_FOLDERS, SPLITS
from fretscope.imaging.headers import with_image_header
from fretscope.imaging.tensors import to_tensors
from fretscope.models.registry import load_network
from fretscope.operators import shaping, tuning
from fretscope.operators import training as fitting
from fretscope.operators.scoring import classified
from fretscope.plans import training
from fretscope.queries import inputs
from fretscope.queries import training as queries
from fretscope.scratch import checkpoint, shared_folder
from fretscope.sources.folders import PackedFiles
from fretscope.sources.store import Table
from fretscope.sources.tables import read_table, create_small_df
from tests.helpers import (
    get_formatted_plan,
    collect_by_key,
    record,
    collect_rows,
    read_stored_rows,
)
from tests.pictures import file_row, instrument, read_png


def held_out_accuracy(rows: list[dict], classes=LABELS) -> float:
    test_rows = [
        row
        for row in rows
        if row["split"] == "test" and row["label"] in classes and row["predicted_class"]
    ]
    return sum(row["predicted_class"] == row["label"] for row in test_rows) / len(
        test_rows
    )


def clusters(
    spark, labels: list[str], splits: list[str], flip_test_labels: bool = False
):
    rng = np.random.default_rng(0)
    rows = [
        {
            "image_id": i,
            "split": split,
            "label": (
                LABELS[label == "acoustic"]
                if flip_test_labels and split == "test"
                else label
            ),
            "features": rng.normal(CLASSES.index(label), 1, 64).tolist(),
        }
        for i, (label, split) in enumerate(
            (label, split) for label in labels for split in splits
        )
    ]
    return create_small_df(spark, rows, schemas.IMAGE_FEATURES)


def test_train_head_saves_model_and_metrics_without_test_label_leakage(spark, tmp_path):
    experiment = training.Experiment(spark, str(tmp_path))
    splits = ["train"] * 8 + ["test"] * 3 + [None]
    baseline_scores, flipped_scores = (
        collect_by_key(
            training.train_head(
                clusters(spark, LABELS, splits, flip), experiment, run_id=f"flip-{flip}"
            ),
            "image_id",
            "electric",
        )
        for flip in (False, True)
    )
    assert len(baseline_scores) == 24 and baseline_scores == pytest.approx(
        flipped_scores, abs=1e-4
    )

    saved_model = collect_by_key(experiment.models.read(), "model_version")[
        "flip-False"
    ]
    assert (
        saved_model["input_kind"],
        len(saved_model["fc_weight"]),
        len(saved_model["fc_bias"]),
    ) == ("features", 128, 2)
    metrics = {
        run_id: dict(pairs)
        for run_id, pairs in collect_by_key(
            experiment.runs.read(), "run_id", "metrics"
        ).items()
    }
    assert (
        metrics["flip-False"]["test_accuracy"],
        metrics["flip-False"]["test_recall_electric"],
    ) == (1.0, 1.0)
    assert (
        metrics["flip-True"]["test_electric_as_acoustic"],
        metrics["flip-True"]["test_precision_electric"],
    ) == (
        3.0,
        0.0,
    )


def test_no_model_is_trained_when_a_class_is_missing(spark, tmp_path):
    experiment = training.Experiment(spark, str(tmp_path))
    scored_df = training.train_head(
        clusters(spark, LABELS, ["train"]), experiment, CLASSES
    )
    assert (
        list(
            collect_by_key(
                scored_df, "image_id", "not_guitar", "predicted_class"
            ).values()
        )
        == [(None, None)] * 2
    )
    sweep_runs = collect_rows(
        training.sweep_weight_decay(
            clusters(spark, ["electric"], SPLITS), experiment, [0.1, 1.0]
        )
    )
    assert [dict(run["settings"])["is_best"] for run in sweep_runs] == ["False"] * 2
    assert [dict(run["metrics"]) for run in sweep_runs] == [
        {"train_n": 1, "val_n": 1}
    ] * 2
    assert not experiment.models.exists()


def test_heads_trained_on_stored_features_meet_accuracy_thresholds(spark, data_root):
    assert (
        held_out_accuracy(
            collect_rows(queries.train_classifier_head(spark, f"{data_root}/sf0.1"))
        )
        >= 0.90
    )
    scored_rows = collect_rows(queries.train_catch_class(spark, f"{data_root}/sf0.1"))
    assert (
        held_out_accuracy(scored_rows, CLASSES) >= 0.87
        and held_out_accuracy(scored_rows, ["not_guitar"]) >= 0.80
    )
    assert all(
        sum(row[name] for name in CLASSES) == pytest.approx(1, abs=2e-4)
        for row in scored_rows
    )


def test_sweep_losses_match_newtons_method(spark, data_dir):
    def load_split(split: str) -> tuple[np.ndarray, np.ndarray]:
        rows = [
            row
            for row in read_stored_rows(data_dir, "image_features")
            if row["split"] == split and row["label"] in LABELS
        ]
        rows = [
            row
            for row in rows
            if len(row["features"] or []) == 64
            and np.isfinite(np.float64(row["features"])).all()
        ]
        return np.array([[*row["features"], 1] for row in rows]), np.array(
            [row["label"] == "electric" for row in rows]
        )

    (x, y), (val_x, val_y) = load_split("train"), load_split("val")
    runs_by_decay = collect_by_key(
        queries.head_hyperparameter_sweep(spark, data_dir), "weight_decay"
    )
    assert sorted(runs_by_decay) == [0.001, 0.01, 0.1, 1.0]
    for decay, row in runs_by_decay.items():
        weights = np.zeros(65)
        penalty = np.diag([decay] * 64 + [0])
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ weights))
            weights -= np.linalg.solve(
                x.T * (p * (1 - p)) @ x / len(y) + penalty,
                x.T @ (p - y) / len(y) + penalty @ weights,
            )
        assert (row["n_train"], row["n_val"]) == (len(y), len(val_y))
        assert row["train_loss"] == pytest.approx(
            np.logaddexp(0, (1 - 2 * y) * (x @ weights)).mean(), rel=2e-3
        )
        assert row["val_loss"] == pytest.approx(
            np.logaddexp(0, (1 - 2 * val_y) * (val_x @ weights)).mean(), rel=2e-3
        )
    assert [row for row in runs_by_decay.values() if row["is_best"]] == [
        min(runs_by_decay.values(), key=lambda row: row["val_loss"])
    ]


@pytest.mark.parametrize(
    "query", [queries.train_from_split_folders, queries.retrain_from_raw_folders]
)
def test_training_on_stored_images_meets_accuracy_threshold(spark, data_root, query):
    assert held_out_accuracy(collect_rows(query(spark, f"{data_root}/sf0.1"))) >= 0.82


def test_retraining_resumes_from_last_completed_stage(spark, tmp_path, monkeypatch):
    rows = [
        file_row(f"raw/reddit/{label}/{seed}.png", instrument(label, seed))
        for label in LABELS
        for seed in range(12)
    ]
    source = PackedFiles(
        create_small_df(
            spark, [*rows, file_row("raw/myself/acoustic/no.png")], schemas.IMAGE_FILES
        )
    )
    experiment = training.Experiment(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(fitting, "fit_head", lambda *args, **kwargs: 1 / 0)
        training.retrain(source, experiment, "march")
    assert not experiment.runs.exists()

    empty_source = PackedFiles(source.files.limit(0))
    for _ in range(2):
        scored_rows = collect_rows(training.retrain(empty_source, experiment, "march"))
        assert len(scored_rows) == 24 and all(
            row["predicted_class"] == row["label"] for row in scored_rows
        )
    (version,) = collect_rows(Table(spark, f"{tmp_path}/stages/march/version").read())
    assert collect_by_key(experiment.runs.read(), "run_id", "dataset_version") == {
        "march": version["fingerprint"]
    }
    assert (
        list(tmp_path.glob("stages/march/curation/*/outcome=invalid"))
        and len(experiment.models.commits()) == 1
    )

    rescored_df = classified(
        with_image_header(source.files).filter("is_valid"),
        load_network(experiment.models.read(), "march"),
    )
    assert collect_by_key(rescored_df, "path", "electric") == {
        row["path"]: row["electric"] for row in scored_rows
    }


def test_retraining_does_not_shuffle_image_bytes(
    spark, data_dir, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(shaping, "_SPLIT_BYTES", 0)
    source = inputs.read_packed_files(spark, data_dir)
    paths_df = source.files.select("path")
    digests_df = source.map_content(
        paths_df,
        RAW_FOLDERS,
        lambda df: df.selectExpr("path", "md5(content) AS digest"),
    )
    assert "StringStartsWith(path,raw/)" in (plan := get_formatted_plan(digests_df))
    assert (
        not re.search(r"Exchange\nInput \[\d+\]: \[[^\n]*\bcontent#", plan)
        and "Exchange" in plan
    )


def test_retraining_with_concert_images_improves_low_light_accuracy(spark, data_root):
    comparison_df = queries.retrain_with_concert_pictures(spark, f"{data_root}/sf0.1")
    rows = [row | {"split": "test"} for row in collect_rows(comparison_df)]
    lit_rows, dark_rows = (
        [row for row in rows if row["lighting"] == lighting]
        for lighting in ("lit", "dark")
    )
    assert held_out_accuracy(lit_rows) >= 0.78
    assert (
        held_out_accuracy(dark_rows, ["electric"]) >= 0.7
        and held_out_accuracy(dark_rows, ["acoustic"]) >= 0.35
    )
    baseline_rows = [
        row | {"predicted_class": LABELS[row["electric_before"] > 0.5]}
        for row in dark_rows
    ]
    assert held_out_accuracy(dark_rows) > held_out_accuracy(baseline_rows)


@pytest.fixture(scope="module")
def pretrained(spark, data_dir) -> tuning.TunableNetwork:
    tensors_df = read_table(spark, data_dir, "network_tensors")
    return tuning.TunableNetwork.of(
        inputs.load_pretrained_network(spark, data_dir),
        tensors_df,
        queries.LAST_CONV_LAYER,
    )


def test_fine_tuning_saves_each_epoch_and_is_independent_of_partitioning(
    spark, data_root, tmp_path, pretrained
):
    files_df = inputs.read_packed_files(spark, f"{data_root}/sf0.001").select(
        SPLIT_FOLDERS
    )
    experiment = training.Experiment(spark, str(tmp_path))
    settings = tuning.TuningSettings(epochs=2)
    baseline_rows, repartitioned_rows = (
        collect_rows(
            training.fine_tune(
                PackedFiles(df), pretrained, experiment, settings
            ).orderBy("epoch", "path")
        )
        for df in (files_df, checkpoint(files_df.repartition(11)))
    )
    assert [row["electric"] for row in baseline_rows] == pytest.approx(
        [row["electric"] for row in repartitioned_rows], abs=1e-3
    )

    best_rows = [row for row in baseline_rows if row["is_best"]]
    reloaded_model = experiment.load_tuned(best_rows[0]["model_version"])
    assert (
        reloaded_model.backbone.graph != pretrained.network.graph
        and experiment.runs.read().count() == 4
    )
    reloaded_scores = collect_by_key(
        classified(with_image_header(files_df).filter("is_valid"), reloaded_model),
        "path",
        "electric",
    )
    assert reloaded_scores == pytest.approx(
        {row["path"]: row["electric"] for row in best_rows}, abs=1.1e-4
    )


def test_fine_tuning_reads_each_image_once_and_cleans_up_activations(
    spark, tmp_path, pretrained
):
    rows = [
        file_row(f"splits/{split}/{label}/{seed}.png", instrument(label, seed))
        for split in SPLITS
        for label in LABELS
        for seed in range(2)
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source = PackedFiles(
        create_small_df(spark, rows, schemas.IMAGE_FILES).mapInArrow(
            count_rows, schemas.IMAGE_FILES
        )
    )
    shared_dir = Path(shared_folder(spark))
    existing_paths = set(shared_dir.iterdir())
    scored_df = training.fine_tune(
        source,
        pretrained,
        training.Experiment(spark, str(tmp_path)),
        tuning.TuningSettings(2),
    )
    assert scored_df.filter("electric IS NOT NULL").count() == 2 * len(rows)
    assert (
        rows_read.value == len(rows)
        and len(set(shared_dir.iterdir()) - existing_paths) == 1
    )


def test_features_and_deltas_from_saved_activations_match_full_network(
    spark, pretrained
):
    contents = {
        f"{label}{seed}": instrument(label, seed)
        for label in LABELS
        for seed in range(3)
    }
    # Include a synthetic image with truncated pixel data.
    rows = [
        file_row(*file)
        for file in ({"cut": contents["electric0"][:60]} | contents).items()
    ]
    activations_df = tuning.with_activations(
        with_image_header(
            create_small_df(spark, rows, schemas.IMAGE_FILES).coalesce(1)
        ),
        pretrained,
    )
    tuned = pretrained.adjusted(
        *np.random.default_rng(0).normal(0, 0.1, (2, len(pretrained.biases)))
    )
    actual = collect_by_key(
        tuning.with_features_and_deltas(activations_df, tuned),
        "path",
        "features",
        "changes",
    )
    assert actual["cut"] == (None, None)

    tensors = to_tensors([read_png(content) for content in contents.values()])
    features, *perturbed_features = (
        model.network(tensors)
        for model in (tuned, tuned.adjusted(0.01, 0), tuned.adjusted(0, 0.01))
    )
    for column, expected in enumerate(
        [
            features,
            np.hstack([perturbed - features for perturbed in perturbed_features]),
        ]
    ):
        assert np.array([actual[path][column] for path in contents]) == pytest.approx(
            expected, abs=1e-5
        )


def test_fine_tuning_reduces_loss_and_reaches_retrained_head_accuracy(spark, data_root):
    rows = collect_rows(
        queries.fine_tune_deep_network(spark, f"{data_root}/sf0.1").filter(
            "electric IS NOT NULL"
        )
    )
    losses, n_correct = Counter(), Counter()
    for row in rows:
        losses[row["epoch"]] += (row["split"] == "train") * (
            row["electric"] - (row["label"] == "electric")
        ) ** 2
        n_correct[row["epoch"]] += (
            row["split"] == "val" and row["predicted_class"] == row["label"]
        )
    assert sorted(losses, key=losses.get) == [5, 4, 3, 2, 1]
    assert {row["epoch"] for row in rows if row["is_best"]} == {
        max(range(5, 0, -1), key=n_correct.get)
    }
    assert held_out_accuracy([row for row in rows if row["is_best"]]) >= 0.82


def test_log_past_runs_is_idempotent_and_flags_dataset_state(spark, tmp_path):
    past_runs = [
        {"run_id": i, "dataset_version": version, "batch_size": 32}
        for i, version in enumerate(["v1", "v9", None])
    ]
    output = {
        "output_id": 1,
        "run_id": 0,
        "epoch": 3,
        "image_id": 5,
        "split": "val",
        "logits": [0.0, 0.0],
    }
    tables = [
        create_small_df(spark, past_runs, schemas.TRAINING_RUNS),
        create_small_df(
            spark,
            [output, output | {"output_id": 2, "epoch": 4, "image_id": 6}],
            schemas.RUN_OUTPUTS,
        ),
        create_small_df(spark, [record(id=5)], schemas.CATALOG),
        create_small_df(spark, [{"dataset_version": "v1"}], schemas.SPLIT_MANIFESTS),
    ]
    experiment = training.Experiment(spark, str(tmp_path))
    for _ in range(2):
        experiment.log_past_runs(*tables)
    logged_runs = collect_by_key(experiment.runs.read(), "run_id")
    assert {run_id: row["dataset_state"] for run_id, row in logged_runs.items()} == {
        "0": "known",
        "1": "unknown",
        "2": "missing",
    }
    assert dict(logged_runs["0"]["settings"]) == {"batch_size": "32"}
    assert (
        dict(logged_runs["0"]["metrics"]).items()
        >= {"val_epoch": 3.0, "val_tn": 1.0, "val_accuracy": 1.0}.items()
    )
