"""Tests for training a detector on annotated images and classifying its detections."""

from collections import defaultdict

import numpy as np
import pytest

from fretscope import schemas
from fretscope.domain import CURATED_FOLDERS, LABELS
from fretscope.imaging.headers import with_image_header
from fretscope.models import windows
from fretscope.models.detector import find_subject
from fretscope.models.registry import MissingModelError
from fretscope.operators import detection, training, wide_fitting
from fretscope.plans.detection import classify_detected, train_detector
from fretscope.plans.training import Experiment
from fretscope.queries import inputs
from fretscope.queries import scoring as queries
from fretscope.sources.store import Table
from fretscope.sources.tables import create_small_df
from tests.helpers import collect_by_key, read_stored_rows
from tests.pictures import (
    file_row,
    instrument,
    random_pixels,
    reference_electric_score,
    png,
    random_network,
    read_png,
)


def make_images_df(spark, contents: dict[str, bytes]):
    return create_small_df(
        spark, [file_row(*file) for file in contents.items()], schemas.IMAGE_FILES
    )


@pytest.fixture(scope="module")
def annotated(spark, data_root):
    return inputs.read_annotated_images(spark, f"{data_root}/sf0.1")


@pytest.fixture(scope="module")
def experiment(spark, tmp_path_factory) -> Experiment:
    return Experiment(spark, str(tmp_path_factory.mktemp("experiment")))


@pytest.fixture(scope="module")
def detector(annotated, experiment):
    return train_detector(annotated, experiment)


def test_window_scores_match_feature_dot_product():
    channels = windows.compute_feature_channels(
        windows.thumbnail(random_pixels(30, 70))
    )
    boxes = windows.all_windows()[::97]
    features = windows.window_features(channels, boxes)
    weights = np.random.default_rng(1).normal(size=features.shape[1])
    assert windows.window_scores(channels, weights)[::97] == pytest.approx(
        features @ weights, abs=1e-3
    )
    ious = windows.compute_iou(
        np.array([[0, 0, 0.5, 1], [0.8, 0, 1, 1]]), np.array([0.25, 0, 0.75, 1])
    )
    assert ious.tolist() == [1 / 3, 0]


def test_trained_detector_beats_contrast_baseline_on_test_split(
    annotated, experiment, detector
):
    (run,) = experiment.runs.read().collect()
    test_df = detection.filter_valid_annotations(annotated.filter("split = 'test'"))
    baseline = collect_by_key(
        detection.detection_metrics_by_setting(
            detection.detected(test_df, find_subject)
        ),
        "setting",
    )
    for setting, min_located_rate in (
        ("catalog", 0.85),
        ("room", 0.8),
        ("concert", 0.6),
    ):
        assert run.metrics[f"test_{setting}_located"] >= min_located_rate
    for setting in ("room", "concert"):
        assert (
            run.metrics[f"test_{setting}_mean_overlap"]
            > baseline[setting]["mean_overlap"] + 0.1
        )
        assert run.metrics[f"test_{setting}_others_rejected"] >= 0.7
    assert run.settings["mining_rounds"] == "1"


def test_detector_rejects_simple_shapes_and_accepts_curated_images(
    spark, data_root, detector, tmp_path
):
    dy, dx = abs(np.indices((48, 48)) - 24)
    masks = {
        "square": np.maximum(dy, dx) < 12,
        "disc": dy**2 + dx**2 < 200,
        "bar": dx < 4,
    }
    shapes = {
        f"{name} {colour}": png(np.where(mask[:, :, None], colour, (200, 200, 200)))
        for name, mask in masks.items()
        for colour in [(30, 60, 200), (200, 30, 30), (20, 20, 20), (30, 160, 60)]
    }
    shapes["dot"] = png(random_pixels(1, 1))
    # Synthetic invalid inputs: a non-image file and a PNG with truncated pixel data.
    invalid_files = {"text": b"no image", "cut": png(random_pixels(40, 40))[:200]}
    scores = classify_detected(
        make_images_df(spark, shapes | invalid_files),
        detector,
        random_network(),
        str(tmp_path),
    )
    assert collect_by_key(scores, "path", "outcome") == dict.fromkeys(
        shapes, "rejected"
    ) | {"cut": "unscored"}
    assert (
        collect_by_key(Table(spark, f"{tmp_path}/rejected").read(), "path").keys()
        == shapes.keys()
    )
    reasons = collect_by_key(
        Table(spark, f"{tmp_path}/quarantine").read(), "path", "reason"
    )
    assert reasons == {"text": "unreadable_header", "cut": "corrupt_pixels"}

    curated_df = with_image_header(
        inputs.read_packed_files(spark, f"{data_root}/sf0.1").read_files(
            *CURATED_FOLDERS
        )
    )
    outcomes = collect_by_key(
        detection.detected(curated_df, detector).groupBy("outcome").count(),
        "outcome",
        "count",
    )
    assert outcomes["classified"] >= 0.95 * (
        outcomes["classified"] + outcomes.get("rejected", 0)
    )


def test_accepts_callable_detector_and_classifies_its_exact_crop(spark, tmp_path):
    contents = {
        "blank": png(np.full((20, 20, 3), 90)),
        "hiss": png(random_pixels(60, 60)),
    }
    contents["subject"], model = instrument("electric", 0), random_network()
    detections = collect_by_key(
        detection.detected(
            with_image_header(make_images_df(spark, contents)), find_subject, model
        ),
        "path",
    )
    assert [
        (detections[name]["box"], detections[name]["electric"])
        for name in ("blank", "hiss")
    ] == [(None, None)] * 2
    x, y, width, height = detections["subject"]["box"].values()
    assert [x, y, x + width, y + height] == pytest.approx([6, 8, 14, 20], abs=1)
    crop = read_png(contents["subject"])[y : y + height, x : x + width]
    assert detections["subject"]["electric"] == pytest.approx(
        reference_electric_score(crop, model.as_row()), abs=1e-4
    )
    with pytest.raises(MissingModelError):
        classify_detected(
            make_images_df(spark, contents), find_subject, None, str(tmp_path)
        )


def test_invalid_annotations_are_excluded_from_training(spark, tmp_path):
    full_box = {"x": 0, "y": 0, "width": 6, "height": 6}
    invalid_boxes = [
        None,
        full_box | {"x": None},
        full_box | {"width": 0},
        full_box | {"y": -1},
        full_box | {"x": 2**31 - 1},
    ]
    annotations = [("electric", box, "train") for box in [full_box, *invalid_boxes]]
    annotations += [
        ("Electric", full_box, "train"),
        (None, None, "train"),
        ("not_guitar", invalid_boxes[2], "test"),
    ]
    rows = [
        {
            "picture_id": i,
            "label": label,
            "box": box,
            "split": split,
            "content": png(random_pixels(6, 6)),
        }
        for i, (label, box, split) in enumerate(annotations)
    ]
    df = create_small_df(spark, rows, schemas.ANNOTATED_IMAGES)
    assert collect_by_key(
        detection.filter_valid_annotations(df), "picture_id", "true_box"
    ) == {0: full_box, 8: None}
    assert train_detector(df, Experiment(spark, str(tmp_path))) is None
    assert set(
        collect_by_key(
            detection.detected(with_image_header(df), None), "picture_id", "outcome"
        ).values()
    ) == {"unscored"}


def test_images_are_deduplicated_before_detection(spark, tmp_path, monkeypatch):
    image_counts = []
    original_detected = detection.detected

    def detected_spy(images, *models):
        image_counts.append(images.filter("is_valid").count())
        return original_detected(images, *models)

    monkeypatch.setattr(detection, "detected", detected_spy)
    contents = {
        f"{label}{i}": instrument(label, 0) for label in LABELS for i in range(5)
    }
    df = (
        make_images_df(spark, contents)
        .select("path", "content")
        .union(spark.sql("SELECT 'none', binary(NULL)"))
    )
    scores = classify_detected(df, find_subject, random_network(), str(tmp_path))
    assert collect_by_key(scores, "path", "outcome") == dict.fromkeys(
        contents, "classified"
    ) and image_counts == [2]
    quarantine_df = Table(spark, f"{tmp_path}/quarantine").read()
    assert collect_by_key(quarantine_df, "path", "image_hash", "reason") == {
        "none": (None, "unreadable_header")
    }


@pytest.mark.parametrize("starting_examples", [0, 100])
def test_fit_packed_head_converges_to_full_data_optimum_in_few_scans(
    spark, monkeypatch, starting_examples
):
    rng = np.random.default_rng(0)
    vectors = np.float32(rng.random((3000, 12)))
    logits = vectors @ np.linspace(-3, 3, 12) + rng.logistic(size=len(vectors))
    labels = [detection.PRESENCE_CLASSES[int(logit > 2)] for logit in logits]
    rows = [
        (label, row.tobytes(), row.tolist(), 1 / labels.count(label))
        for label, row in zip(labels, vectors)
    ]
    df = spark.createDataFrame(
        rows, "label string, packed binary, features array<float>, weight double"
    )
    training_set = training.summarize_training_set(
        df.selectExpr("*", "'train' AS split"), detection.PRESENCE_CLASSES, "label"
    )
    expected = training.fit_head(
        training_set, "whole", 0.003, standardize=False, tolerance=1e-9
    )

    scans, original_summed = [], wide_fitting._summed
    monkeypatch.setattr(wide_fitting, "_STARTING_EXAMPLES", starting_examples)
    monkeypatch.setattr(
        wide_fitting, "_summed", lambda *args: scans.append(1) or original_summed(*args)
    )
    examples_df = df.selectExpr("label", "packed AS features").coalesce(2)
    head = wide_fitting.fit_packed_head(
        examples_df, detection.PRESENCE_CLASSES, "packed", 0.003, tolerance=1e-7
    )
    assert (
        head.weight == pytest.approx(expected.weight, abs=1e-3)
        and 2 <= len(scans) <= 15
    )
    assert head.bias == pytest.approx(expected.bias, abs=1e-3)


def test_detect_then_classify_on_stored_images(spark, data_dir):
    detections = collect_by_key(queries.detect_then_classify(spark, data_dir), "path")
    tensors = collect_by_key(
        queries.preprocess_image(spark, data_dir), "path", "tile_means"
    )
    assert all(
        (detections[path]["outcome"] == "unscored") == (means is None)
        for path, means in tensors.items()
    )
    assert all(path in tensors or path.startswith("annotated:") for path in detections)

    results_by_content = defaultdict(set)
    iou_hits = []
    for file in read_stored_rows(data_dir, "image_files") + read_stored_rows(
        data_dir, "annotated_images"
    ):
        row = detections.get(file.get("path") or f"annotated:{file['picture_id']}")
        if not row or row["outcome"] == "unscored":
            continue
        results_by_content[file["content"]].add(tuple(row.values())[1:])
        x, y, width, height = (
            row[f"box_{name}"] or 0 for name in ("x", "y", "width", "height")
        )
        is_in_bounds = (
            0 <= x < x + width <= row["width"] and 0 <= y < y + height <= row["height"]
        )
        assert (
            is_in_bounds
            == (row["outcome"] == "classified")
            == (row["instrument_score"] > 0.5)
        )
        if (
            file.get("split") == "test"
            and file["box"]
            and None not in file["box"].values()
        ):
            true_box = np.cumsum(
                np.reshape(list(file["box"].values()), (2, 2)), axis=0
            ).ravel()
            iou_hits.append(
                windows.compute_iou(
                    np.array([[x, y, x + width, y + height]]), true_box
                )[0]
                >= 0.5
            )
    assert {len(results) for results in results_by_content.values()} == {1} and np.mean(
        iou_hits
    ) >= 0.7
