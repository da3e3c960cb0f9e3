"""Tests for model loading and scoring jobs. The corrupt images used here are synthetic test data."""

import hashlib
import json
import math
import re
from collections import Counter
from functools import partial

import numpy as np
import pytest

from fretscope import schemas
from fretscope.domain import CLASSES, CURATED_FOLDERS, MAX_UPLOAD_BYTES
from fretscope.imaging.headers import with_image_header
from fretscope.models import networks
from fretscope.models.registry import (
    MissingModelError,
    load_heads,
    load_network,
    load_onnx,
)
from fretscope.operators import scoring, submissions
from fretscope.operators.logs import Sender, parse_log_lines
from fretscope.plans import classification
from fretscope.queries import inputs
from fretscope.queries import scoring as queries
from fretscope.queries.collection import probe_files
from fretscope.sources.folders import PackedFiles
from fretscope.sources.logs import read_json_lines
from fretscope.sources.store import Table
from fretscope.sources.tables import read_table, create_small_df
from tests.helpers import (
    at,
    get_final_plan,
    collect_by_key,
    collect_rows,
    read_stored_rows,
    make_uuid,
)
from tests.pictures import (
    adobe_segment,
    png_chunk,
    file_row,
    gif_header,
    jpeg,
    random_pixels,
    reference_deep_features,
    reference_electric_score,
    reference_tensor,
    png,
    random_network,
    read_png,
)

SAMPLE_PNG = png(random_pixels(6, 5))


def make_submissions_df(spark, *rows: dict):
    defaults = {"session_id": make_uuid(1), "submitted_at": at(seconds=61.9)}
    return create_small_df(
        spark,
        [{"submission_id": i} | defaults | row for i, row in enumerate(rows)],
        schemas.SUBMISSIONS,
    )


def upload(content: bytes, name: str | None = "a.png") -> dict:
    return {"upload_name": name, "upload_bytes": content}


def images(spark, contents: dict[str, bytes]):
    return with_image_header(
        create_small_df(
            spark, [file_row(*item) for item in contents.items()], schemas.IMAGE_FILES
        )
    )


def test_predicted_class_uses_rounded_scores(spark):
    logits = [[0.0, 0.0001], [0.0, 0.001], [-3e38, 3e38], [1.0], [math.nan, 0.0], None]
    df = create_small_df(
        spark,
        [{"output_id": i, "logits": pair} for i, pair in enumerate(logits)],
        schemas.RUN_OUTPUTS,
    )
    display_df = scoring.with_display_texts(scoring.with_prediction(df))
    assert list(
        collect_by_key(
            display_df, "output_id", "electric", "display_class", "display_confidence"
        ).values()
    ) == [
        (0.5, "Acoustic", "50.0%"),
        (0.5002, "Electric", "50.0%"),
        (1.0, "Electric", "100.0%"),
        *[(None, None, None)] * 3,
    ]


def test_validates_uploads_and_selects_input_method(spark):
    cases = [
        (upload(b"\0" * MAX_UPLOAD_BYTES, "a.b.JPEG"), ("admitted", "upload")),
        (upload(b"\0" * (MAX_UPLOAD_BYTES + 1)), ("too_large", None)),
        (upload(b"", "a.png "), ("bad_type", None)),
        (upload(b"", None) | {"camera_bytes": b""}, ("bad_type", "camera")),
        (upload(SAMPLE_PNG) | {"camera_bytes": b""}, ("admitted", "camera")),
        ({"upload_name": "a.png"}, ("none", None)),
    ]
    validated_df = submissions.admitted(
        make_submissions_df(spark, *[row for row, _ in cases])
    )
    assert collect_by_key(
        validated_df, "submission_id", "upload_state", "input_method"
    ) == dict(enumerate(state for _, state in cases))


def test_identical_frames_produce_same_png_regardless_of_encoding(spark):
    rgb = random_pixels(8, 8)
    grey = np.full((8, 8, 1), 77)
    indices = random_pixels(8, 8, 1, levels=5)
    colours = random_pixels(5, 1)[:, 0]
    cases = [
        (
            rgb,
            [
                png(rgb),
                png(rgb * 257, depth=16),
                png(rgb, interlaced=True),
                png(rgb, extra=png_chunk(b"tRNS", bytes(6))),
            ],
        ),
        (grey, [png(grey), jpeg(grey[:1, :1]), png(grey * 0, palette=[[77, 77, 77]])]),
        (
            colours[indices[:, :, 0]],
            [
                png(indices, palette=colours),
                png(4 - indices, depth=4, palette=colours[::-1]),
            ],
        ),
    ]
    for pixels, encodings in cases:
        frames = collect_rows(
            submissions.describe_camera_frames(
                make_submissions_df(
                    spark, *[{"camera_bytes": content} for content in encodings]
                )
            )
        )
        (encoded,) = {frame["png"] for frame in frames}
        assert len(frames) == len(encodings) and np.array_equal(
            read_png(encoded), pixels
        )
        assert (frames[0]["image_hash"], frames[0]["file_size_bytes"]) == (
            hashlib.sha256(encoded).hexdigest(),
            len(encoded),
        )
        assert frames[0]["filename"] == "2025_03_03__00_01_01"


@pytest.fixture
def mixed_submissions(spark):
    return make_submissions_df(
        spark,
        upload(SAMPLE_PNG),
        upload(SAMPLE_PNG, "a.gif") | {"camera_bytes": SAMPLE_PNG},
        upload(gif_header(2, 2)),
        upload(SAMPLE_PNG[:60]),
        {"camera_bytes": jpeg(random_pixels(1, 1, 4), adobe_segment(0))},
        {},
        upload(SAMPLE_PNG) | {"session_id": "anonymous"},
        upload(SAMPLE_PNG) | {"submission_id": 0},
    )


def test_classify_submissions_writes_predictions_events_and_quarantine(
    spark, tmp_path, mixed_submissions
):
    model = random_network()
    for _ in range(2):
        predictions_df = classification.classify_submissions(
            mixed_submissions, model, str(tmp_path), Sender("dev")
        )
        outcomes = collect_by_key(predictions_df, "submission_id", "outcome")
        assert outcomes == dict.fromkeys([0, 1, 3, 4, 6], "accepted") | {
            2: "invalid",
            5: "no_input",
        }
        assert sorted(
            tuple(row.values())
            for row in collect_rows(Table(spark, f"{tmp_path}/quarantine").read())
        ) == [
            (1, "upload", "bad_type"),
            (2, "upload", "unsupported_format"),
            (3, "upload", "corrupt_pixels"),
            (4, "camera", "no_png_form"),
            (6, "upload", "invalid_event: session_id"),
        ]
        logs_by_hash = collect_by_key(
            parse_log_lines(read_json_lines(spark, f"{tmp_path}/logs")), "image_hash"
        )
        frame_hash = collect_by_key(
            submissions.describe_camera_frames(mixed_submissions),
            "submission_id",
            "image_hash",
        )[1]
        assert set(logs_by_hash) == {hashlib.sha256(SAMPLE_PNG).hexdigest(), frame_hash}

    expected_score = round(
        reference_electric_score(random_pixels(6, 5), model.as_row()), 4
    )
    for line in logs_by_hash.values():
        event = json.loads(line["message"])
        assert line["is_valid"] and line["ddtags"] == "env:dev,model_version:test"
        assert event["all_class_probabilities"]["electric"] == expected_score
        assert event["inference_latency_ms"] == pytest.approx(
            round(event["inference_latency_ms"], 1)
        )


def test_predictions_are_saved_when_log_write_fails(
    spark, tmp_path, mixed_submissions, caplog
):
    (tmp_path / "logs").write_text("a file where the folder should be")
    classification.classify_submissions(
        mixed_submissions, random_network(), str(tmp_path), Sender("PROD")
    )
    assert Table(spark, f"{tmp_path}/predictions").read().count() == 7
    assert "could not be logged" in caplog.text


def test_rerun_scores_only_new_submissions_and_sends_undelivered_events(
    spark, tmp_path, monkeypatch
):
    submissions_df = make_submissions_df(
        spark, *[upload(png(random_pixels(3, 3, seed=seed))) for seed in range(10)]
    )
    model, input_counts = random_network(), []

    def predictions_spy(df, *args):
        input_counts.append(df.count())
        return original_predictions(df, *args)

    original_predictions = submissions.predictions
    monkeypatch.setattr(submissions, "predictions", predictions_spy)

    def failing_sink(payload: bytes) -> None:
        raise ConnectionError

    for batch_df, sink in (
        (submissions_df.filter("submission_id < 3"), failing_sink),
        (submissions_df.filter("submission_id < 9"), None),
    ):
        classification.classify_submissions(
            batch_df, model, str(tmp_path), Sender("PROD"), sink
        )
    assert (
        classification.classify_submissions(
            submissions_df, model, str(tmp_path), Sender("PROD")
        ).count()
        == 10
    )
    assert input_counts == [3, 6, 1]
    assert (
        len(
            collect_by_key(
                parse_log_lines(read_json_lines(spark, f"{tmp_path}/logs")), "event_id"
            )
        )
        == 10
    )


def test_class_count_mismatch_fails_before_writing_output(
    spark, data_dir, tmp_path, mixed_submissions
):
    three_class_model = inputs.load_pretrained_network(spark, data_dir)
    with pytest.raises(ValueError, match="3 outputs"):
        classification.classify_submissions(
            mixed_submissions, three_class_model, str(tmp_path), Sender("PROD")
        )
    assert not list(tmp_path.iterdir())


def test_deduplicates_camera_frames_without_partitioning_by_content(
    spark, as_on_a_cluster
):
    frames_df = make_submissions_df(
        spark,
        *[{"camera_bytes": SAMPLE_PNG}] * 3,
        {"camera_bytes": SAMPLE_PNG, "submission_id": 0},
    )
    assert sorted(
        collect_by_key(submissions.describe_camera_frames(frames_df), "submission_id")
    ) == [0, 1, 2]
    assert not re.search(
        r"hashpartitioning\([^)]*content",
        get_final_plan(submissions.describe_camera_frames(frames_df)),
    )


def test_classify_folder_rescores_only_changed_files(spark, tmp_path):
    rows = [
        file_row("a/.one", SAMPLE_PNG),
        file_row("a/b/c/d/two.txt", SAMPLE_PNG),
        file_row("cut.png", SAMPLE_PNG[:60]),
        file_row("no.png"),
    ]
    folder = PackedFiles(create_small_df(spark, rows, schemas.IMAGE_FILES)).unpack(
        f"{tmp_path}/data"
    )
    first = collect_by_key(
        classification.classify_folder(folder, random_network(), str(tmp_path)),
        "path",
        "electric",
    )
    assert first == {
        "a/.one": first["a/b/c/d/two.txt"],
        "a/b/c/d/two.txt": first["a/.one"],
        "cut.png": None,
    }

    (tmp_path / "data/cut.png").write_bytes(SAMPLE_PNG)
    second = collect_by_key(
        classification.classify_folder(folder, random_network(), str(tmp_path)),
        "path",
        "electric",
    )
    assert (
        second == first | {"cut.png": first["a/.one"]} and first["a/.one"] is not None
    )
    assert Table(spark, f"{tmp_path}/scores").read().count() == 4
    reasons = collect_by_key(
        Table(spark, f"{tmp_path}/quarantine").read(), "path", "reason"
    )
    assert reasons == {"cut.png": "corrupt_pixels", "no.png": "unreadable_header"}


def test_scoring_avoids_shuffle_and_decodes_once(spark, data_dir):
    scored_df = scoring.classified(
        with_image_header(read_table(spark, data_dir, "image_files")), random_network()
    )
    plan = get_final_plan(scored_df.filter("electric > 0.5 AND decode_error IS NULL"))
    assert (
        "Exchange" not in plan
        and plan.count("ArrowEvalPython") == 1
        and plan.count("decode_image") == 1
    )


def test_camera_frame_is_decoded_once_for_scoring_and_hashing(spark):
    contents = [png(random_pixels(4, 3, channels)) for channels in (1, 2, 3, 4)] + [
        jpeg(random_pixels(1, 1)),
        png(random_pixels(2, 500)),
    ]
    contents.append(
        png(random_pixels(8, 8, 1, levels=5), palette=random_pixels(5, 1)[:, 0])
    )
    frames_df = make_submissions_df(
        spark, *[{"camera_bytes": content} for content in contents]
    ).repartition(2)
    predictions_df = submissions.predictions(frames_df, random_network())
    metadata_columns = ("image_hash", "file_size_bytes")
    expected = collect_by_key(
        submissions.describe_camera_frames(frames_df),
        "submission_id",
        *metadata_columns,
    )
    assert collect_by_key(
        predictions_df, "submission_id", *metadata_columns
    ) == expected and len(set(expected.values())) == len(contents)
    plan = get_final_plan(predictions_df)
    assert plan.count("decode_image") == 1 and "encode_png" not in plan


def test_missing_and_oversized_models_fail(spark, data_dir, tmp_path, monkeypatch):
    weights_df = read_table(spark, data_dir, "model_weights")
    for load in (
        lambda: load_network(weights_df, "gamma"),
        lambda: load_heads(weights_df, ["beta"]),
        lambda: load_onnx(spark, f"{tmp_path}/none.onnx", "v"),
    ):
        with pytest.raises(MissingModelError):
            load()
    monkeypatch.setattr(networks, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="at most 100"):
        networks.broadcast_model(spark, random_network())


def build_channel_mean_onnx(weight: np.ndarray) -> bytes:
    """Return a hand-encoded ONNX protobuf model that averages each channel and multiplies by `weight`."""

    def encode_field(number: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return bytes([number << 3, value])
        data = value.encode() if isinstance(value, str) else value
        return bytes([number << 3 | 2, len(data) & 0x7F | 0x80, len(data) >> 7]) + data

    def encode_node(operator: str, output: str, *inputs: str) -> bytes:
        return encode_field(
            1,
            b"".join(encode_field(1, name) for name in inputs)
            + encode_field(2, output)
            + encode_field(4, operator),
        )

    float_type = encode_field(2, encode_field(1, encode_field(1, 1)))
    graph = (
        encode_node("GlobalAveragePool", "p", "x")
        + encode_node("Flatten", "f", "p")
        + encode_node("MatMul", "y", "f", "w")
        + encode_field(2, "g")
    )
    graph += encode_field(
        5,
        encode_field(1, 3)
        + encode_field(1, 2)
        + encode_field(2, 1)
        + encode_field(8, "w")
        + encode_field(9, weight.astype("<f4").tobytes()),
    )
    graph += encode_field(11, encode_field(1, "x") + float_type) + encode_field(
        12, encode_field(1, "y") + float_type
    )
    return (
        encode_field(1, 8)
        + encode_field(7, graph)
        + encode_field(8, encode_field(2, 13))
    )


def test_scoring_supports_onnx_models(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    weight = np.array([[1.0, -1.0], [0.5, 2.0], [-2.0, 0.0]])
    (tmp_path / "net.onnx").write_bytes(build_channel_mean_onnx(weight))
    scored_df = scoring.classified(
        images(spark, {"a": SAMPLE_PNG}), load_onnx(spark, f"{tmp_path}/net.onnx", "v2")
    )
    acoustic_logit, electric_logit = (
        reference_tensor(random_pixels(6, 5)).mean(axis=(1, 2)) @ weight
    )
    assert collect_by_key(scored_df, "path", "electric") == {
        "a": round(1 / (1 + math.exp(acoustic_logit - electric_logit)), 4)
    }


def is_complete_png(content: bytes | None) -> bool:
    return (
        content is not None
        and len(content) < 2000
        and content.endswith(png_chunk(b"IEND", b""))
    )


@pytest.fixture(scope="module")
def deployed_weights(data_dir) -> dict:
    return next(
        row
        for row in read_stored_rows(data_dir, "model_weights")
        if row["model_version"] == "beta"
    )


def test_stored_file_scores_match_reference(spark, data_dir, deployed_weights):
    scores = collect_by_key(queries.classify_image_folder(spark, data_dir), "path")
    probes = collect_by_key(probe_files(spark, data_dir), "path")
    assert set(scores) == {path for path, probe in probes.items() if probe["is_valid"]}
    assert len(
        {(row["image_hash"], row["electric"]) for row in scores.values()}
    ) == len({row["image_hash"] for row in scores.values()})
    for file in read_stored_rows(data_dir, "image_files"):
        if is_complete_png(file["content"]):
            expected = reference_electric_score(
                read_png(file["content"]), deployed_weights
            )
            assert scores[file["path"]]["electric"] == pytest.approx(expected, abs=1e-4)

    expected_totals = Counter()
    for path, row in scores.items():
        is_cmyk = (probes[path]["image_format"], probes[path]["num_channels"]) == (
            "JPEG",
            4,
        )
        if (
            path.rpartition("/")[0] in CURATED_FOLDERS
            and row["predicted_class"]
            and not is_cmyk
        ):
            expected_totals.update(
                n_images=1, n_correct=int(row["predicted_class"] == path.split("/")[1])
            )
    groups = collect_rows(queries.accuracy_by_lighting(spark, data_dir))
    assert (
        len(groups) == 4
        and {name: sum(group[name] for group in groups) for name in expected_totals}
        == expected_totals
    )


def test_lighting_is_bucketed_by_mean_brightness(spark):
    uniform_images = {
        f"level{level}": png(np.dstack([np.full((2, 2), level), np.zeros((2, 2), int)]))
        for level in (10, 63, 64)
    }
    accuracy_df = scoring.accuracy_by_lighting(
        images(spark, uniform_images).selectExpr("*", "'electric' AS label"),
        random_network(),
    )
    counts = {
        (row["label"], row["lighting"]): row["n_images"]
        for row in collect_rows(accuracy_df)
    }
    assert counts == {
        ("electric", "dark"): 2,
        ("electric", "lit"): 1,
        ("acoustic", "dark"): 0,
        ("acoustic", "lit"): 0,
    }


def test_stored_submission_scores_and_frames_match_reference(
    spark, data_dir, deployed_weights
):
    predictions = collect_by_key(
        queries.classify_submissions(spark, data_dir), "submission_id"
    )
    frames = collect_by_key(
        queries.probe_camera_frames(spark, data_dir), "submission_id", "png"
    )
    assert {i: row["input_method"] for i, row in predictions.items()} == collect_by_key(
        queries.intake_merge(spark, data_dir), "submission_id", "input_method"
    )
    for submission in read_stored_rows(data_dir, "submissions"):
        row = predictions[submission["submission_id"]]
        content = submission.get(f"{row['input_method']}_bytes")
        if is_complete_png(content):
            assert row["electric"] == pytest.approx(
                reference_electric_score(read_png(content), deployed_weights), abs=1e-4
            )
        if is_complete_png(submission["camera_bytes"]):
            assert np.array_equal(
                read_png(frames[submission["submission_id"]]), read_png(content)
            )


@pytest.fixture(scope="module")
def deep_tensors(data_dir) -> dict:
    rows = read_stored_rows(data_dir, "network_tensors")
    return {row["tensor_name"]: np.reshape(row["weights"], row["dims"]) for row in rows}


def test_stored_file_deep_features_match_reference(spark, data_dir, deep_tensors):
    rows_by_path = collect_by_key(
        queries.extract_image_features(spark, data_dir), "path"
    )
    assert set(rows_by_path) == set(
        collect_by_key(probe_files(spark, data_dir).filter("is_valid"), "path")
    )
    hash_feature_pairs = {
        (row["image_hash"], tuple(row["features"] or ()))
        for row in rows_by_path.values()
    }
    assert len(hash_feature_pairs) == len(dict(hash_feature_pairs))
    for file in [
        file
        for file in read_stored_rows(data_dir, "image_files")
        if is_complete_png(file["content"])
    ][:4]:
        expected = reference_deep_features(read_png(file["content"]), deep_tensors)
        assert rows_by_path[file["path"]]["features"] == pytest.approx(
            expected, abs=1e-4
        )


def test_feature_extraction_deduplicates_files_before_inference(
    spark, tmp_path, as_on_a_cluster, monkeypatch
):
    input_counts = []
    with_tensor_features = scoring.with_tensor_features

    def features_spy(df, network):
        input_counts.append(df.filter("is_valid").count())
        return with_tensor_features(df, network)

    monkeypatch.setattr(scoring, "with_tensor_features", features_spy)
    network = partial(np.mean, axis=(2, 3))
    network.version = "means"
    dark, light = (png(np.full((4, 4, 3), level)) for level in (10, 200))
    contents = {f"copy{i}": dark for i in range(20)} | {
        "splits/val/electric/a": dark,
        "other": light,
    }
    contents |= {"empty": b"", "empty again": b""}
    files_df = create_small_df(
        spark, [file_row(*file) for file in contents.items()], schemas.IMAGE_FILES
    )
    rows_by_path = collect_by_key(
        classification.extract_features(files_df, network, str(tmp_path)), "path"
    )
    hashes = {
        path: hashlib.sha256(content).hexdigest()
        for path, content in contents.items()
        if content
    }
    assert {
        path: row["image_hash"] for path, row in rows_by_path.items()
    } == hashes and input_counts == [2]
    assert {
        path
        for path, row in rows_by_path.items()
        if row["features"] != rows_by_path["copy0"]["features"]
    } == {"other"}
    assert {
        path: row["label"] for path, row in rows_by_path.items() if row["split"]
    } == {"splits/val/electric/a": "electric"}
    assert collect_by_key(
        Table(spark, f"{tmp_path}/quarantine").read(), "path"
    ).keys() == {"empty", "empty again"}


def test_not_guitar_images_are_recorded_without_logging_events(
    spark, data_dir, tmp_path, deep_tensors
):
    complete_pngs = [
        row
        for row in read_stored_rows(data_dir, "annotated_images")
        if is_complete_png(row["content"])
    ]
    samples = [
        row
        for label in CLASSES
        for row in [row for row in complete_pngs if row["label"] == label][:3]
    ]
    annotated_df = create_small_df(
        spark, [*samples, {"picture_id": -1, "content": b""}], schemas.ANNOTATED_IMAGES
    )
    uploads_df = make_submissions_df(
        spark, *[upload(row["content"]) for row in samples]
    )
    model = inputs.load_pretrained_network(spark, data_dir)
    predictions_df = classification.classify_with_catch_class(
        uploads_df, annotated_df, model, str(tmp_path), Sender("PROD")
    )
    scores = {
        (row["origin"], row["item_id"]): row for row in collect_rows(predictions_df)
    }
    assert len(scores) == 2 * len(samples)
    for submission_id, sample in enumerate(samples):
        features = reference_deep_features(read_png(sample["content"]), deep_tensors)
        exp_logits = np.exp(
            deep_tensors["fc.weight"] @ features + deep_tensors["fc.bias"]
        )
        for key in (("submission", submission_id), ("annotated", sample["picture_id"])):
            assert [scores[key][name] for name in CLASSES] == pytest.approx(
                exp_logits / exp_logits.sum(), abs=1e-3
            )

    not_guitar_keys = {
        key for key, row in scores.items() if row["predicted_class"] == "not_guitar"
    }
    assert not_guitar_keys and not_guitar_keys == set(
        Table(spark, f"{tmp_path}/caught").read().select("origin", "item_id").collect()
    )
    log_rows = collect_rows(
        parse_log_lines(read_json_lines(spark, f"{tmp_path}/logs")).select(
            "all_class_probabilities.not_guitar"
        )
    )
    guitar_rows = [
        row
        for key, row in scores.items()
        if key[0] == "submission" and key not in not_guitar_keys
    ]
    assert sorted(row["not_guitar"] for row in log_rows) == sorted(
        row["not_guitar"] for row in guitar_rows
    )
    quarantine_df = Table(spark, f"{tmp_path}/annotated_quarantine").read()
    assert collect_by_key(quarantine_df, "picture_id", "reason") == {
        -1: "unreadable_header"
    }
