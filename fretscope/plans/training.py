"""Training jobs. Each saves its model, scores with the reloaded copy, and logs the run with its dataset version."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretscope import schemas
from fretscope.domain import FEATURE_COUNT, LABELS, RAW_FOLDERS, SPLIT_FOLDERS
from fretscope.functions.identity import assign_split
from fretscope.functions.scores import is_finite_vector
from fretscope.imaging.headers import with_image_header
from fretscope.models.backbone import BACKBONES, DEFAULT_BACKBONE
from fretscope.models.networks import (
    BackboneClassifier,
    ImageModel,
    LinearHead,
    OnnxNetwork,
)
from fretscope.models.registry import load_deep_network, load_heads
from fretscope.operators import datasets, files, runs, scoring, training, tuning
from fretscope.plans.collection import select_for_curation
from fretscope.plans.datasets import write_manifest_csvs
from fretscope.scratch import checkpoint, run_checkpointed_stages
from fretscope.session import WIDE_ROW_SETTINGS, preferring, run_concurrently
from fretscope.sources.folders import FileSource
from fretscope.sources.store import Table
from fretscope.sources.tables import create_small_df

DEFAULT_WEIGHT_DECAY = 0.01

# The input_kind of a head whose backbone is the saved network of the same version.
NETWORK_INPUT_KIND = "network"


class Experiment:
    """A directory of saved models (schema `schemas.MODEL_WEIGHTS`) and the log of the runs that trained them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.models = Table(spark, f"{path}/models", schemas.MODEL_WEIGHTS)
        self.networks = Table(spark, f"{path}/networks", schemas.NETWORKS)
        self.runs = Table(spark, f"{path}/runs", schemas.RUN_LOG)

    def save_model(
        self, version: str, build_head: Callable[[], LinearHead]
    ) -> DataFrame:
        """Return the stored weights of `version`, building and saving the model only if it doesn't exist yet."""
        return self.models.append(
            lambda: create_small_df(
                self.spark, [build_head().as_row()], schemas.MODEL_WEIGHTS
            ),
            version,
        )

    def save_tuned(self, network: OnnxNetwork, head: LinearHead) -> None:
        """Save a fine-tuned network and its classification head under the head's version."""
        row = {"model_version": head.version, "onnx_bytes": network.graph}
        self.networks.append(
            create_small_df(self.spark, [row], schemas.NETWORKS), head.version
        )
        self.save_model(
            head.version, lambda: replace(head, input_kind=NETWORK_INPUT_KIND)
        )

    def load_tuned(self, version: str) -> BackboneClassifier:
        (head,) = load_heads(self.models.read(), [version], NETWORK_INPUT_KIND)
        return BackboneClassifier(
            version, load_deep_network(self.networks.read(), version), head
        )

    def log(self, token: str, build_records: Callable[[], list[dict]]) -> DataFrame:
        """Append run records, unless they were already logged under this idempotency token."""
        return self.runs.append(
            lambda: create_small_df(
                self.spark, build_records(), schemas.RUN_LOG
            ).coalesce(1),
            token,
        )

    def log_past_runs(
        self,
        past_runs: DataFrame,
        outputs: DataFrame,
        catalog: DataFrame,
        manifests: DataFrame,
    ) -> DataFrame:
        """Compute the final metrics of externally trained runs, and log the runs that aren't logged yet."""
        final_metrics = checkpoint(
            runs.final_metrics(past_runs, outputs, catalog, manifests)
        )
        self.runs.append_new(runs.to_run_log(final_metrics), ["run_id"])
        return final_metrics


def new_run_id(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def build_run_record(
    run_id: str,
    started_at: datetime,
    dataset_version: str,
    settings: Mapping,
    metrics: Mapping,
) -> dict:
    return {
        "run_id": run_id,
        "started_at": started_at,
        "dataset_version": dataset_version,
        "dataset_state": "known",
        "settings": {name: str(value) for name, value in settings.items()},
        "metrics": dict(metrics),
    }


def filter_valid_vectors(features: DataFrame) -> DataFrame:
    """Return the `schemas.IMAGE_FEATURES` rows whose feature vector is complete and finite."""
    return features.filter(is_finite_vector("features", FEATURE_COUNT))


def _with_null_predictions(vectors: DataFrame, version: str) -> DataFrame:
    output_columns = {
        "model_version": F.lit(version),
        "logits": F.lit(None).cast(schemas.DOUBLE_ARRAY),
    }
    return vectors.drop("features").withColumns(output_columns)


def train_head(
    vectors: DataFrame,
    experiment: Experiment,
    classes: Sequence[str] = LABELS,
    weight_decay: float = DEFAULT_WEIGHT_DECAY,
    run_id: str | None = None,
    identity: str = "image_id",
    input_kind: str = "features",
    notes: Mapping[str, object] | None = None,
) -> DataFrame:
    """Fit a linear head on the train split of (identity, split, label, features), and score all rows.

    If any class has no training rows, no model is trained and the scores are null. `notes` are logged as settings.
    """
    run_id, started_at = run_id or new_run_id("head"), datetime.now(UTC)
    dataset = training.summarize_training_set(vectors, classes, identity)
    settings = {
        "classes": ",".join(classes),
        "input_kind": input_kind,
        "weight_decay": weight_decay,
        **(notes or {}),
    }

    def fit() -> LinearHead:
        head = training.fit_head(
            dataset, run_id, weight_decay, standardize=True, tolerance=1e-4
        )
        return replace(head, input_kind=input_kind)

    if dataset.has_every_class:
        heads = load_heads(experiment.save_model(run_id, fit), [run_id], input_kind)
        outputs = checkpoint(scoring.compute_head_logits(vectors, heads))
    else:
        outputs = _with_null_predictions(vectors, run_id)

    def build_records() -> list[dict]:
        metrics = training.held_out_metrics(outputs, classes).get(run_id, {})
        return [
            build_run_record(run_id, started_at, dataset.fingerprint, settings, metrics)
        ]

    experiment.log(run_id, build_records)
    return scoring.with_prediction(outputs, classes)


def sweep_weight_decay(
    vectors: DataFrame, experiment: Experiment, weight_decays: Sequence[float]
) -> DataFrame:
    """Train a binary head per weight decay, log each as a run, and save the one with the lowest validation loss.

    Ties go to the simpler model, the one with the larger weight decay. Returns the logged runs.
    """
    sweep_id = new_run_id("sweep")
    started_at = datetime.now(UTC)
    decay_by_run = {f"{sweep_id}-{i}": decay for i, decay in enumerate(weight_decays)}
    dataset = training.summarize_training_set(
        checkpoint(training.filter_labelled(vectors, LABELS)), LABELS, "image_id"
    )
    heads, metrics = {}, {}
    if dataset.has_every_class:
        fit = partial(training.fit_head, dataset, standardize=False, tolerance=1e-7)
        fitted_heads = run_concurrently(
            experiment.spark,
            *[partial(fit, run, decay) for run, decay in decay_by_run.items()],
        )
        heads = {head.version: head for head in fitted_heads}
        metrics = training.held_out_metrics(
            scoring.compute_head_logits(dataset.rows, fitted_heads), LABELS
        )
    evaluated_runs = [run for run in metrics if "val_loss" in metrics[run]]
    best_run = min(
        evaluated_runs,
        key=lambda run: (metrics[run]["val_loss"], -decay_by_run[run]),
        default=None,
    )
    if best_run is not None:
        experiment.save_model(best_run, lambda: heads[best_run])
    split_sizes = {"train_n": float(dataset.n_train), "val_n": float(dataset.n_val)}
    records = [
        build_run_record(
            run,
            started_at,
            dataset.fingerprint,
            {"weight_decay": decay, "is_best": run == best_run},
            split_sizes | metrics.get(run, {}),
        )
        for run, decay in decay_by_run.items()
    ]
    return experiment.log(sweep_id, lambda: records)


def _read_split_images(source: FileSource) -> DataFrame:
    return files.with_image_metadata(
        files.with_layout_columns(source.read_files(*SPLIT_FOLDERS))
    ).filter("is_valid")


def train_on_split_folders(
    source: FileSource, experiment: Experiment, backbone: str = DEFAULT_BACKBONE
) -> DataFrame:
    """Train a classifier on the images in the train folders, and score the valid images of all three splits."""
    features = scoring.with_tensor_features(
        _read_split_images(source), BACKBONES[backbone]
    )
    vectors = checkpoint(
        features.select(
            "path", "split", "label", "image_hash", "decode_error", "features"
        )
    )
    return train_head(
        vectors,
        experiment,
        run_id=new_run_id("pixels"),
        identity="image_hash",
        input_kind=backbone,
    )


def retrain(
    source: FileSource,
    experiment: Experiment,
    run_id: str,
    backbone: str = DEFAULT_BACKBONE,
) -> DataFrame:
    """Run the full pipeline on the raw folders: curate, split, version, extract features, train, evaluate and log.

    Every stage commits under `run_id`, so rerunning with the same id resumes after the last completed stage.
    """
    spark = experiment.spark
    stages_dir = f"{experiment.path}/stages/{run_id}"
    curated = select_for_curation(spark, source, stages_dir, run_id).filter(
        "outcome = 'kept'"
    )
    curated = curated.withColumn("split", assign_split("image_hash"))
    manifest = curated.select("path", "label", "image_hash", "split")
    fingerprints = datasets.compute_fingerprints(
        manifest, ["image_hash", "label", "split"]
    )

    def extract_features() -> DataFrame:
        features = source.map_content(
            curated,
            RAW_FOLDERS,
            lambda df: scoring.with_tensor_features(
                with_image_header(df), BACKBONES[backbone]
            ),
        )
        return features.select(*manifest.columns, "decode_error", "features")

    *_, vectors = run_concurrently(
        spark,
        lambda: write_manifest_csvs(manifest, f"{stages_dir}/split_lists", run_id),
        lambda: Table(spark, f"{stages_dir}/version").replace(fingerprints, run_id),
        lambda: Table(spark, f"{stages_dir}/features").replace(
            extract_features, run_id
        ),
    )
    return train_head(
        vectors, experiment, run_id=run_id, identity="image_hash", input_kind=backbone
    )


def retrain_with_concerts(
    source: FileSource,
    annotations: DataFrame,
    deployed_model: ImageModel,
    experiment: Experiment,
    backbone: str = "any_light",
) -> DataFrame:
    """Train on the split folders plus the annotated concert images, and compare with the deployed model.

    Each (label, lighting) group gets equal weight, so the model can't use darkness as a proxy for the label. Returns
    the test images with both models' scores, and appends their accuracy per group to {experiment}/lighting_reports.
    """
    run_id = new_run_id("concerts")
    concerts = training.filter_labelled(
        annotations.filter("setting = 'concert'"), LABELS
    )
    concert_images = files.with_image_metadata(
        concerts.selectExpr(
            "'annotated:' || picture_id AS path", "split", "label", "content"
        )
    )
    images = concert_images.filter("is_valid").withColumn("is_added", F.lit(True))
    images = images.union(
        _read_split_images(source).select(*concert_images.columns, F.lit(False))
    )

    baseline_scores = scoring.classified(images, deployed_model).selectExpr(
        "path",
        "lighting",
        "electric AS electric_before",
        "predicted_class AS predicted_before",
    )
    vectors = checkpoint(
        scoring.with_tensor_features(images, BACKBONES[backbone]).join(
            baseline_scores, "path"
        )
    )
    notes = {
        "n_added": vectors.filter(
            "is_added AND split = 'train' AND features IS NOT NULL"
        ).count()
    }
    weighted = training.with_balanced_weights(vectors, "label", "lighting")
    scores = train_head(
        weighted,
        experiment,
        run_id=run_id,
        identity="image_hash",
        input_kind=backbone,
        notes=notes,
    )
    test_scores = scores.filter("split = 'test'")
    report = (
        test_scores.filter("lighting IS NOT NULL")
        .groupBy(F.lit(run_id).alias("run_id"), "label", "lighting")
        .agg(
            F.count("*").alias("n_images"),
            F.expr("avg(int(predicted_before = label)) AS accuracy_before"),
            F.expr("avg(int(predicted_class = label)) AS accuracy_after"),
        )
    )
    Table(experiment.spark, f"{experiment.path}/lighting_reports").append(
        report, run_id
    )
    return test_scores.select(
        "path", "label", "lighting", "electric_before", "electric", "predicted_class"
    )


def fine_tune(
    source: FileSource,
    pretrained: tuning.TunableNetwork,
    experiment: Experiment,
    settings: tuning.TuningSettings = tuning.TuningSettings(),
) -> DataFrame:
    """Fine-tune a pretrained network's last convolution and a new classification head on the train folders.

    After an initial fit of the head, each epoch applies one gradient step to the convolution and refits the head. Each
    epoch is saved for `Experiment.load_tuned`, evaluated and logged before the next begins. Returns every epoch's
    prediction for every valid file; `is_best` marks the epoch with the highest validation accuracy (latest on ties).

    The frozen layers run once per image. Their activations stay checkpointed in shared storage until training ends.
    """

    def compute_activations(images: DataFrame) -> DataFrame:
        return tuning.with_activations(images, pretrained).select(
            "path", "split", "label", "image_hash", "activations"
        )

    run_epochs = partial(
        _run_tuning_epochs,
        pretrained=pretrained,
        experiment=experiment,
        settings=settings,
    )
    with preferring(experiment.spark, WIDE_ROW_SETTINGS):
        return run_checkpointed_stages(
            _read_split_images(source), [compute_activations, run_epochs]
        )


def _run_tuning_epochs(
    frozen: DataFrame,
    pretrained: tuning.TunableNetwork,
    experiment: Experiment,
    settings: tuning.TuningSettings,
) -> DataFrame:
    run_id = new_run_id("tuned")
    is_train = F.col("split") == "train"
    run_settings = asdict(settings) | {"pretrained": pretrained.network.version}

    def forward(network: tuning.TunableNetwork, epoch: int) -> DataFrame:
        vectors = tuning.with_features_and_deltas(
            frozen if epoch else frozen.filter(is_train), network
        )
        needs_gradient = is_train & F.lit(epoch < settings.epochs)
        return checkpoint(
            vectors.withColumn("changes", F.when(needs_gradient, F.col("changes")))
        )

    def fit(vectors: DataFrame, epoch: int) -> LinearHead:
        epoch_dataset = dataset._replace(rows=vectors)
        return training.fit_head(
            epoch_dataset,
            f"{run_id}-{epoch}",
            settings.weight_decay,
            standardize=True,
            tolerance=1e-7,
        )

    network, vectors = pretrained, forward(pretrained, 0)
    dataset = training.summarize_training_set(
        frozen, LABELS, "image_hash", "activations"
    )
    head = fit(vectors, 0) if dataset.has_every_class else None
    epoch_outputs = []
    val_accuracy = {}
    for epoch in range(1, settings.epochs + 1):
        version = f"{run_id}-{epoch}"
        started_at = datetime.now(UTC)
        outputs = _with_null_predictions(frozen, version)
        if head:
            network = tuning.apply_gradient_step(
                vectors, network, head, settings.step_size
            )
            vectors = forward(network, epoch)
            head = fit(vectors, epoch)
            experiment.save_tuned(network.network, head)
            outputs = scoring.compute_head_logits(vectors, [head])
        metrics = training.held_out_metrics(outputs, LABELS).get(version, {})
        record = build_run_record(
            version,
            started_at,
            dataset.fingerprint,
            run_settings | {"epoch": epoch},
            metrics,
        )
        experiment.log(version, partial(list, [record]))
        val_accuracy[epoch] = metrics.get("val_accuracy", 0.0)
        epoch_outputs.append(
            outputs.select(
                F.lit(epoch).alias("epoch"),
                "model_version",
                "path",
                "split",
                "label",
                "logits",
            )
        )
    best_epoch = max(reversed(val_accuracy), key=val_accuracy.get)
    return scoring.with_prediction(reduce(DataFrame.union, epoch_outputs)).withColumn(
        "is_best", F.col("epoch") == best_epoch
    )
