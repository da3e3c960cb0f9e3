"""Command-line interface with one subcommand per job. Run `python -m fretscope --help` to list them."""

import argparse
import inspect
import json
import logging
import time
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fretscope import schemas
from fretscope.domain import CLASSES, CONFIDENCE_THRESHOLD, LABELS
from fretscope.models.networks import ImageModel
from fretscope.models.registry import load_deep_network, load_network, load_onnx
from fretscope.operators.logs import Sender
from fretscope.operators.tuning import TunableNetwork, TuningSettings
from fretscope.plans import (
    classification,
    collection,
    datasets,
    detection,
    logs,
    monitoring,
    training,
)
from fretscope.plans.catalog import Catalog
from fretscope.queries.index import queries_by_name
from fretscope.scratch import temporary_checkpoints
from fretscope.session import build_session
from fretscope.sources.folders import FolderTree
from fretscope.sources.logs import read_json_lines
from fretscope.sources.store import Table
from fretscope.sources.tables import read_parquet
from fretscope.streaming import catalog as catalog_streams
from fretscope.streaming import events as event_streams
from fretscope.streaming.alerts import WindowAlerts
from fretscope.streaming.inboxes import read_parquet_stream
from fretscope.streaming.monitoring import track_confidence
from fretscope.streaming.scoring import score_submissions


def _model(spark: SparkSession, models: str, version: str) -> ImageModel:
    if models.endswith(".onnx"):
        return load_onnx(spark, models, version)
    return load_network(read_parquet(spark, models, schemas.MODEL_WEIGHTS), version)


def init_layout(spark: SparkSession, data_root: str) -> None:
    """Create the raw, curated and split folders."""
    collection.init_layout(spark, data_root)


def ingest(spark: SparkSession, data_root: str, catalog: str) -> None:
    """Ingest new images from the raw folders into the catalog."""
    collection.ingest(spark, data_root, catalog).groupBy("outcome").count().show()


def ingest_directory(
    spark: SparkSession, directory: str, source: str, label: str, catalog: str
) -> None:
    """Ingest images from a single directory into the catalog with the given source and label."""
    outcomes_df = collection.ingest_directory(
        FolderTree(spark, directory), "", source, label, Catalog(spark, catalog)
    )
    outcomes_df.groupBy("outcome").count().show()


def insert(
    spark: SparkSession, records: str, catalog: str, strict: bool = False
) -> None:
    """Insert records, skipping key conflicts. With --strict, a conflict rejects the whole batch."""
    target_catalog = Catalog(spark, catalog)
    inserts_df = read_parquet(spark, records, schemas.CATALOG_INSERTS)
    (target_catalog.insert_strict if strict else target_catalog.insert_batch)(
        inserts_df
    )


def delete(spark: SparkSession, requests: str, catalog: str) -> None:
    """Apply the delete requests to the catalog."""
    deletes_df = read_parquet(spark, requests, schemas.CATALOG_REQUESTS).filter(
        "request_kind = 'delete'"
    )
    Catalog(spark, catalog).delete(deletes_df).groupBy("deleted").count().show()


def serve(
    spark: SparkSession, records: str, requests: str, catalog: str, run_id: str = ""
) -> None:
    """Apply inserts, lookups and deletes as one ordered sequence. Reuse a --run-id to resume an interrupted run."""
    inserts_df = read_parquet(spark, records, schemas.CATALOG_INSERTS)
    responses_df = Catalog(spark, catalog).serve(
        inserts_df, read_parquet(spark, requests, schemas.CATALOG_REQUESTS), run_id
    )
    responses_df.groupBy("request_kind", "found").count().show()


def import_catalog(spark: SparkSession, export: str, catalog: str) -> None:
    """Initialise a catalog from a Parquet export of a legacy store."""
    target_catalog = Catalog(
        spark, catalog, read_parquet(spark, export, schemas.CATALOG)
    )
    if target_catalog.versions.exists():
        raise SystemExit(f"{catalog} already holds a catalog")
    print(f"imported {target_catalog.count()} records")


def look_up(spark: SparkSession, catalog: str, key: str, source: str = "") -> None:
    """Show the record whose internal id is KEY. With --source, treat KEY as that source's id instead."""
    catalog_table = Catalog(spark, catalog)
    record = (
        catalog_table.get_by_source_id(source, key)
        if source
        else catalog_table.get_by_internal_id(key)
    )
    if record is None:
        raise SystemExit(f"no record has the id {key!r}")
    print(json.dumps(record.asDict(), ensure_ascii=False, indent=2))


def page(
    spark: SparkSession,
    catalog: str,
    source: str = "",
    label: str = "",
    limit: int = 20,
    offset: int = 0,
) -> None:
    """Show a page of the catalog, newest records first."""
    Catalog(spark, catalog).page(source or None, label or None, limit, offset).orderBy(
        "position"
    ).show(limit)


def curate(spark: SparkSession, data_root: str, new_root: str, output: str) -> None:
    """Deduplicate the valid raw images and copy them to the curated stage."""
    collection.curate(spark, FolderTree(spark, data_root), new_root, output).groupBy(
        "outcome"
    ).count().show()


def build_splits(
    spark: SparkSession, data_root: str, new_root: str, output: str
) -> None:
    """Copy the curated images into train, val and test folders."""
    splits_df = collection.build_splits(
        spark, FolderTree(spark, data_root), new_root, output
    )
    splits_df.groupBy("label", "split").count().show()


def export_manifests(spark: SparkSession, catalog: str, output: str) -> None:
    """Export the catalog's URLs, labels and splits as CSV."""
    datasets.export_manifests(Catalog(spark, catalog).read(), output)


def restore_versions(
    spark: SparkSession,
    manifests: str,
    catalog: str,
    data_root: str,
    new_root: str,
    output: str,
) -> None:
    """Rebuild the split folders of every published dataset version from its manifests."""
    manifests_df = read_parquet(spark, manifests, schemas.SPLIT_MANIFESTS)
    catalog_df = Catalog(spark, catalog).read()
    restored_df = datasets.restore_versions(
        manifests_df, catalog_df, FolderTree(spark, data_root), new_root, output
    )
    restored_df.groupBy("dataset_version", "outcome").count().show()


def classify_folder(
    spark: SparkSession,
    folder: str,
    models: str,
    output: str,
    model_version: str = "beta",
) -> None:
    """Score every image under a folder. MODELS is a table of weights or an .onnx file."""
    model = _model(spark, models, model_version)
    classification.classify_folder(FolderTree(spark, folder), model, output).groupBy(
        "predicted_class"
    ).count().show()


def classify_submissions(
    spark: SparkSession,
    submissions: str,
    models: str,
    output: str,
    model_version: str = "beta",
    environment: str = "PROD",
    catch_class: bool = False,
) -> None:
    """Score uploads and camera frames and log an event for each. MODELS is a table of weights or an .onnx file."""
    model = _model(spark, models, model_version)
    submissions_df = read_parquet(spark, submissions, schemas.SUBMISSIONS)
    classes = CLASSES if catch_class else LABELS
    predictions_df = classification.classify_submissions(
        submissions_df, model, output, Sender(environment), classes=classes
    )
    predictions_df.groupBy("outcome", "predicted_class").count().show()


def ship_logs(
    spark: SparkSession, events: str, output: str, environment: str = "PROD"
) -> None:
    """Wrap events in log envelopes and write them to a log folder."""
    logs.ship_events(
        read_parquet(spark, events, schemas.STORED_EVENTS), Sender(environment), output
    )


def load_logs(spark: SparkSession, log_lines: str, output: str) -> None:
    """Load JSON-lines logs into a typed event table."""
    logs.load_events(read_json_lines(spark, log_lines), output)


def store_records(spark: SparkSession, events: str, store: str) -> None:
    """Append events to the permanent prediction store."""
    logs.store_records(read_parquet(spark, events, schemas.STORED_EVENTS), store)


def monitor_confidence(
    spark: SparkSession,
    log_lines: str,
    output: str,
    environment: str = "PROD",
    threshold: float = CONFIDENCE_THRESHOLD,
) -> None:
    """Alert when the 7-day mean confidence in JSON-lines logs falls below the threshold."""
    trend_df = monitoring.monitor_confidence(
        read_json_lines(spark, log_lines), output, environment, threshold
    )
    trend_df.filter("alert_raised").show()


def monitor_errors(
    spark: SparkSession,
    log_lines: str,
    output: str,
    max_rate: float = monitoring.MAX_ERROR_RATE,
) -> None:
    """Alert when the daily rate of invalid log lines is too high."""
    monitoring.monitor_log_errors(
        read_json_lines(spark, log_lines), output, max_rate
    ).filter("alert").show()


def train_head(
    spark: SparkSession, features: str, experiment: str, catch_class: bool = False
) -> None:
    """Train a classification head on frozen features. With --catch-class, include the fallback class."""
    features_df = training.filter_valid_vectors(
        read_parquet(spark, features, schemas.IMAGE_FEATURES)
    )
    training.train_head(
        features_df,
        training.Experiment(spark, experiment),
        CLASSES if catch_class else LABELS,
    )


def retrain(spark: SparkSession, data_root: str, experiment: str, run_id: str) -> None:
    """Train and log a model, starting from the raw folders. Reuse a RUN_ID to resume an interrupted run."""
    training.retrain(
        FolderTree(spark, data_root), training.Experiment(spark, experiment), run_id
    )


def retrain_with_concerts(
    spark: SparkSession,
    data_root: str,
    annotated: str,
    models: str,
    experiment: str,
    model_version: str = "beta",
) -> None:
    """Retrain with annotated concert images added, and compare with a deployed model on dark and well-lit images."""
    deployed_model = _model(spark, models, model_version)
    annotated_df = read_parquet(spark, annotated, schemas.ANNOTATED_IMAGES)
    target_experiment = training.Experiment(spark, experiment)
    training.retrain_with_concerts(
        FolderTree(spark, data_root), annotated_df, deployed_model, target_experiment
    )
    Table(spark, f"{experiment}/lighting_reports").read().show()


def fine_tune(
    spark: SparkSession,
    data_root: str,
    networks: str,
    tensors: str,
    experiment: str,
    model_version: str = "deep18",
    layer: str = "block8.conv2",
    epochs: int = TuningSettings.epochs,
) -> None:
    """Fine-tune a saved deep network on the train split. NETWORKS and TENSORS are tables of ONNX files and weights."""
    network = load_deep_network(
        read_parquet(spark, networks, schemas.NETWORKS), model_version
    )
    pretrained = TunableNetwork.of(
        network, read_parquet(spark, tensors, schemas.NETWORK_TENSORS), layer
    )
    tree = FolderTree(spark, data_root)
    settings = TuningSettings(epochs=epochs)
    scored_df = training.fine_tune(
        tree, pretrained, training.Experiment(spark, experiment), settings
    )
    scored_df.select("model_version", "is_best").distinct().show(truncate=False)


def train_detector(
    spark: SparkSession, annotated: str, experiment: str, run_id: str
) -> None:
    """Train a model on annotated images to detect and locate an instrument, and save it as RUN_ID."""
    annotated_df = read_parquet(spark, annotated, schemas.ANNOTATED_IMAGES)
    if not detection.train_detector(
        annotated_df, training.Experiment(spark, experiment), run_id=run_id
    ):
        raise SystemExit(
            "the train split needs usable pictures both with and without an instrument"
        )


def detect_and_classify(
    spark: SparkSession,
    folder: str,
    experiment: str,
    run_id: str,
    models: str,
    output: str,
    version: str = "beta",
) -> None:
    """Run detector RUN_ID on the images under a folder, reject those with no detection and classify the crops."""
    model = _model(spark, models, version)
    detector = detection.load_detector(training.Experiment(spark, experiment), run_id)
    scores_df = detection.classify_detected(
        FolderTree(spark, folder).read_all(), detector, model, output
    )
    scores_df.groupBy("outcome", "predicted_class").count().show()


def extract_features(
    spark: SparkSession,
    folder: str,
    networks: str,
    output: str,
    model_version: str = "deep18",
) -> None:
    """Extract and store a feature vector for every image under a folder, using a frozen deep network."""
    network = load_deep_network(
        read_parquet(spark, networks, schemas.NETWORKS), model_version
    )
    tree = FolderTree(spark, folder)
    classification.extract_features(
        tree.with_content(tree.list_files(recursive=True)), network, output
    )


def stream_files(
    spark: SparkSession, data_root: str, catalog: str, every_seconds: int = 0
) -> None:
    """Ingest new files from the raw folders into the catalog. With --every-seconds, keep polling at that interval."""
    while True:
        catalog_streams.ingest_files(
            FolderTree(spark, data_root), Catalog(spark, catalog)
        ).awaitTermination()
        if not every_seconds:
            return
        time.sleep(every_seconds)


def stream_records(
    spark: SparkSession, inbox: str, catalog: str, every: str = ""
) -> None:
    """Stream records from a folder into the catalog."""
    inserts_df = read_parquet_stream(spark, inbox, schemas.CATALOG_INSERTS)
    catalog_streams.insert_records(
        inserts_df, Catalog(spark, catalog), every
    ).awaitTermination()


def stream_submissions(
    spark: SparkSession,
    inbox: str,
    models: str,
    output: str,
    model_version: str = "beta",
    every: str = "",
) -> None:
    """Score submissions as they arrive in a folder."""
    model = _model(spark, models, model_version)
    submissions_df = read_parquet_stream(spark, inbox, schemas.SUBMISSIONS)
    score_submissions(submissions_df, model, output, every).awaitTermination()


def stream_logs(spark: SparkSession, inbox: str, output: str, every: str = "") -> None:
    """Stream log lines from a folder into the permanent prediction store."""
    event_streams.store_records(
        read_parquet_stream(spark, inbox, schemas.LOG_LINES), output, every
    ).awaitTermination()


def stream_events(
    spark: SparkSession,
    inbox: str,
    output: str,
    environment: str = "PROD",
    every: str = "",
) -> None:
    """Update logs, first views, sessions, confidence windows and alerts as events arrive in a folder."""
    events = read_parquet_stream(spark, inbox, schemas.STORED_EVENTS)
    active_streams = [
        event_streams.ship_events(events, Sender(environment), output, every),
        event_streams.drop_refreshes(events, output, every),
        event_streams.summarise_sessions(events, output, every),
        track_confidence(events, output, every),
        WindowAlerts(spark, output).start(events, every),
    ]
    while active_streams:
        active_streams = [
            stream for stream in active_streams if not stream.awaitTermination(1)
        ]


def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> None:
    """Run a named query on a folder of tables, and show the result or write it as Parquet."""
    queries = queries_by_name()
    if name not in queries:
        raise SystemExit(
            f"there is no query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


JOBS = (
    init_layout,
    ingest,
    ingest_directory,
    insert,
    delete,
    serve,
    import_catalog,
    look_up,
    page,
    curate,
    build_splits,
    export_manifests,
    restore_versions,
    classify_folder,
    classify_submissions,
    ship_logs,
    load_logs,
    store_records,
    monitor_confidence,
    monitor_errors,
    train_head,
    retrain,
    retrain_with_concerts,
    fine_tune,
    train_detector,
    detect_and_classify,
    extract_features,
    stream_files,
    stream_records,
    stream_submissions,
    stream_logs,
    stream_events,
    query,
)


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser from job signatures: required parameters become positional arguments, the rest options."""
    parser = argparse.ArgumentParser(
        prog="fretscope", description="Spark jobs for an image classifier's data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        _session, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            option = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if default is parameter.empty:
                subparser.add_argument(parameter.name, metavar=parameter.name.upper())
            elif default is False:
                subparser.add_argument(option, action="store_true")
            else:
                subparser.add_argument(
                    option,
                    type=type(default),
                    default=default,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fretscope").setLevel(logging.INFO)
    spark = spark or build_session()
    with temporary_checkpoints(spark):
        args.pop("job")(spark, **args)
