"""Explicit schemas that readers use instead of schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()
DATE = DateType()
FLOAT_ARRAY = ArrayType(FloatType())
DOUBLE_ARRAY = ArrayType(DoubleType())


def struct(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_RECORD_FIELDS = dict(
    internal_id=STRING,
    source=STRING,
    label=STRING,
    source_id=STRING,
    image_url=STRING,
    original_filename=STRING,
    search_query=STRING,
    acquired_at=STRING,
    ingested_at=STRING,
    license=STRING,
    width=INT,
    height=INT,
    filesize_bytes=LONG,
)
_EVENT_FIELDS = dict(
    event_id=STRING,
    image_capture_timestamp=TIMESTAMP,
    session_id=STRING,
    model_version=STRING,
    image_filename=STRING,
    image_hash=STRING,
    image_width_px=INT,
    image_height_px=INT,
    image_format=STRING,
    image_file_size_bytes=LONG,
    num_channels=INT,
    predicted_class=STRING,
    confidence_score=DOUBLE,
    all_class_probabilities=struct(acoustic=DOUBLE, electric=DOUBLE, not_guitar=DOUBLE),
    inference_latency_ms=DOUBLE,
)
_ENVELOPE_FIELDS = dict(
    ddsource=STRING, ddtags=STRING, hostname=STRING, message=STRING, service=STRING
)

IMAGE_FILES = struct(path=STRING, length=LONG, modified_at=TIMESTAMP, content=BINARY)
CATALOG = struct(id=LONG, **_RECORD_FIELDS, path=STRING, image_hash=STRING)
CATALOG_ROWS = struct(
    id=LONG,
    **_RECORD_FIELDS,
    path=STRING,
    image_hash=STRING,
    seq=LONG,
    id_was_given=BOOLEAN
)
CATALOG_INSERTS = struct(seq=LONG, batch_id=LONG, **_RECORD_FIELDS)
CATALOG_REQUESTS = struct(
    request_id=LONG,
    after_seq=LONG,
    request_kind=STRING,
    internal_id=STRING,
    source=STRING,
    source_id=STRING,
)
SUBMISSIONS = struct(
    submission_id=LONG,
    session_id=STRING,
    submitted_at=TIMESTAMP,
    upload_name=STRING,
    upload_bytes=BINARY,
    camera_bytes=BINARY,
)
EVENT = struct(**_EVENT_FIELDS)
STORED_EVENTS = struct(**_EVENT_FIELDS, input_method=STRING, logged_at=TIMESTAMP)
ENVELOPE = struct(**_ENVELOPE_FIELDS)
LOG_LINES = struct(log_id=LONG, received_at=TIMESTAMP, **_ENVELOPE_FIELDS)
PREDICTION_RECORDS = struct(
    event_id=STRING,
    record_date=DATE,
    ts=TIMESTAMP,
    predicted_class=STRING,
    confidence=DOUBLE,
    image_hash=STRING,
    input_method=STRING,
    log_id=LONG,
    id_was_generated=BOOLEAN,
)
IMAGE_FEATURES = struct(image_id=LONG, split=STRING, label=STRING, features=FLOAT_ARRAY)
MODEL_WEIGHTS = struct(
    model_version=STRING,
    input_kind=STRING,
    conv_weight=FLOAT_ARRAY,
    conv_bias=FLOAT_ARRAY,
    fc_weight=FLOAT_ARRAY,
    fc_bias=FLOAT_ARRAY,
)
NETWORKS = struct(model_version=STRING, onnx_bytes=BINARY)
NETWORK_TENSORS = struct(
    tensor_id=LONG,
    model_version=STRING,
    tensor_name=STRING,
    dims=ArrayType(INT),
    weights=FLOAT_ARRAY,
)
ANNOTATED_IMAGES = struct(
    picture_id=LONG,
    setting=STRING,
    split=STRING,
    label=STRING,
    box=struct(x=INT, y=INT, width=INT, height=INT),
    content=BINARY,
)
SPLIT_MANIFESTS = struct(
    dataset_version=STRING,
    committed_at=TIMESTAMP,
    image_url=STRING,
    label=STRING,
    split=STRING,
)
TRAINING_RUNS = struct(
    run_id=LONG,
    started_at=TIMESTAMP,
    dataset_version=STRING,
    run_status=STRING,
    learning_rate=DOUBLE,
    batch_size=INT,
    weight_decay=DOUBLE,
)
RUN_OUTPUTS = struct(
    output_id=LONG,
    run_id=LONG,
    epoch=INT,
    image_id=LONG,
    split=STRING,
    logits=FLOAT_ARRAY,
    elapsed_s=DOUBLE,
)
RUN_LOG = struct(
    run_id=STRING,
    started_at=TIMESTAMP,
    dataset_version=STRING,
    dataset_state=STRING,
    settings=MapType(STRING, STRING),
    metrics=MapType(STRING, DOUBLE),
)

TABLES = {
    "image_files": IMAGE_FILES,
    "image_catalog": CATALOG,
    "catalog_inserts": CATALOG_INSERTS,
    "catalog_requests": CATALOG_REQUESTS,
    "submissions": SUBMISSIONS,
    "inference_events": STORED_EVENTS,
    "event_logs": LOG_LINES,
    "image_features": IMAGE_FEATURES,
    "model_weights": MODEL_WEIGHTS,
    "split_manifests": SPLIT_MANIFESTS,
    "training_runs": TRAINING_RUNS,
    "run_outputs": RUN_OUTPUTS,
    "annotated_images": ANNOTATED_IMAGES,
    "pretrained_networks": NETWORKS,
    "network_tensors": NETWORK_TENSORS,
}
