"""Loaders for saved models. Jobs load models before writing anything, so a missing model leaves no partial output."""

from collections.abc import Sequence

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretscope.models.backbone import BACKBONES
from fretscope.models.networks import (
    MAX_MODEL_BYTES,
    BackboneClassifier,
    LinearHead,
    OnnxNetwork,
    TileNetwork,
)


class MissingModelError(LookupError):
    """Raised when a requested model does not exist."""


def load_network(
    weights_df: DataFrame, version: str
) -> TileNetwork | BackboneClassifier:
    """Load the image model `version` from a `schemas.MODEL_WEIGHTS` table."""
    row = weights_df.filter(
        (F.col("model_version") == version)
        & F.col("input_kind").isin("pixels", *BACKBONES)
    ).first()
    if row is None:
        raise MissingModelError(f"there is no image model {version!r}")
    if row["input_kind"] == "pixels":
        return TileNetwork.from_row(row)
    return BackboneClassifier(
        version, BACKBONES[row["input_kind"]], LinearHead.from_row(row)
    )


def load_heads(
    weights_df: DataFrame,
    versions: Sequence[str] | None = None,
    input_kind: str = "features",
) -> list[LinearHead]:
    """Load the linear heads with the given versions (default: all) from a `schemas.MODEL_WEIGHTS` table."""
    heads_df = weights_df.filter(F.col("input_kind") == input_kind)
    if versions is not None:
        heads_df = heads_df.filter(F.col("model_version").isin(list(versions)))
    heads, total_bytes = [], 0
    for row in heads_df.toLocalIterator():
        heads.append(LinearHead.from_row(row))
        total_bytes += heads[-1].size_bytes
        if total_bytes > MAX_MODEL_BYTES:
            raise ValueError(
                "these models are too large to be scored together; name fewer versions per call"
            )
    if missing := set(versions or ()) - {head.version for head in heads}:
        raise MissingModelError(
            f"there is no classifier head {', '.join(sorted(missing))}"
        )
    return heads


def load_deep_network(networks_df: DataFrame, version: str) -> OnnxNetwork:
    """Load the network `version` from a `schemas.NETWORKS` table."""
    row = networks_df.filter(F.col("model_version") == version).first()
    if row is None:
        raise MissingModelError(f"there is no network {version!r}")
    return OnnxNetwork(version, bytes(row["onnx_bytes"]))


def load_tensor(tensors_df: DataFrame, version: str, name: str) -> np.ndarray:
    """Load one of a network's weight tensors from a `schemas.NETWORK_TENSORS` table."""
    row = tensors_df.filter(
        (F.col("model_version") == version) & (F.col("tensor_name") == name)
    ).first()
    if row is None:
        raise MissingModelError(f"the network {version!r} has no tensor {name!r}")
    return np.float32(row["weights"]).reshape(row["dims"])


def load_onnx(spark: SparkSession, path: str, version: str) -> OnnxNetwork:
    """Load an image model from an ONNX file."""
    try:
        row = spark.read.format("binaryFile").load(path).select("content").first()
    except AnalysisException as error:
        raise MissingModelError(f"there is no model file {path}") from error
    if row is None:
        raise MissingModelError(f"the model file {path} is empty")
    return OnnxNetwork(version, bytes(row["content"]))
