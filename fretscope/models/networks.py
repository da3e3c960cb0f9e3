"""Classifiers. Jobs depend only on the `ImageModel` protocol, so any network that implements it can be used."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from fretscope.imaging.tensors import INPUT_SIZE, IMAGES_PER_BATCH
from fretscope.models.backbone import Backbone

MAX_MODEL_BYTES = 1024**3

_TILE_SIZE = 8


class ImageModel(Protocol):
    version: str

    @property
    def size_bytes(self) -> int: ...

    def logits(self, tensors: np.ndarray) -> np.ndarray:
        """Return class logits for an n x 3 x 224 x 224 batch. Each row must be independent of the rest of the batch."""


def broadcast_model(spark: SparkSession, model: ImageModel | Backbone) -> Broadcast:
    """Broadcast a model so each Python worker loads it once. Plain functions have no weights, so count as size 0."""
    if getattr(model, "size_bytes", 0) > MAX_MODEL_BYTES:
        raise ValueError(
            f"model {model.version} has {model.size_bytes} bytes; at most {MAX_MODEL_BYTES} can be sent"
        )
    return spark.sparkContext.broadcast(model)


def broadcast_classifier(
    spark: SparkSession, model: ImageModel, classes: Sequence[str]
) -> Broadcast:
    """Validate that the model has one output per class, then broadcast it with `broadcast_model`."""
    n_outputs = model.logits(
        np.zeros((1, 3, INPUT_SIZE, INPUT_SIZE), np.float32)
    ).shape[1]
    if n_outputs != len(classes):
        raise ValueError(
            f"model {model.version} has {n_outputs} outputs, but the classes are {', '.join(classes)}"
        )
    return broadcast_model(spark, model)


@dataclass(eq=False)
class LinearHead:
    """A linear output layer with one `weight` row per class. Takes stored 'features' or a named backbone's output."""

    version: str
    weight: np.ndarray
    bias: np.ndarray
    input_kind: str = "features"

    @property
    def size_bytes(self) -> int:
        return self.weight.nbytes + self.bias.nbytes

    def logits(self, features: np.ndarray) -> np.ndarray:
        # Unlike a BLAS matmul, einsum gives the same result for a vector regardless of its position in the batch.
        return np.einsum("ni,ki->nk", features, self.weight) + self.bias

    def as_row(self) -> dict:
        return {
            "model_version": self.version,
            "input_kind": self.input_kind,
            "fc_weight": self.weight.ravel().tolist(),
            "fc_bias": self.bias.tolist(),
        }

    @classmethod
    def from_row(cls, row) -> "LinearHead":
        bias = np.float64(row["fc_bias"])
        return cls(
            row["model_version"],
            np.float64(row["fc_weight"]).reshape(len(bias), -1),
            bias,
            row["input_kind"],
        )


@dataclass(eq=False)
class BackboneClassifier:
    """An image model consisting of a frozen feature extractor and a linear head trained on its output."""

    version: str
    backbone: Backbone
    head: LinearHead

    @property
    def size_bytes(self) -> int:
        return self.head.size_bytes + getattr(self.backbone, "size_bytes", 0)

    def logits(self, tensors: np.ndarray) -> np.ndarray:
        return self.head.logits(self.backbone(tensors))


@dataclass(eq=False)
class TileNetwork:
    """A convolution over 8 x 8 tiles, followed by ReLU, global average pooling and a linear head."""

    version: str
    conv_weight: np.ndarray
    conv_bias: np.ndarray
    fc_weight: np.ndarray
    fc_bias: np.ndarray

    @property
    def size_bytes(self) -> int:
        return sum(layer.nbytes for layer in self._layers().values())

    def logits(self, tensors: np.ndarray) -> np.ndarray:
        tiles_per_side = tensors.shape[-1] // _TILE_SIZE
        tiles = tensors.reshape(
            -1, 3, tiles_per_side, _TILE_SIZE, tiles_per_side, _TILE_SIZE
        ).transpose(0, 2, 4, 1, 3, 5)
        conv_output = (
            tiles.reshape(len(tensors), tiles_per_side**2, -1) @ self.conv_weight.T
            + self.conv_bias
        )
        return LinearHead(self.version, self.fc_weight, self.fc_bias).logits(
            np.maximum(0, conv_output).mean(axis=1)
        )

    def as_row(self) -> dict:
        weights = {
            name: layer.ravel().tolist() for name, layer in self._layers().items()
        }
        return {"model_version": self.version, "input_kind": "pixels", **weights}

    @classmethod
    def from_row(cls, row) -> "TileNetwork":
        conv_bias = np.float32(row["conv_bias"])
        fc_bias = np.float32(row["fc_bias"])
        conv_weight = np.float32(row["conv_weight"]).reshape(
            len(conv_bias), 3 * _TILE_SIZE * _TILE_SIZE
        )
        fc_weight = np.float32(row["fc_weight"]).reshape(len(fc_bias), len(conv_bias))
        return cls(row["model_version"], conv_weight, conv_bias, fc_weight, fc_bias)

    def _layers(self) -> dict[str, np.ndarray]:
        return {
            name: getattr(self, name)
            for name in ("conv_weight", "conv_bias", "fc_weight", "fc_bias")
        }


@dataclass(eq=False)
class OnnxNetwork:
    """An ONNX network, such as a ResNet-18, that takes n x 3 x 224 x 224 inputs and returns logits first.

    If it also has a `features` output, it can be called as a backbone.
    """

    version: str
    graph: bytes

    @property
    def size_bytes(self) -> int:
        return len(self.graph)

    def logits(self, tensors: np.ndarray) -> np.ndarray:
        output_names = [output.name for output in self._session.get_outputs()]
        return self._run(
            "logits" if "logits" in output_names else output_names[0], tensors
        )

    def __call__(self, tensors: np.ndarray) -> np.ndarray:
        return self._run("features", tensors)

    def with_weights(
        self, old_weights: np.ndarray, new_weights: np.ndarray
    ) -> "OnnxNetwork":
        """Return a copy of the network with `old_weights`, which must occur exactly once, replaced by `new_weights`."""
        old_bytes, new_bytes = (
            np.asarray(values, "<f4").reshape(old_weights.shape).tobytes()
            for values in (old_weights, new_weights)
        )
        if self.graph.count(old_bytes) != 1:
            raise ValueError(
                f"model {self.version} must hold these weights exactly once"
            )
        return OnnxNetwork(self.version, self.graph.replace(old_bytes, new_bytes))

    @cached_property
    def batch_size(self) -> int:
        (model_input,) = self._session.get_inputs()
        return (
            model_input.shape[0]
            if model_input.shape and isinstance(model_input.shape[0], int)
            else IMAGES_PER_BATCH
        )

    def evaluate(
        self, inputs: Sequence[np.ndarray], size: int, outputs: list[str] | None = None
    ) -> list[np.ndarray]:
        """Compute the named outputs (default: all). Batches are padded to `size`, as rounding depends on batch size."""
        input_names = [model_input.name for model_input in self._session.get_inputs()]
        n_samples = len(inputs[0])
        results = []
        for start in range(0, n_samples, size):
            batch = (
                values.take(range(start, start + size), axis=0, mode="clip")
                for values in inputs
            )
            results.append(self._session.run(outputs, dict(zip(input_names, batch))))
        return [
            np.concatenate(output_batches)[:n_samples]
            for output_batches in zip(*results)
        ]

    def __reduce__(self):
        return OnnxNetwork, (self.version, self.graph)

    def _run(self, output: str, tensors: np.ndarray) -> np.ndarray:
        return self.evaluate([tensors], self.batch_size, [output])[0]

    @cached_property
    def _session(self):
        try:
            import onnxruntime
        except ImportError as error:
            raise ImportError(
                "ONNX models need the onnxruntime package on every machine"
            ) from error
        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.graph, options, providers=["CPUExecutionProvider"]
        )
