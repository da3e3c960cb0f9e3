"""Fine-tuning of a network's last convolution with a per-filter scale and shift (Lian et al., NeurIPS 2022).

Each filter in that layer feeds exactly one feature, so perturbing all scales and then all shifts gives the
finite-difference gradient for every parameter. The frozen layers run once per image, and each epoch starts from their
saved activations. Gradients are Spark aggregates, so they are independent of how the images are partitioned.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretscope import schemas
from fretscope.domain import LABELS
from fretscope.functions import scores
from fretscope.imaging.pictures import map_images
from fretscope.imaging.tensors import INPUT_SIZE, to_tensors
from fretscope.models.graphs import split_at_layer
from fretscope.models.networks import LinearHead, OnnxNetwork, broadcast_model
from fretscope.models.registry import load_tensor
from fretscope.operators.scoring import compute_head_logits
from fretscope.operators.shaping import expand_struct
from fretscope.shipping import ship_package

_FINITE_DIFFERENCE_STEP = 0.01


@dataclass(frozen=True)
class TuningSettings:
    """Fine-tuning hyperparameters.

    `step_size` is the root mean square of each epoch's scale and shift update. `weight_decay` applies to the head.
    """

    epochs: int = 5
    step_size: float = 0.05
    weight_decay: float = 0.03


@dataclass(eq=False)
class TunableNetwork:
    """A network and the current weights of the convolution whose channel means are its `features`."""

    network: OnnxNetwork
    filters: np.ndarray
    biases: np.ndarray

    @classmethod
    def of(
        cls, network: OnnxNetwork, tensors_df: DataFrame, layer: str
    ) -> "TunableNetwork":
        """Load the named layer's weights from a table with the `schemas.NETWORK_TENSORS` schema."""
        return cls(
            network,
            *[
                load_tensor(tensors_df, network.version, f"{layer}.{param}")
                for param in ("weight", "bias")
            ],
        )

    def adjusted(
        self, scale_deltas: np.ndarray | float, shifts: np.ndarray | float
    ) -> "TunableNetwork":
        filters = np.float32(self.filters.T * (1 + scale_deltas)).T
        biases = np.float32(self.biases + shifts)
        network = self.network.with_weights(self.filters, filters).with_weights(
            self.biases, biases
        )
        return TunableNetwork(network, filters, biases)

    def parts(self) -> list[OnnxNetwork]:
        """Split the network into the frozen layers, the last block up to the tuned convolution, and the pooling."""
        graphs = split_at_layer(
            self.network.graph, np.asarray(self.biases, "<f4").tobytes(), "features"
        )
        return [OnnxNetwork(self.network.version, graph) for graph in graphs]


def with_activations(images_df: DataFrame, tunable: TunableNetwork) -> DataFrame:
    """Add `activations`, the losslessly packed output of the frozen layers, which is constant during fine-tuning."""
    frozen_bc = broadcast_model(images_df.sparkSession, tunable.parts()[0])
    batch_size = tunable.network.batch_size

    def forward(image_batch: Sequence[np.ndarray]) -> dict:
        return {
            "activations": map(
                _pack_sparse,
                frozen_bc.value.evaluate([to_tensors(image_batch)], batch_size)[0],
            )
        }

    return map_images(images_df, forward, activations=schemas.BINARY)


def with_features_and_deltas(
    activations_df: DataFrame, tunable: TunableNetwork
) -> DataFrame:
    """Replace `activations` with `features` and `changes`, the deltas from perturbing all scales, then all shifts."""
    spark = activations_df.sparkSession
    batch_size = tunable.network.batch_size
    ship_package(spark.sparkContext)
    frozen, *downstream_parts = tunable.parts()
    shape = frozen.evaluate(
        [np.zeros((1, 3, INPUT_SIZE, INPUT_SIZE), np.float32)], batch_size
    )[0].shape[1:]
    block_bc, pooling_bc = (broadcast_model(spark, part) for part in downstream_parts)
    biases = tunable.biases.reshape(-1, 1, 1)

    @F.arrow_udf(
        schemas.struct(features=schemas.FLOAT_ARRAY, changes=schemas.FLOAT_ARRAY)
    )
    def forward(activations: pa.Array) -> pa.Array:
        features = [None] * len(activations)
        deltas = [None] * len(activations)
        for batch_indices in batched(
            np.flatnonzero(activations.is_valid().to_numpy(zero_copy_only=False)),
            batch_size,
        ):
            inputs = np.stack(
                [
                    _unpack_sparse(activations[i].as_buffer(), shape)
                    for i in batch_indices
                ]
            )
            conv_out, *skip_connections = block_bc.value.evaluate([inputs], batch_size)
            variants = (
                conv_out,
                conv_out + _FINITE_DIFFERENCE_STEP * (conv_out - biases),
                conv_out + _FINITE_DIFFERENCE_STEP,
            )
            baseline, *perturbed = (
                pooling_bc.value.evaluate([variant, *skip_connections], batch_size)[0]
                for variant in variants
            )
            for i, vector, delta in zip(
                batch_indices,
                baseline,
                np.hstack([output - baseline for output in perturbed]),
            ):
                features[i], deltas[i] = vector, delta
        columns = [
            pa.array(column, pa.list_(pa.float32())) for column in (features, deltas)
        ]
        return pa.StructArray.from_arrays(columns, ["features", "changes"])

    return expand_struct(activations_df, forward("activations")).drop("activations")


def _pack_sparse(values: np.ndarray) -> bytes:
    """Encode an array as a nonzero bitmask followed by the nonzero values. ReLU outputs contain many zeros."""
    is_nonzero = values.ravel() != 0
    return (
        np.packbits(is_nonzero).tobytes()
        + values.ravel().compress(is_nonzero).tobytes()
    )


def _unpack_sparse(packed: pa.Buffer, shape: Sequence[int]) -> np.ndarray:
    values = np.zeros(prod(shape), np.float32)
    bitmask = np.frombuffer(packed, np.uint8, -(-len(values) // 8))
    values[np.flatnonzero(np.unpackbits(bitmask).view(bool))] = np.frombuffer(
        packed, np.float32, offset=len(bitmask)
    )
    return values.reshape(shape)


def apply_gradient_step(
    features_df: DataFrame, tunable: TunableNetwork, head: LinearHead, step_size: float
) -> TunableNetwork:
    """Return the network after one full-batch gradient descent step on the head's log loss over the train split."""
    logits_df = compute_head_logits(
        features_df.filter("split = 'train' AND features IS NOT NULL"), [head]
    )
    residual = scores.softmax("logits", len(LABELS))[1] - (
        F.col("label") == LABELS[1]
    ).cast("double")
    weighted_deltas = F.transform("changes", lambda delta: delta * F.col("surplus"))
    mean_df = logits_df.withColumn("surplus", residual).select(
        vector_to_array(Summarizer.mean(array_to_vector(weighted_deltas)))
    )
    gradient = np.reshape(mean_df.first()[0], (2, -1)) * (
        head.weight[1] - head.weight[0]
    )
    return tunable.adjusted(
        *(-step_size * gradient / (np.sqrt(np.mean(gradient**2)) or 1))
    )
