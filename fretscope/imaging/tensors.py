"""Convert decoded images to model input tensors. These helpers run inside Spark tasks."""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

# Side length of the model's square input, and the per-channel (RGB) ImageNet mean and standard deviation.
INPUT_SIZE = 224
CHANNEL_MEAN = (0.485, 0.456, 0.406)
CHANNEL_STD = (0.229, 0.224, 0.225)

# Large enough to amortise the overhead of a model call, and small enough to fit in a core's cache.
IMAGES_PER_BATCH = 4

_SCALE = (1 / (255 * np.float32(CHANNEL_STD)))[:, None, None]
_SHIFT = (np.float32(CHANNEL_MEAN) / np.float32(CHANNEL_STD))[:, None, None]
_LINES_PER_BAND = 64


def to_rgb(pixels: np.ndarray) -> np.ndarray:
    """Convert to RGB, dropping alpha without blending and replicating greyscale across three channels."""
    return pixels[:, :, :3] if pixels.shape[2] >= 3 else pixels[:, :, [0, 0, 0]]


@lru_cache(maxsize=256)
def _triangle_filter(length: int, side: int) -> list[tuple[slice, np.ndarray]]:
    """Return weights that resample `length` lines to `side`, in bands limited to the lines in the filter's support."""
    step = length / side
    radius, bands = max(step, 1), []
    for centres in np.array_split(
        (np.arange(side) + 0.5) * step, min(side, 1 + length // _LINES_PER_BAND)
    ):
        lines = slice(
            max(0, int(centres[0] - radius)), min(length, int(centres[-1] + radius) + 1)
        )
        weights = np.maximum(
            0,
            radius
            - np.abs(centres[:, None] - (np.arange(lines.start, lines.stop) + 0.5)),
        )
        bands.append(
            (lines, (weights / weights.sum(axis=1, keepdims=True)).astype(np.float32))
        )
    return bands


def resize(rgb: np.ndarray, side: int = INPUT_SIZE) -> np.ndarray:
    """Resize to 3 x side x side with a bilinear filter, which widens when downsampling to avoid aliasing."""
    height, width, _ = rgb.shape
    if height < side < width:
        # Resample the shrinking axis first, so that a long, thin image doesn't produce a large intermediate array.
        return np.ascontiguousarray(
            resize(rgb.transpose(1, 0, 2), side).transpose(0, 2, 1)
        )
    rows = [
        weights @ rgb[lines].astype(np.float32).reshape(-1, width * 3)
        for lines, weights in _triangle_filter(height, side)
    ]
    planes = np.ascontiguousarray(
        np.concatenate(rows).reshape(side, width, 3).transpose(2, 0, 1)
    )
    columns = [
        planes[:, :, lines] @ weights.T
        for lines, weights in _triangle_filter(width, side)
    ]
    return columns[0] if len(columns) == 1 else np.concatenate(columns, axis=2)


def to_tensor(pixels: np.ndarray) -> np.ndarray:
    """Convert an image to a 3 x 224 x 224 model input: RGB, resized, scaled to 0..1 and normalised."""
    tensor = resize(to_rgb(pixels))
    tensor *= _SCALE
    tensor -= _SHIFT
    return tensor


def to_tensors(images: Sequence[np.ndarray]) -> np.ndarray:
    """Convert images to an n x 3 x 224 x 224 input batch."""
    batch = np.empty((len(images), 3, INPUT_SIZE, INPUT_SIZE), np.float32)
    for index, pixels in enumerate(images):
        batch[index] = to_tensor(pixels)
    return batch


def pool(tensor: np.ndarray, cells: int) -> np.ndarray:
    """Average-pool each channel over a cells x cells grid of equal tiles."""
    tile_size = tensor.shape[-1] // cells
    pooling_matrix = (
        np.repeat(np.eye(cells, dtype=tensor.dtype), tile_size, axis=1) / tile_size
    )
    return pooling_matrix @ tensor @ pooling_matrix.T
