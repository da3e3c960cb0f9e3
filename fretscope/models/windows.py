"""Sliding-window scoring based on channel features (Dollár et al., BMVC 2009).

An image is converted to edge, line and contrast channels. A window's features are the channel means over a grid of
cells, so a linear model can score windows of all positions and shapes in three matrix multiplications. Boxes are
(left, top, right, bottom), normalized by the image width and height.
"""

from functools import cache
from typing import NamedTuple

import numpy as np

from fretscope.imaging.tensors import resize

_IMAGE_SIZE = 48
_ORIENTATIONS = np.linspace(0, 2 * np.pi, 6, endpoint=False, dtype=np.float32)[
    :, None, None
]
_LINE_WIDTHS = (2, 4)

# Size of a window's cell grid. One extra cell on each side captures the surrounding context.
_ROWS, _COLUMNS = 10, 6

# Minimum window height and width, and the scale factor between consecutive sizes.
_MIN_HEIGHT, _MIN_WIDTH, _GROWTH = 0.3, 0.15, 1.15

# For scoring, the windows along an axis are split into this many groups by start, and each into as many by end.
_N_GROUPS = 3


class _SparseBlock(NamedTuple):
    """A subset of a sparse matrix's rows, with the all-zero columns dropped."""

    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray


def thumbnail(rgb: np.ndarray) -> bytes:
    """Resize an image to the square thumbnail from which all features are computed."""
    return np.rint(resize(rgb, _IMAGE_SIZE)).astype(np.uint8).tobytes()


def compute_feature_channels(thumbnail_bytes: bytes) -> np.ndarray:
    """Compute lighting-invariant channels in [0, 1]: six edge orientations, thin lines and background contrast."""
    log_rgb = np.log(
        np.frombuffer(thumbnail_bytes, np.uint8).reshape(3, _IMAGE_SIZE, _IMAGE_SIZE)
        + np.float32(16)
    )
    grad_y, grad_x = np.gradient(log_rgb, axis=(1, 2))
    magnitude = np.sqrt((grad_y**2 + grad_x**2).sum(axis=0))
    scale = 0.01 + 0.5 * np.quantile(magnitude, 0.97)
    doubled_angle = np.arctan2(
        2 * (grad_y * grad_x).sum(axis=0), (grad_x**2 - grad_y**2).sum(axis=0)
    )
    edge_channels = (
        np.tanh(magnitude / scale)
        * np.maximum(0, np.cos(doubled_angle - _ORIENTATIONS)) ** 2
    )

    contrast_channels = [
        np.linalg.norm(log_rgb - np.median(log_rgb, axis=(1, 2), keepdims=True), axis=0)
        / 2
    ]
    grey = log_rgb.mean(axis=0)
    indices = np.arange(_IMAGE_SIZE)
    for width in _LINE_WIDTHS:
        for axis in (0, 1):
            neighbours = [
                grey.take(indices + shift, axis, mode="clip")
                for shift in (-width, width)
            ]
            contrast_channels += [
                np.maximum(0, grey - np.maximum(*neighbours)),
                np.maximum(0, np.minimum(*neighbours) - grey),
            ]
    return np.concatenate(
        [edge_channels, np.tanh(np.stack(contrast_channels) / scale)], dtype=np.float32
    )


@cache
def all_windows() -> np.ndarray:
    """Return the candidate boxes scored by `window_scores`."""
    y_intervals = _window_intervals(_MIN_HEIGHT, _ROWS)
    x_intervals = _window_intervals(_MIN_WIDTH, _COLUMNS)
    return np.hstack(
        [
            np.tile(x_intervals, (len(y_intervals), 1)),
            np.repeat(y_intervals, len(x_intervals), axis=0),
        ]
    )[:, [0, 2, 1, 3]]


def window_features(channels: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """Average-pool the output of `compute_feature_channels` over the cells of each box."""
    y_weights = _cell_pooling_weights(boxes[:, [1, 3]], _ROWS)
    x_weights = _cell_pooling_weights(boxes[:, [0, 2]], _COLUMNS)
    return (
        y_weights[:, None] @ channels @ x_weights.transpose(0, 2, 1)[:, None]
    ).reshape(len(boxes), -1)


def window_scores(channels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute `window_features(channels, all_windows()) @ weights` without materializing the features."""
    y_blocks, x_blocks = _all_pooling_blocks()
    weights_by_row = np.ascontiguousarray(
        np.float32(weights).reshape(len(channels), _ROWS + 2, -1).transpose(1, 0, 2)
    )
    weighted = (channels.reshape(len(channels), -1).T @ weights_by_row).reshape(
        (_ROWS + 2) * _IMAGE_SIZE, -1
    )
    return _block_matmul(
        x_blocks, np.ascontiguousarray(_block_matmul(y_blocks, weighted).T)
    ).T.ravel()


def compute_iou(boxes: np.ndarray, box: np.ndarray) -> np.ndarray:
    """Compute the intersection over union of each of `boxes` with `box`."""
    overlap_sizes = np.minimum(boxes[:, 2:], box[2:]) - np.maximum(
        boxes[:, :2], box[:2]
    )
    intersection = np.maximum(overlap_sizes, 0).prod(axis=1)
    return intersection / (
        (boxes[:, 2:] - boxes[:, :2]).prod(axis=1)
        + (box[2:] - box[:2]).prod()
        - intersection
    )


def _window_intervals(min_length: float, n_cells: int) -> np.ndarray:
    """Return the (start, end) of the windows along one axis, with a stride of two thirds of a cell."""
    lengths = _GROWTH ** -np.arange(np.log(1 / min_length) / np.log(_GROWTH))
    starts_by_length = [
        np.linspace(0, 1 - length, 1 + round(1.5 * n_cells * (1 / length - 1)))
        for length in lengths
    ]
    return np.vstack(
        [
            np.column_stack([starts, starts + length])
            for starts, length in zip(starts_by_length, lengths)
        ]
    )


@cache
def _all_pooling_blocks() -> tuple[list[_SparseBlock], list[_SparseBlock]]:
    return _build_pooling_blocks(
        _window_intervals(_MIN_HEIGHT, _ROWS), _ROWS
    ), _build_pooling_blocks(_window_intervals(_MIN_WIDTH, _COLUMNS), _COLUMNS, "F")


def _build_pooling_blocks(
    intervals: np.ndarray, n_cells: int, order: str = "C"
) -> list[_SparseBlock]:
    """Flatten `_cell_pooling_weights` in `order` to one row per interval, and split the matrix into sparse blocks.

    The matrix is mostly zero, and similar intervals have similar sparsity patterns.
    """
    matrix = _cell_pooling_weights(intervals, n_cells).reshape(
        len(intervals), -1, order=order
    )
    blocks = []
    for start_group in np.array_split(
        np.argsort(intervals[:, 0], stable=True), _N_GROUPS
    ):
        for rows in np.array_split(
            start_group[np.argsort(intervals[start_group, 1], stable=True)], _N_GROUPS
        ):
            columns = np.flatnonzero(matrix[rows].any(axis=0))
            blocks.append(_SparseBlock(rows, columns, matrix[np.ix_(rows, columns)]))
    return blocks


def _block_matmul(blocks: list[_SparseBlock], values: np.ndarray) -> np.ndarray:
    result = np.empty(
        (sum(len(block.rows) for block in blocks), values.shape[1]), np.float32
    )
    for block in blocks:
        result[block.rows] = block.weights @ values.take(block.columns, axis=0)
    return result


def _cell_pooling_weights(intervals: np.ndarray, n_cells: int) -> np.ndarray:
    """Return average-pooling weights along one axis for each interval and cell, with zero padding outside the image."""
    cell_size = _IMAGE_SIZE * np.diff(intervals) / n_cells
    cell_edges = _IMAGE_SIZE * intervals[:, :1] + cell_size * np.arange(-1, n_cells + 2)
    return np.float32(
        np.diff(np.clip(cell_edges[:, :, None] - np.arange(_IMAGE_SIZE), 0, 1), axis=1)
        / cell_size[:, :, None]
    )
