"""Instrument detection. A detector is any callable that maps RGB pixels to a `BoundingBox` or None."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fretscope.imaging.tensors import resize
from fretscope.models import windows
from fretscope.models.networks import LinearHead

_GRID_SIZE = 56
_BORDER_WIDTH = 3

# A cell is foreground if its contrast with the background reaches both this value and this fraction of the peak.
_MIN_CONTRAST = 12
_PEAK_FRACTION = 0.35

# Minimum fraction of the image that a subject covers, and minimum ratio of its contrast to the background noise.
_MIN_COVERAGE = 0.02
_MIN_PROMINENCE = 3.5


class BoundingBox(NamedTuple):
    """Pixel bounds (right and bottom exclusive) with a confidence score from 0 to 1."""

    left: int
    top: int
    right: int
    bottom: int
    score: float


Detector = Callable[[np.ndarray], BoundingBox | None]


@dataclass(frozen=True)
class WindowDetector:
    """Selects the window that a trained head scores highest. The head's classes are 'no instrument', 'instrument'."""

    head: LinearHead

    def scores(self, channels: np.ndarray) -> np.ndarray:
        """Return the log odds for each window in `windows.all_windows()`."""
        weight, bias = self.head.weight, self.head.bias
        return windows.window_scores(channels, weight[1] - weight[0]) + (
            bias[1] - bias[0]
        )

    def __call__(self, rgb: np.ndarray) -> BoundingBox:
        scores = self.scores(windows.compute_feature_channels(windows.thumbnail(rgb)))
        image_size = np.array(rgb.shape[1::-1])
        top_left, bottom_right = np.rint(
            windows.all_windows()[scores.argmax()].reshape(2, 2) * image_size
        ).astype(int)
        top_left = np.minimum(top_left, image_size - 1)
        return BoundingBox(
            *top_left.tolist(),
            *np.maximum(bottom_right, top_left + 1).tolist(),
            float(1 + np.tanh(scores.max() / 2)) / 2
        )


def find_subject(rgb: np.ndarray) -> BoundingBox | None:
    """Return the bounding box of the foreground, or None for a blank or noisy image.

    The background is estimated from the left and right borders. This needs no annotated boxes, but is class-agnostic:
    it locates the subject of a photo without identifying it.
    """
    resized = resize(rgb, _GRID_SIZE)
    borders = np.concatenate(
        [resized[:, :, :_BORDER_WIDTH], resized[:, :, -_BORDER_WIDTH:]], axis=2
    )
    background = np.median(borders, axis=2, keepdims=True)
    contrast = np.linalg.norm(resized - background, axis=0)
    background_noise = np.linalg.norm(borders - background, axis=0).mean()
    peak_contrast = np.quantile(contrast, 1 - _MIN_COVERAGE)
    if peak_contrast <= max(_MIN_CONTRAST, _MIN_PROMINENCE * background_noise):
        return None
    foreground_cells = np.argwhere(
        contrast >= max(_MIN_CONTRAST, _PEAK_FRACTION * peak_contrast)
    )
    min_cell, max_cell = np.quantile(
        foreground_cells, [0.01, 0.99], axis=0, method="nearest"
    )
    top, left = min_cell * rgb.shape[:2] // _GRID_SIZE
    bottom, right = -(-(max_cell + 1) * rgb.shape[:2] // _GRID_SIZE)
    return BoundingBox(
        int(left),
        int(top),
        int(right),
        int(bottom),
        float(1 - background_noise / peak_contrast),
    )
