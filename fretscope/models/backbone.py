"""Hand-crafted feature extractors for training a classifier when no pretrained network is available."""

from collections.abc import Callable

import numpy as np

from fretscope.imaging.tensors import CHANNEL_MEAN, CHANNEL_STD, pool

# A frozen feature extractor that maps a batch of input tensors to one feature vector each.
Backbone = Callable[[np.ndarray], np.ndarray]

# Converts RGB to opponent colour channels: brightness, warm-cold and green-magenta.
_OPPONENT_COLOURS = np.float32(
    [[1 / 3, 1 / 3, 1 / 3], [0.5, 0, -0.5], [-0.25, 0.5, -0.25]]
)
_HUES = np.linspace(0, 2 * np.pi, 12, endpoint=False, dtype=np.float32)[:, None]
_LINE_WIDTHS = (1, 2, 3)

# Mean intensity, from 0 to 1, below which an image starts to be treated as dark.
_TARGET_BRIGHTNESS = 0.35
_DIM_LEVELS = np.linspace(0, 0.6, 5)
_BIN_SPREAD = 0.08


def colour_and_texture(tensors: np.ndarray) -> np.ndarray:
    """Extract the coarse colour layout and the energies of 12 hues and of bright and dark lines (pickups, holes)."""
    return np.stack([_compute_descriptor(pooled) for pooled in pool(tensors, 28)])


def any_light(tensors: np.ndarray) -> np.ndarray:
    """Extend `colour_and_texture` with a foreground histogram for dark images, where stage lighting shifts colours."""
    features = []
    for pooled in pool(tensors, 28):
        pixels = pooled.reshape(3, -1).T * CHANNEL_STD + CHANNEL_MEAN
        darkness = np.clip(
            (_TARGET_BRIGHTNESS - pixels.mean()) / (_TARGET_BRIGHTNESS / 2), 0, 1
        )
        features.append(
            np.concatenate(
                [
                    _compute_descriptor(pooled),
                    darkness * _foreground_colour_histogram(pixels),
                    [darkness],
                ]
            )
        )
    return np.float32(features)


def _foreground_colour_histogram(pixels: np.ndarray) -> np.ndarray:
    """Compute a soft-binned RGB histogram, weighting each pixel by its contrast with the background."""
    contrast = ((pixels - np.median(pixels, axis=0)) ** 2).sum(axis=1)
    weights = np.minimum(contrast / (0.3 * contrast.max() + 1e-9), 1) ** 2
    red, green, blue = np.exp(
        -(((pixels.T[:, None] - _DIM_LEVELS[:, None]) / _BIN_SPREAD) ** 2) / 2
    )
    return np.sqrt(
        ((red[:, None] * green) @ (blue * weights).T).ravel() / (weights.sum() + 1e-9)
        + 1e-3
    )


def _compute_descriptor(pooled: np.ndarray) -> np.ndarray:
    brightness, warm_cold, green_magenta = np.tensordot(_OPPONENT_COLOURS, pooled, 1)
    hue_weights = (
        np.maximum(0, np.cos(np.arctan2(green_magenta, warm_cold).ravel() - _HUES)) ** 8
    )
    energies = list(
        hue_weights @ (warm_cold**2 + green_magenta**2).ravel() / brightness.size
    )
    for width in _LINE_WIDTHS:
        for plane in (brightness, brightness.T):
            neighbour_diffs = plane[width:-width] - np.stack(
                [plane[: -2 * width], plane[2 * width :]]
            )
            energies += [
                np.mean(np.maximum(0, (sign * neighbour_diffs).min(axis=0)) ** 2)
                for sign in (1, -1)
            ]
    return np.concatenate(
        [pool(pooled, 4).ravel(), np.sqrt(energies), [brightness.std()]],
        dtype=np.float32,
    )


# A saved head stores the name of its backbone in input_kind.
BACKBONES: dict[str, Backbone] = {
    "colour_and_texture": colour_and_texture,
    "any_light": any_light,
}
DEFAULT_BACKBONE = "colour_and_texture"
