"""Test images encoded directly from the format specs, and unoptimized reference implementations of the image code."""

import struct
import zlib

import numpy as np

from fretscope.models.networks import TileNetwork
from tests.helpers import START

# (start column, start row, column step, row step) for each of the seven passes of an interlaced PNG.
_ADAM7 = [
    (0, 0, 8, 8),
    (4, 0, 8, 8),
    (0, 4, 4, 8),
    (2, 0, 4, 4),
    (0, 2, 2, 4),
    (1, 0, 2, 2),
    (0, 1, 1, 2),
]


def random_pixels(
    height: int, width: int, channels: int = 3, seed: int = 0, levels: int = 256
) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, levels, (height, width, channels))


def png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def png(
    samples: np.ndarray,
    depth: int = 8,
    palette=None,
    extra: bytes = b"",
    interlaced: bool = False,
) -> bytes:
    height, width, channels = samples.shape
    colour_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    passes = (
        [samples[y::dy, x::dx] for x, y, dx, dy in _ADAM7] if interlaced else [samples]
    )
    bits = [
        (row.reshape(-1, 1) >> np.arange(depth)[::-1] & 1).ravel()
        for subimage in passes
        if subimage.size
        for row in subimage
    ]
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            png_chunk(
                b"IHDR",
                struct.pack(
                    ">IIBBBBB", width, height, depth, colour_type, 0, 0, interlaced
                ),
            ),
            b"" if palette is None else png_chunk(b"PLTE", np.uint8(palette).tobytes()),
            extra,
            png_chunk(
                b"IDAT",
                zlib.compress(
                    b"".join(b"\0" + np.packbits(row).tobytes() for row in bits)
                ),
            ),
            png_chunk(b"IEND", b""),
        ]
    )


def two_tone_png(width: int, height: int) -> bytes:
    """Build a black PNG of any size with a white lower-right quadrant (the right half if the height is 1)."""
    black_row = bytes(1 + width // 8)
    half_white_row = b"\0" + np.packbits(np.arange(width) >= width // 2).tobytes()
    header = png_chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 1, 0, 0, 0, 0))
    data = zlib.compress(
        black_row * (height // 2) + half_white_row * (height - height // 2)
    )
    return (
        b"\x89PNG\r\n\x1a\n"
        + header
        + png_chunk(b"IDAT", data)
        + png_chunk(b"IEND", b"")
    )


def read_png(content: bytes) -> np.ndarray:
    """Decode a non-interlaced PNG to 8-bit pixels, resolving palette indices to RGB."""
    chunks, offset = {}, 8
    while offset < len(content):
        size, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunks[chunk_type] = (
            chunks.get(chunk_type, b"") + content[offset + 8 : offset + 8 + size]
        )
        offset += size + 12
    width, height, depth, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    bytes_per_pixel = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[colour_type] * depth // 8
    rows = [[0] * (bytes_per_pixel + width * bytes_per_pixel)]
    for filter_type, *scanline in (
        np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8)
        .reshape(height, -1)
        .tolist()
    ):
        row = [0] * bytes_per_pixel
        for i, value in enumerate(scanline):
            left, up, upper_left = row[i], rows[-1][i + bytes_per_pixel], rows[-1][i]
            paeth = min(
                (left, up, upper_left),
                key=lambda candidate: abs(left + up - upper_left - candidate),
            )
            row.append(
                (value + (0, left, up, (left + up) // 2, paeth)[filter_type]) % 256
            )
        rows.append(row)
    pixels = np.array(rows)[1:, bytes_per_pixel :: depth // 8].reshape(
        height, width, -1
    )
    return (
        np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[pixels[:, :, 0]]
        if colour_type == 3
        else pixels
    )


def jpeg_segment(marker: int, data: bytes) -> bytes:
    return bytes([0xFF, marker]) + struct.pack(">H", len(data) + 2) + data


def adobe_segment(transform: int) -> bytes:
    return jpeg_segment(0xEE, b"Adobe\0\x64\0\0\0\0" + bytes([transform]))


def jpeg(blocks: np.ndarray, extra: bytes = b"") -> bytes:
    """Build a baseline JPEG of uniform 8 x 8 blocks, encoding the given component values losslessly."""
    block_rows, block_cols, n_components = blocks.shape
    bits = ""
    for dc_diff in (
        np.diff(blocks.reshape(-1, n_components) - 128, axis=0, prepend=0)
        .ravel()
        .tolist()
    ):
        size = abs(dc_diff).bit_length()
        value = (
            f"{dc_diff if dc_diff > 0 else dc_diff + 2**size - 1:0{size}b}"
            if size
            else ""
        )
        bits += f"{size:04b}{value}0"
    bits += "1" * (-len(bits) % 8)
    ids = range(1, n_components + 1)
    frame_header = struct.pack(
        ">BHHB", 8, block_rows * 8, block_cols * 8, n_components
    ) + b"".join(bytes([i, 0x11, 0]) for i in ids)
    return b"".join(
        [
            b"\xff\xd8" + extra,
            jpeg_segment(0xDB, b"\0" + b"\x08" * 64),
            jpeg_segment(0xC0, frame_header),
            jpeg_segment(0xC4, bytes([0x00, 0, 0, 0, 12, *[0] * 12, *range(12)])),
            jpeg_segment(0xC4, bytes([0x10, 1, *[0] * 15, 0])),
            jpeg_segment(
                0xDA,
                bytes([n_components])
                + b"".join(bytes([i, 0]) for i in ids)
                + b"\0\x3f\0",
            ),
            int(bits, 2).to_bytes(len(bits) // 8).replace(b"\xff", b"\xff\0"),
            b"\xff\xd9",
        ]
    )


def _webp_container(chunk_type: bytes, data: bytes) -> bytes:
    return (
        b"RIFF"
        + struct.pack("<I", 12 + len(data))
        + b"WEBP"
        + chunk_type
        + struct.pack("<I", len(data))
        + data
    )


def lossy_webp_header(width: int, height: int) -> bytes:
    return _webp_container(
        b"VP8 ",
        b"\0\0\0\x9d\x01\x2a" + struct.pack("<HH", width | 0x4000, height | 0x8000),
    )


def lossless_webp_header(width: int, height: int, has_alpha: bool) -> bytes:
    return _webp_container(
        b"VP8L",
        b"\x2f" + struct.pack("<I", width - 1 | height - 1 << 14 | has_alpha << 28),
    )


def extended_webp_header(width: int, height: int, has_alpha: bool) -> bytes:
    dimensions = (width - 1).to_bytes(3, "little") + (height - 1).to_bytes(3, "little")
    return _webp_container(
        b"VP8X", bytes([has_alpha << 4 | 0x08, 0, 0, 0]) + dimensions
    )


def gif_header(width: int, height: int) -> bytes:
    return b"GIF89a" + struct.pack("<HHBBB", width, height, 0, 0, 0)


def file_row(path: str, content: bytes = b"x", modified_at=START) -> dict:
    return {
        "path": path,
        "length": len(content),
        "modified_at": modified_at,
        "content": content,
    }


def reference_tensor(pixels: np.ndarray) -> np.ndarray:
    """Resize and normalize pixels into the model's input tensor, using dense weight matrices in double precision."""
    image = (
        pixels[:, :, :3] if pixels.shape[2] > 2 else pixels[:, :, :1].repeat(3, axis=2)
    ).astype(float)
    for _ in range(2):
        scale = len(image) / 224
        distances = np.subtract.outer(
            (np.arange(224) + 0.5) * scale, np.arange(len(image)) + 0.5
        )
        weights = np.interp(distances / max(scale, 1), [-1, 0, 1], [0, 1, 0])
        image = np.einsum("oi,ijc->joc", weights / weights.sum(axis=1)[:, None], image)
    return ((image / 255 - (0.485, 0.456, 0.406)) / (0.229, 0.224, 0.225)).transpose(
        2, 0, 1
    )


def reference_electric_score(pixels: np.ndarray, weights: dict) -> float:
    tiles = reference_tensor(pixels).reshape(3, 28, 8, 28, 8)
    conv_output = np.einsum(
        "icrk,cyrxk->yxi",
        np.reshape(weights["conv_weight"], (-1, 3, 8, 8)),
        tiles,
        optimize=True,
    )
    pooled = np.maximum(0, conv_output + weights["conv_bias"]).mean(axis=(0, 1))
    acoustic_logit, electric_logit = (
        np.reshape(weights["fc_weight"], (2, -1)) @ pooled + weights["fc_bias"]
    )
    return 1 / (1 + np.exp(acoustic_logit - electric_logit))


def reference_deep_features(
    pixels: np.ndarray, tensors: dict[str, np.ndarray]
) -> np.ndarray:
    """Compute the stored residual network's features with a layer-by-layer forward pass."""

    def extract_patches(feature_maps: np.ndarray, size: int, stride: int) -> np.ndarray:
        padded = np.pad(feature_maps, [(0, 0), *[(size // 2, size // 2)] * 2])
        return np.lib.stride_tricks.sliding_window_view(padded, (size, size), (1, 2))[
            :, ::stride, ::stride
        ]

    def conv2d(feature_maps: np.ndarray, layer: str, stride: int = 1) -> np.ndarray:
        filters = tensors[f"{layer}.weight"]
        biases = tensors[f"{layer}.bias"][:, None, None]
        return (
            np.tensordot(
                filters,
                extract_patches(feature_maps, filters.shape[-1], stride),
                ([1, 2, 3], [0, 3, 4]),
            )
            + biases
        )

    feature_maps = extract_patches(
        np.maximum(0, conv2d(reference_tensor(pixels), "stem", 2)), 3, 2
    ).max(axis=(3, 4))
    for block in range(1, 9):
        downsample = block in (3, 5, 7)
        hidden = np.maximum(
            0, conv2d(feature_maps, f"block{block}.conv1", 2 if downsample else 1)
        )
        shortcut = (
            conv2d(feature_maps, f"block{block}.skip", 2)
            if downsample
            else feature_maps
        )
        feature_maps = np.maximum(0, shortcut + conv2d(hidden, f"block{block}.conv2"))
    return feature_maps.mean(axis=(1, 2))


def random_network(version: str = "test") -> TileNetwork:
    rng = np.random.default_rng(7)
    std_by_shape = {(16, 192): 0.03, (16,): 0.1, (2, 16): 1.0, (2,): 0.1}
    return TileNetwork(
        version,
        *[
            rng.normal(0, std, shape).astype("f4")
            for shape, std in std_by_shape.items()
        ],
    )


def instrument(label: str, seed: int) -> bytes:
    """Build a PNG with an orange (acoustic) or blue (electric) rectangle on a noisy grey background."""
    image = 120 + random_pixels(24, 20, seed=seed, levels=12)
    image[8:20, 6:14] = (200, 120, 40) if label == "acoustic" else (30, 60, 200)
    return png(image)
