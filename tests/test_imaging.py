"""Tests for image header parsing, pixel decoding and tensor conversion. The corrupt files are synthetic."""

import hashlib
import struct
import tracemalloc
from importlib.util import find_spec
from io import BytesIO

import numpy as np
import pytest
from pyspark.sql import functions as F

from fretscope import schemas
from fretscope.imaging.headers import with_image_header
from fretscope.imaging.jvm import encode_png
from fretscope.imaging.pictures import map_images
from fretscope.imaging.tensors import to_tensor
from fretscope.operators import files, scoring
from fretscope.queries import collection as collection_queries
from fretscope.queries import scoring as scoring_queries
from fretscope.sources.tables import create_small_df
from tests import pictures
from tests.helpers import collect_by_key, read_stored_rows
from tests.pictures import (
    png_chunk,
    file_row,
    jpeg,
    random_pixels,
    reference_tensor,
    png,
    read_png,
    jpeg_segment,
)


def table(spark, contents: dict[str, bytes]):
    return create_small_df(
        spark,
        [file_row(name, content) for name, content in contents.items()],
        schemas.IMAGE_FILES,
    )


def decode_files(spark, contents: dict[str, bytes]) -> dict:
    """Map each file path to its decoded pixel array, or to its decode error if decoding fails."""
    images_df = with_image_header(table(spark, contents))
    decoded_df = map_images(
        images_df,
        lambda batch: {"samples": map(np.ndarray.tobytes, batch)},
        samples=schemas.BINARY,
    )
    return {
        name: row["decode_error"]
        or np.frombuffer(row["samples"], np.uint8).reshape(
            row["height"], row["width"], -1
        )
        for name, row in collect_by_key(decoded_df, "path").items()
    }


def test_parses_headers_for_each_format(spark):
    exif_thumbnail = jpeg_segment(0xE1, b"Exif\0\0" + jpeg(random_pixels(1, 1, 1)))
    full_jpeg = jpeg(random_pixels(2, 3))
    frame_end = full_jpeg.index(b"\xff\xc0") + 10
    cases = {
        "grey.png": (png(random_pixels(2, 300, 1)), ("PNG", 300, 2, 1, True)),
        "grey_alpha.png": (png(random_pixels(2, 3, 2)), ("PNG", 3, 2, 2, True)),
        "wrong_name.jpg": (png(random_pixels(2, 3), depth=16), ("PNG", 3, 2, 3, True)),
        "rgba.png": (png(random_pixels(2, 3, 4)), ("PNG", 3, 2, 4, True)),
        "palette.png": (
            png(random_pixels(2, 3, 1, levels=4), palette=random_pixels(4, 1)),
            ("PNG", 3, 2, 1, True),
        ),
        "no_width.png": (png(random_pixels(2, 0)), ("PNG", 0, 2, 3, False)),
        "header_only.png": (png(random_pixels(2, 3))[:26], ("PNG", 3, 2, 3, True)),
        "cut.Png": (png(random_pixels(2, 3))[:25], ("PNG", None, None, None, False)),
        "grey.jpg": (jpeg(random_pixels(2, 40, 1)), ("JPEG", 320, 16, 1, True)),
        "cmyk.jpg": (jpeg(random_pixels(1, 2, 4)), ("JPEG", 16, 8, 4, True)),
        "five.jpg": (jpeg(random_pixels(1, 2, 5)), ("JPEG", 16, 8, 5, False)),
        "preview.jpg": (
            jpeg(random_pixels(2, 3), exif_thumbnail + b"\xff\xff"),
            ("JPEG", 24, 16, 3, True),
        ),
        "comments.jpg": (
            jpeg(random_pixels(2, 3), jpeg_segment(0xFE, b"\xff\xc0" * 30_000) * 40),
            ("JPEG", 24, 16, 3, True),
        ),
        "header_only.jpg": (full_jpeg[:frame_end], ("JPEG", 24, 16, 3, True)),
        "cut.jpg": (full_jpeg[: frame_end - 1], ("JPG", None, None, None, False)),
        "lossy.webp": (
            pictures.lossy_webp_header(16383, 258),
            ("WEBP", 16383, 258, 3, True),
        ),
        "lossless.webp": (
            pictures.lossless_webp_header(16384, 9000, False),
            ("WEBP", 16384, 9000, 3, True),
        ),
        "lossless_alpha.webp": (
            pictures.lossless_webp_header(1, 16384, True),
            ("WEBP", 1, 16384, 4, True),
        ),
        "extended.webp": (
            pictures.extended_webp_header(70_000, 5, False),
            ("WEBP", 70_000, 5, 3, True),
        ),
        "extended_alpha.webp": (
            pictures.extended_webp_header(5, 70_000, True),
            ("WEBP", 5, 70_000, 4, True),
        ),
        "cut.webp": (
            pictures.extended_webp_header(5, 5, True)[:29],
            ("WEBP", None, None, None, False),
        ),
        "moving.png": (pictures.gif_header(640, 3), ("GIF", 640, 3, 1, False)),
        "empty.tar.gz": (b"", ("GZ", None, None, None, False)),
        "a.b/.png": (b"<html>", ("", None, None, None, False)),
    }
    metadata_df = files.with_image_metadata(
        table(spark, {name: content for name, (content, _) in cases.items()})
    )
    metadata = collect_by_key(
        metadata_df,
        "path",
        "image_format",
        "width",
        "height",
        "num_channels",
        "is_valid",
    )
    assert metadata == {name: expected for name, (_, expected) in cases.items()}


def test_png_decoding_preserves_sample_values(spark):
    pixels_16bit = random_pixels(3, 5, levels=65536)
    indices = random_pixels(3, 5, 1, levels=7)
    palette = random_pixels(7, 1)[:, 0]
    pixels_2bit = random_pixels(3, 5, 1, levels=4)
    contents = {
        f"bands{num_channels}": png(
            random_pixels(3, 5, num_channels),
            extra=png_chunk(b"gAMA", struct.pack(">I", 20000)),
        )
        for num_channels in range(1, 5)
    }
    contents |= {
        "deep": png(pixels_16bit, depth=16),
        "palette": png(indices, palette=palette, extra=png_chunk(b"tRNS", b"\0")),
        "two_bits": png(pixels_2bit, depth=2),
        "interlaced": png(random_pixels(9, 11), interlaced=True),
        "no_end": png(random_pixels(3, 5))[:-12],
    }
    decoded = decode_files(spark, contents)
    for num_channels in range(1, 5):
        assert np.array_equal(
            decoded[f"bands{num_channels}"], random_pixels(3, 5, num_channels)
        )
    assert np.array_equal(decoded["deep"], pixels_16bit >> 8)
    assert np.array_equal(decoded["palette"][:, :, :3], palette[indices[:, :, 0]])
    assert np.array_equal(decoded["two_bits"][:, :, :1], pixels_2bit * 85)
    assert np.array_equal(decoded["interlaced"], random_pixels(9, 11))
    assert np.array_equal(decoded["no_end"], random_pixels(3, 5))


def test_decodes_jpeg_colour_spaces(spark):
    grey = random_pixels(2, 3, 1)
    three_channel = random_pixels(2, 3)
    four_channel = random_pixels(2, 3, 4)
    contents = {
        "grey": jpeg(grey),
        "luma_chroma": jpeg(three_channel),
        "rgb": jpeg(three_channel, pictures.adobe_segment(0)),
        "cmyk": jpeg(four_channel, pictures.adobe_segment(0)),
        "trailer": jpeg(grey) + b"more bytes",
    }
    blocks = {
        name: pixels[::8, ::8] for name, pixels in decode_files(spark, contents).items()
    }
    ycbcr_to_rgb = np.linalg.inv(
        [
            [0.299, 0.587, 0.114],
            [-0.168736, -0.331264, 0.5],
            [0.5, -0.418688, -0.081312],
        ]
    )
    assert np.array_equal(blocks["grey"], grey) and np.array_equal(
        blocks["trailer"], grey
    )
    assert np.array_equal(blocks["rgb"], three_channel)
    assert np.allclose(
        blocks["luma_chroma"],
        np.clip((three_channel - (0, 128, 128)) @ ycbcr_to_rgb.T, 0, 255),
        atol=0.51,
    )
    assert np.allclose(
        blocks["cmyk"], four_channel[:, :, :3] * four_channel[:, :, 3:] / 255, atol=0.51
    )


def test_decodes_progressive_and_subsampled_jpeg(spark):
    y, x = np.indices((45, 70))
    gradient = np.dstack([40 + 3 * y, 200 - 2 * x, 60 + y + x])
    java = spark._jvm.java
    image_io = spark._jvm.javax.imageio
    writer = image_io.ImageIO.getImageWritersByFormatName("jpeg").next()
    buffer = java.io.ByteArrayOutputStream()
    options = writer.getDefaultWriteParam()
    options.setProgressiveMode(image_io.ImageWriteParam.MODE_DEFAULT)
    writer.setOutput(stream := image_io.stream.MemoryCacheImageOutputStream(buffer))
    image = image_io.ImageIO.read(java.io.ByteArrayInputStream(png(gradient)))
    writer.write(None, image_io.IIOImage(image, None, None), options)
    stream.close()

    content = bytes(buffer.toByteArray())
    decoded = decode_files(
        spark, {"whole": content, "fewer_scans": content[: content.rindex(b"\xff\xda")]}
    )
    assert b"\xff\xc2" in content and np.abs(decoded["whole"] - gradient).mean() < 2
    assert decoded["fewer_scans"] == "corrupt_pixels"


def test_corrupt_images_report_decode_error_without_failing_job(spark):
    valid_png = png(random_pixels(20, 20))

    def with_declared_size(size: int) -> bytes:
        return (
            valid_png[:8]
            + png_chunk(b"IHDR", struct.pack(">IIBBBBB", size, size, 8, 2, 0, 0, 0))
            + valid_png[33:]
        )

    corrupt_files = {
        "cut.png": valid_png[:200],
        "flipped.png": valid_png[:200] + bytes([valid_png[200] ^ 1]) + valid_png[201:],
        "short_data.png": with_declared_size(21),
        "lying.png": with_declared_size(13_000),
        "cut.jpg": jpeg(random_pixels(6, 6))[:-40],
        "cut_but_closed.jpg": jpeg(random_pixels(6, 6))[:-40] + b"\xff\xd9",
    }
    special_cases = {
        "bomb.png": with_declared_size(60_000),
        "picture.webp": pictures.lossy_webp_header(4, 4),
    }
    webp_error = "corrupt_pixels" if find_spec("PIL") else "no_decoder"
    expected_errors = dict.fromkeys(corrupt_files, "corrupt_pixels") | {
        "bomb.png": "corrupt_pixels",
        "picture.webp": webp_error,
    }
    assert decode_files(spark, corrupt_files | special_cases) == expected_errors


def test_decodes_webp_when_pillow_is_installed(spark):
    buffer = BytesIO()
    pytest.importorskip("PIL.Image").fromarray(
        random_pixels(3, 5).astype(np.uint8)
    ).save(buffer, "WEBP", lossless=True)
    assert np.array_equal(
        decode_files(spark, {"a": buffer.getvalue()})["a"][:, :, :3],
        random_pixels(3, 5),
    )


@pytest.mark.parametrize(
    "shape", [(1, 1, 1), (24, 18, 2), (224, 224, 3), (700, 225, 4), (3, 1500, 3)]
)
def test_tensor_matches_reference_implementation(shape):
    pixels = random_pixels(*shape).astype(np.uint8)
    assert np.allclose(to_tensor(pixels), reference_tensor(pixels), atol=1e-4)


def test_with_tensor_adds_full_tensor_column(spark):
    images_df = with_image_header(table(spark, {"a": png(random_pixels(9, 7))}))
    tensor = collect_by_key(scoring.with_tensor(images_df), "path", "tensor")["a"]
    assert np.allclose(
        np.reshape(tensor, (3, 224, 224)),
        reference_tensor(random_pixels(9, 7)),
        atol=1e-4,
    )


def test_png_encoding_round_trips(spark):
    images_df = with_image_header(
        table(
            spark,
            {
                str(num_channels): png(random_pixels(5, 4, num_channels))
                for num_channels in range(1, 5)
            },
        )
    )
    encoded_df = images_df.withColumn(
        "png", encode_png(*map(F.col, ("content", "image_format", "num_channels")))
    )
    for num_channels, content in collect_by_key(
        encoded_df, "num_channels", "png"
    ).items():
        assert np.array_equal(read_png(content), random_pixels(5, 4, num_channels))


def test_downscaling_during_decode_preserves_tensor(spark):
    source_pixels = {
        f"{shape}": random_pixels(*shape)
        for shape in [(700, 230, 4), (3, 1500, 3), (460, 9, 2)]
    }
    contents = {name: png(pixels) for name, pixels in source_pixels.items()} | {
        "jpeg": jpeg(random_pixels(2, 60, 1))
    }
    source_pixels["jpeg"] = random_pixels(2, 60, 1).repeat(8, axis=0).repeat(8, axis=1)
    for name, tensor in collect_by_key(
        scoring.with_tensor(with_image_header(table(spark, contents))), "path", "tensor"
    ).items():
        assert np.allclose(
            np.reshape(tensor, (3, 224, 224)),
            reference_tensor(source_pixels[name]),
            atol=1e-4,
        )


def test_very_large_images_are_decoded_in_strips(spark):
    contents = {
        "square": pictures.two_tone_png(13_400, 13_400),
        "line": pictures.two_tone_png(2_000_000, 1),
    }
    tensors = collect_by_key(
        scoring.with_tensor(with_image_header(table(spark, contents))), "path", "tensor"
    )
    edge_profile = np.repeat([0, 0.125, 0.875, 1], [111, 1, 1, 111])
    for name, intensity in (
        ("square", np.outer(edge_profile, edge_profile)),
        ("line", np.tile(edge_profile, (224, 1))),
    ):
        assert np.allclose(
            tensors[name],
            reference_tensor(255 * intensity[:, :, None]).ravel(),
            atol=1e-3,
        )


def test_resizing_very_wide_image_uses_bounded_memory():
    tracemalloc.start()
    to_tensor(np.zeros((1, 200_000, 3), np.uint8))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 20_000_000


def test_probe_files_matches_stored_files(spark, data_dir):
    metadata_by_path = collect_by_key(
        collection_queries.probe_files(spark, data_dir), "path"
    )
    for file in read_stored_rows(data_dir, "image_files"):
        row = metadata_by_path.pop(file["path"])
        content = file["content"]
        assert (row["image_hash"], row["file_size_bytes"]) == (
            hashlib.sha256(content).hexdigest(),
            len(content),
        )
        if content.endswith(png_chunk(b"IEND", b"")):
            assert (row["width"], row["height"]) == struct.unpack_from(
                ">II", content, 16
            )
    assert not metadata_by_path


def test_tile_means_match_reference_for_stored_pngs(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    tile_means = collect_by_key(
        scoring_queries.preprocess_image(spark, data_dir), "path", "tile_means"
    )
    complete_pngs = [
        file
        for file in read_stored_rows(data_dir, "image_files")
        if file["content"].endswith(png_chunk(b"IEND", b""))
    ]
    assert complete_pngs
    for file in complete_pngs:
        expected = (
            reference_tensor(read_png(file["content"]))
            .reshape(3, 4, 56, 4, 56)
            .mean(axis=(2, 4))
        )
        assert np.allclose(tile_means[file["path"]], expected.ravel(), atol=1e-4)
