"""Apply a NumPy function to the decoded pixels of every image in a DataFrame."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib.util import find_spec
from io import BytesIO
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fretscope import schemas
from fretscope.imaging.jvm import decode
from fretscope.imaging.tensors import INPUT_SIZE, IMAGES_PER_BATCH
from fretscope.operators.shaping import expand_struct
from fretscope.shipping import ship_package


def map_images(
    images: DataFrame,
    batch_fn: Callable[[Sequence[np.ndarray]], Mapping[str, Iterable]],
    side: int = INPUT_SIZE,
    hash_as_png: Column | None = None,
    **output_types: DataType,
) -> DataFrame:
    """Apply `batch_fn` to batches of images, replacing `content` with `decode_error` and the `output_types` columns.

    `images` must come from `with_image_header`. Each image is passed as a height x width x channels array. Large
    images are downsampled to `side` during decoding, so they are never held in memory at full resolution. The output
    columns are null for invalid or undecodable images. There is no shuffle, and no row ever stores decoded pixels.

    If the `hash_as_png` condition is given, also add `png_hash` and `png_bytes`: the SHA-256 and size of the PNG
    encoding of each matching image, computed without decoding it a second time.
    """
    ship_package(images.sparkSession.sparkContext)
    png_fields = (
        {}
        if hash_as_png is None
        else {"png_hash": schemas.STRING, "png_bytes": schemas.LONG}
    )
    result_type = schemas.struct(
        decode_error=schemas.STRING, **output_types, **png_fields
    )
    arrow_type = to_arrow_type(result_type)
    use_pillow = find_spec("PIL") is not None

    @F.arrow_udf(result_type)
    def process_images(image_structs: pa.Array) -> pa.Array:
        png_metadata = {
            name: image_structs.field(name).to_pylist() for name in png_fields
        }
        results = [
            {name: values[i] for name, values in png_metadata.items()}
            for i in range(len(image_structs))
        ]

        def iter_decoded_images() -> Iterator[tuple[dict, np.ndarray]]:
            for result, pixels in zip(
                results, _iter_pixels_or_errors(image_structs, use_pillow)
            ):
                result["decode_error"] = pixels if isinstance(pixels, str) else None
                if not result["decode_error"]:
                    yield result, pixels

        for batch in batched(iter_decoded_images(), IMAGES_PER_BATCH):
            rows, pixel_arrays = zip(*batch)
            for name, values in batch_fn(pixel_arrays).items():
                for row, value in zip(rows, values):
                    row[name] = value
        return pa.array(results, arrow_type)

    png_channels = F.when(hash_as_png, F.col("num_channels")) if png_fields else None
    decoded_image = decode(
        F.col("content"),
        F.when(F.col("is_valid"), F.col("image_format")),
        side,
        png_channels,
    )
    return expand_struct(images, process_images(decoded_image)).drop("content")


def _iter_pixels_or_errors(
    image_structs: pa.StructArray, use_pillow: bool
) -> Iterator[np.ndarray | str]:
    """Yield a view of each image's pixels in the Arrow batch, or an error code if decoding failed."""
    fields = [
        image_structs.field(name).to_pylist()
        for name in ("width", "height", "is_reduced", "error")
    ]
    for width, height, is_reduced, error, samples in zip(
        *fields, image_structs.field("samples")
    ):
        if error == "no_decoder" and use_pillow:
            yield _decode_with_pillow(samples.as_py())
        else:
            yield error or np.frombuffer(
                samples.as_buffer(), ">f4" if is_reduced else "u1"
            ).reshape(height, width, -1)


def _decode_with_pillow(content: bytes) -> np.ndarray | str:
    """Decode WEBP, which the JVM doesn't support. If the driver has Pillow installed, all executors must have it."""
    from PIL import Image

    try:
        with Image.open(BytesIO(content)) as image:
            return np.asarray(image.convert("RGBA"))
    except Image.DecompressionBombError:
        return "beyond_codec"
    except (OSError, ValueError):
        return "corrupt_pixels"
