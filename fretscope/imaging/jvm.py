"""Column wrappers for the UDFs in ImageCodec.java, so that image bytes are decoded without leaving the JVM."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fretscope.shipping import ship_java


def jpeg_frame_header(content: Column) -> Column:
    """Return the precision, height, width and component count of a JPEG's main image as 6 bytes; null if truncated."""
    return _call_jvm_function("JpegFrame", content)


def decode(
    content: Column,
    image_format: Column,
    target_size: int,
    png_channels: Column | None = None,
) -> Column:
    """Decode an image into pixel samples, or report the failure in `error`. A null format marks an invalid image.

    If the longer side exceeds twice `target_size`, each axis longer than `target_size` is downsampled to that size.
    When `png_channels` is not null, `png_hash` and `png_bytes` hold the hash and size of the `encode_png` output.
    """
    return _call_jvm_function(
        "Decode",
        content,
        image_format,
        F.lit(target_size),
        F.lit(png_channels).cast("int"),
    )


def encode_png(content: Column, image_format: Column, channels: Column) -> Column:
    """Re-encode an image as a PNG that depends only on its pixels and channels; null if it is CMYK or undecodable."""
    return _call_jvm_function("EncodePng", content, image_format, channels)


def _call_jvm_function(name: str, *args: Column) -> Column:
    sc = SparkSession.active().sparkContext
    class_loader = ship_java(sc, __package__, "ImageCodec.java")
    java_udf = (
        class_loader.loadClass(f"fretscope.ImageCodec${name}").newInstance().function()
    )
    return Column(java_udf.apply(sc._jvm.PythonUtils.toSeq([arg._jc for arg in args])))
