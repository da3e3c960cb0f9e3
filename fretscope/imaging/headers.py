"""SQL expressions that parse format, dimensions and channel count from PNG, JPEG, WEBP and GIF headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretscope.domain import ACCEPTED_FORMATS
from fretscope.imaging.jvm import jpeg_frame_header
from fretscope.operators.shaping import expand_struct

HEADER_FIELDS = ("image_format", "width", "height", "num_channels")

# For every format except JPEG, the header fields are at fixed offsets within this many leading bytes.
_FIXED_HEADER_BYTES = 30


def _big_endian_sql(hex_col: str, offset: int, num_bytes: int) -> str:
    return f"int(conv(substr({hex_col}, {2 * offset + 1}, {2 * num_bytes}), 16, 10))"


def _little_endian_sql(offset: int, num_bytes: int) -> str:
    hex_sql = " || ".join(
        f"substr(_head, {2 * i + 1}, 2)"
        for i in reversed(range(offset, offset + num_bytes))
    )
    return f"int(conv({hex_sql}, 16, 10))"


def _header_matches_sql(hex_pattern: str) -> str:
    return f"_head RLIKE '^{hex_pattern.replace(' ', '')}'"


_WEBP_SIGNATURE = "52494646 .{8} 57454250"

# One entry per header variant: (format, predicate that matches a complete header, width, height, channels).
_HEADER_SPECS = (
    (
        "PNG",
        _header_matches_sql(
            "89504E470D0A1A0A .{8} 49484452 [0-7].{7} [0-7].{7} .. 0[02346]"
        ),
        _big_endian_sql("_head", 16, 4),
        _big_endian_sql("_head", 20, 4),
        f"CASE {_big_endian_sql('_head', 25, 1)} WHEN 2 THEN 3 WHEN 4 THEN 2 WHEN 6 THEN 4 ELSE 1 END",
    ),
    (
        "JPEG",
        "_frame IS NOT NULL",
        _big_endian_sql("_frame", 3, 2),
        _big_endian_sql("_frame", 1, 2),
        _big_endian_sql("_frame", 5, 1),
    ),
    (
        "WEBP",
        _header_matches_sql(_WEBP_SIGNATURE + "56503820 .{14} 9D012A .{8}"),
        f"{_little_endian_sql(26, 2)} & 16383",
        f"{_little_endian_sql(28, 2)} & 16383",
        "3",
    ),
    (
        "WEBP",
        _header_matches_sql(_WEBP_SIGNATURE + "5650384C .{8} 2F .{8}"),
        f"({_little_endian_sql(21, 2)} & 16383) + 1",
        f"(shiftright({_little_endian_sql(22, 3)}, 6) & 16383) + 1",
        f"3 + bit_get({_little_endian_sql(24, 1)}, 4)",
    ),
    (
        "WEBP",
        _header_matches_sql(_WEBP_SIGNATURE + "56503858 .{28}"),
        f"{_little_endian_sql(24, 3)} + 1",
        f"{_little_endian_sql(27, 3)} + 1",
        f"3 + bit_get({_little_endian_sql(20, 1)}, 4)",
    ),
    (
        "GIF",
        _header_matches_sql("47494638 3[79] 61 .{10}"),
        _little_endian_sql(6, 2),
        _little_endian_sql(8, 2),
        "1",
    ),
)

_HEADER_STRUCT_TEMPLATE = (
    "named_struct('image_format', {}, 'width', {}, 'height', {}, 'num_channels', {})"
)
_HEADER_CASES_SQL = " ".join(
    f"WHEN {predicate} THEN {_HEADER_STRUCT_TEMPLATE.format(repr(name), *dimensions)}"
    for name, predicate, *dimensions in _HEADER_SPECS
)
_HEADER_SQL = (
    f"CASE {_HEADER_CASES_SQL} ELSE {_HEADER_STRUCT_TEMPLATE.format(*['NULL'] * 4)} END"
)
_DEFECT_SQL = f"""CASE
    WHEN image_format IS NULL THEN 'unreadable_header'
    WHEN image_format NOT IN {ACCEPTED_FORMATS} THEN 'unsupported_format'
    WHEN least(width, height) <= 0 THEN 'no_pixels'
    WHEN num_channels NOT BETWEEN 1 AND 4 THEN 'unsupported_channels' END"""


def with_image_header(df: DataFrame) -> DataFrame:
    """Add the `HEADER_FIELDS` parsed from `content`, an `is_valid` flag and a `defect` reason for invalid images.

    The header fields are null if the header is unreadable. A header is readable if it is complete through its size
    and colour fields, even if the pixel data is truncated.
    """
    content = F.col("content")
    header_hex = F.hex(F.substring(content, 1, _FIXED_HEADER_BYTES))
    frame_hex = F.when(
        header_hex.startswith("FFD8FF"), F.hex(jpeg_frame_header(content))
    )
    raw_header_df = expand_struct(
        df, F.struct(header_hex.alias("_head"), frame_hex.alias("_frame"))
    )
    parsed_df = expand_struct(raw_header_df, F.expr(_HEADER_SQL)).drop(
        "_head", "_frame"
    )
    return parsed_df.selectExpr("*", f"{_DEFECT_SQL} AS defect").withColumn(
        "is_valid", F.col("defect").isNull()
    )
