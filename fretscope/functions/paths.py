"""Column expressions for file names and data layout paths. Paths are relative to the data root and use '/'."""

from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

# The stem of an Unsplash download ends with an 11-character image id followed by "-unsplash".
_DOWNLOAD_ID_PATTERN = r"([a-zA-Z0-9_-]{11})-unsplash\z"


def file_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def folder(path: Column | str) -> Column:
    """Return the parent folder, or an empty string for a file in the root."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def path_segment(path: Column | str, position: int) -> Column:
    """Return the path segment at a 1-based position; negative positions count from the end."""
    return F.split_part(path, F.lit("/"), F.lit(position))


def suffix(name: Column | str) -> Column:
    """Return the extension with its dot; empty if there is no dot, or if the last dot starts or ends the name."""
    return F.regexp_extract(name, r"(?s).(\.[^.]++)\z", 1)


def stem(name: Column | str) -> Column:
    """Return the file name without its suffix."""
    return F.left(name, F.length(name) - F.length(suffix(name)))


def has_extension(name: Column | str, extensions: Sequence[str] | None) -> Column:
    """Check whether the suffix is in `extensions`, ignoring case and a leading dot. None matches every name."""
    if extensions is None:
        return F.lit(True)
    allowed_suffixes = [
        "." + extension.lower().removeprefix(".") for extension in extensions
    ]
    return (
        F.coalesce(F.lower(suffix(name)).isin(allowed_suffixes), F.lit(False))
        if allowed_suffixes
        else F.lit(False)
    )


def is_direct_child(path: Column | str, folders: Sequence[str]) -> Column:
    """Check whether the file is directly in one of `folders`. The prefix filter is pushed down to the Parquet scan."""
    return F.startswith(path, F.lit(commonprefix(list(folders)))) & folder(path).isin(
        list(folders)
    )


def extract_download_id(file_stem: Column | str) -> Column:
    """Extract the Unsplash image id from a file stem, or return null if the stem doesn't match."""
    return F.nullif(F.regexp_extract(file_stem, _DOWNLOAD_ID_PATTERN, 1), F.lit(""))


def infer_source_id(file_stem: Column | str) -> Column:
    """Return a file's source id: its download id, falling back to the full stem."""
    return F.coalesce(extract_download_id(file_stem), file_stem)


def raw_path(source: Column | str, label: Column | str, name: Column | str) -> Column:
    return F.concat_ws("/", F.lit("raw"), F.lower(source), F.lower(label), name)


def curated_path(label: Column | str, name: Column | str) -> Column:
    return F.concat_ws("/", F.lit("curated"), F.lower(label), name)


def split_path(split: Column | str, label: Column | str, name: Column | str) -> Column:
    return F.concat_ws("/", F.lit("splits"), split, F.lower(label), name)
