"""Executor-side file access through PyArrow file systems: a shared mount, HDFS, S3 or GCS."""

import os
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyarrow import fs

# Files are staged here and then moved into place. Listings skip this folder, so a failed task exposes no partial files.
STAGING_FOLDER = ".fretscope-drafts"


class FileEntry(NamedTuple):
    """File or folder metadata. `modified_at` is in epoch microseconds. Listings may leave it and `length` as None."""

    path: str
    length: int | None
    modified_at: int | None
    is_folder: bool


class TaskFileSystem:
    """Access to the files under a root URI, which must include its scheme. Paths are relative to the root."""

    def __init__(self, root: str):
        self.is_mounted = root.startswith("file:")
        if self.is_mounted:
            self.filesystem = fs.LocalFileSystem()
            self.base = root.removeprefix("file:")
        else:
            self.filesystem, self.base = fs.FileSystem.from_uri(
                root.replace("s3a://", "s3://", 1)
            )
        self._known_folders: set[str] = set()

    def _absolute(self, path: str) -> str:
        if path.startswith("/") or ".." in path.split("/"):
            raise ValueError(f"the path {path!r} leaves its root")
        return f"{self.base}/{path}".rstrip("/")

    def entries(self, folder: str) -> Iterator[FileEntry]:
        """Lazily list a mounted folder, without sizes or modification times. Symlinks to folders aren't followed."""
        absolute_path = self._absolute(folder)
        prefix = f"{folder}/" if folder else ""
        if os.path.isdir(absolute_path):
            with os.scandir(absolute_path) as children:
                for child in children:
                    if child.is_dir(follow_symlinks=False):
                        yield FileEntry(prefix + child.name, None, None, True)
                    elif child.is_file():
                        yield FileEntry(prefix + child.name, None, None, False)

    def measured(self, paths: Iterable[str]) -> Iterator[FileEntry]:
        """Yield an entry with size and modification time for each file that still exists."""
        for path in paths:
            info = self.filesystem.get_file_info(self._absolute(path))
            if info.is_file:
                yield FileEntry(path, info.size, info.mtime_ns // 1000, False)

    def read(self, path: str) -> bytes:
        with self.filesystem.open_input_file(self._absolute(path)) as stream:
            return stream.read()

    def create(self, path: str, content: bytes, modified_at: int | None = None) -> None:
        """Create a file atomically. If it already exists, do nothing when the content matches and raise otherwise.

        The modification time can only be set on mounted file systems.
        """
        target_path = self._absolute(path)
        if self.filesystem.get_file_info(target_path).is_file:
            if self.read(path) != content:
                raise FileExistsError(f"{target_path} exists with other content")
            return
        staging_path = f"{self.base}/{STAGING_FOLDER}/{uuid.uuid4().hex}"
        for folder in {
            os.path.dirname(staging_path),
            os.path.dirname(target_path),
        } - self._known_folders:
            self.filesystem.create_dir(folder)
            self._known_folders.add(folder)
        with self.filesystem.open_output_stream(
            staging_path, compression=None
        ) as stream:
            stream.write(content)
        if modified_at is not None and self.is_mounted:
            os.utime(staging_path, ns=(modified_at * 1000, modified_at * 1000))
        self.filesystem.move(staging_path, target_path)
