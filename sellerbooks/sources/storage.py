"""List and open files from within a Spark task.

Spark's file sources keep every file name on the driver, and skip empty files and certain names. Tasks therefore access
downloads themselves: mounted folders directly, and HDFS and object stores through PyArrow. Names are bytes and URIs
are percent-encoded, so any name that the file system allows can be opened.
"""

import io
import os
from collections.abc import Iterator
from contextlib import suppress
from stat import S_ISDIR, S_ISREG
from typing import BinaryIO, NamedTuple
from urllib.parse import unquote_to_bytes, urlsplit

from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType

# Maps Hadoop URI schemes to their PyArrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Suffix that Hadoop tools append to a file name while the copy is in progress.
_COPYING_SUFFIX = "._COPYING_"


class DownloadError(Exception):
    """A listed file could not be read. This is an I/O failure rather than a content error, so it fails the task."""


class Entry(NamedTuple):
    """A directory entry. ``n_bytes`` is None for a folder."""

    name: bytes
    n_bytes: int | None
    modified_micros: int


def _get_mounted_entry(path: bytes) -> Entry | None:
    with suppress(FileNotFoundError):
        stat_result = os.stat(path)
        if S_ISREG(stat_result.st_mode) or S_ISDIR(stat_result.st_mode):
            n_bytes = stat_result.st_size if S_ISREG(stat_result.st_mode) else None
            return Entry(
                os.path.basename(path), n_bytes, stat_result.st_mtime_ns // 1000
            )
    return None


def _to_remote_entry(info: FileInfo) -> Entry | None:
    if info.type not in (FileType.File, FileType.Directory):
        return None
    return Entry(
        info.base_name.encode(),
        info.size if info.is_file else None,
        (info.mtime_ns or 0) // 1000,
    )


class _BoundedFileReader(io.RawIOBase):
    """Reader that stops at a file's listed size, so all tasks see the same bytes even if the file grows."""

    def __init__(self, file: BinaryIO, uri: str, n_bytes: int):
        self._file = file
        self._uri = uri
        self._n_bytes = n_bytes
        self._place = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._place = max(offset + (0, self._place, self._n_bytes)[whence], 0)
        return self._place

    def readinto(self, buffer: memoryview) -> int:
        if self._place >= self._n_bytes:
            return 0
        try:
            self._file.seek(self._place)
            data = self._file.read(min(len(buffer), self._n_bytes - self._place))
        except OSError as error:
            raise DownloadError(f"{self._uri} cannot be read") from error
        if not data:
            raise DownloadError(f"{self._uri} has become shorter since it was listed")
        buffer[: len(data)] = data
        self._place += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()


class Storage:
    """Per-task file system client that caches its connections."""

    def __init__(self):
        self._connections: dict[str, tuple[FileSystem, str]] = {}

    def _locate(self, uri: str) -> tuple[FileSystem | None, bytes]:
        parts = urlsplit(uri)
        if parts.scheme == "file":
            return None, unquote_to_bytes(parts.path)
        root_uri = f"{ARROW_SCHEMES.get(parts.scheme, parts.scheme)}://{parts.netloc}/"
        if root_uri not in self._connections:
            self._connections[root_uri] = FileSystem.from_uri(root_uri)
        remote_fs, base_path = self._connections[root_uri]
        return remote_fs, base_path.rstrip("/").encode() + unquote_to_bytes(parts.path)

    def entries(
        self, uri: str, prefixes: tuple[bytes, ...] = (b"",)
    ) -> Iterator[Entry]:
        """Yield the folder entries whose names start with one of ``prefixes``. Mounted folders are listed lazily."""
        remote_fs, path = self._locate(uri)
        if remote_fs:
            listing = filter(
                None,
                map(
                    _to_remote_entry,
                    remote_fs.get_file_info(FileSelector(path.decode())),
                ),
            )
            yield from (entry for entry in listing if entry.name.startswith(prefixes))
            return
        with os.scandir(path) as listing:
            yield from filter(
                None,
                (
                    _get_mounted_entry(entry.path)
                    for entry in listing
                    if entry.name.startswith(prefixes)
                ),
            )

    def entry(self, uri: str) -> Entry | None:
        """Return a file's current metadata, or None if it no longer exists."""
        remote_fs, path = self._locate(uri)
        return (
            _to_remote_entry(remote_fs.get_file_info(path.decode()))
            if remote_fs
            else _get_mounted_entry(path)
        )

    def open(self, uri: str, n_bytes: int) -> BinaryIO:
        """Open a file, limited to its listed size. If a copy has finished since the listing, use its final name."""
        remote_fs, path = self._locate(uri)
        try:
            file = (
                remote_fs.open_input_file(path.decode())
                if remote_fs
                else open(path, "rb", buffering=0)
            )
        except OSError as error:
            if isinstance(error, FileNotFoundError) and uri.endswith(_COPYING_SUFFIX):
                return self.open(uri.removesuffix(_COPYING_SUFFIX), n_bytes)
            raise DownloadError(f"{uri} cannot be opened") from error
        return io.BufferedReader(_BoundedFileReader(file, uri, n_bytes))
