"""List directories and read files from within Spark tasks, on a mounted path or at a URI."""

import os
import stat
from collections.abc import Callable, Iterator
from contextlib import suppress
from datetime import datetime
from typing import NamedTuple
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import SparkSession

from runledger.session import resolve_hadoop_path, register_pickle_by_value

register_pickle_by_value(__name__)

FileSystemConnector = Callable[[str], tuple[fs.FileSystem, str]]
# Maps Hadoop URI schemes to their Arrow equivalents, where the names differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_MOUNTED_ENTRY_TYPES = {
    stat.S_IFREG: "file",
    stat.S_IFDIR: "directory",
    stat.S_IFLNK: "symlink",
}
_ARROW_ENTRY_TYPES = {"File": "file", "Directory": "directory"}


class FileEntry(NamedTuple):
    """A file, symlink or directory. If ``modified_at`` is None, its existence is unverified."""

    path: str
    entry_type: str
    length: int
    modified_at: datetime | int | None


class FileTree:
    """Files addressed by paths under ``root``; ``base`` is the root's native file system path."""

    def __init__(self, root: str, base_path: str) -> None:
        self.root, self.base = root, base_path

    def children(self, directory: str) -> Iterator[FileEntry]:
        """Yield the immediate children of a directory."""
        raise NotImplementedError

    def read(self, path: str, max_bytes: int) -> bytes:
        """Read up to ``max_bytes + 1`` bytes, which is enough to detect that a file has grown."""
        raise NotImplementedError

    def leaves(self, start_entry: FileEntry, levels: int | None) -> Iterator[FileEntry]:
        """Yield the entries ``levels`` below a directory, plus any leaves at shallower depths.

        The traversal is lazy and depth-first, so only directories on the current path stay in memory.
        """
        stack = [iter([(start_entry, start_entry.entry_type == "directory")])]
        while stack:
            for entry, can_descend in stack[-1]:
                if can_descend and len(stack) - 1 != levels:
                    stack.append(self._contents(entry))
                    break
                yield entry
            else:
                stack.pop()

    def _contents(self, directory: FileEntry) -> Iterator[tuple[FileEntry, bool]]:
        """Yield ``(entry, can_descend)`` for each child of a directory.

        An empty directory yields itself, as does an unreadable one, with type ``unreadable``.
        """
        child = None
        try:
            for child in self.children(directory.path):
                yield child, child.entry_type == "directory"
        except OSError as error:
            was_deleted = (
                isinstance(error, FileNotFoundError)
                and directory.modified_at is not None
            )
            if not was_deleted:
                yield directory._replace(entry_type="unreadable"), False
        else:
            if child is None:
                yield directory, False

    def _located(self, path: str) -> str:
        return self.base + path.removeprefix(self.root)


class MountedFileTree(FileTree):
    """A tree on a locally mounted file system. Symlinks are reported but never followed."""

    def children(self, directory: str) -> Iterator[FileEntry]:
        with os.scandir(self._located(directory)) as children:
            for child in children:
                with suppress(FileNotFoundError):
                    file_stat = child.stat(follow_symlinks=False)
                    name = os.fsencode(child.name).decode(errors="backslashreplace")
                    entry_type = _MOUNTED_ENTRY_TYPES.get(
                        stat.S_IFMT(file_stat.st_mode), "other"
                    )
                    yield FileEntry(
                        f"{directory}/{name}",
                        entry_type,
                        file_stat.st_size,
                        file_stat.st_mtime_ns // 1000,
                    )

    def read(self, path: str, max_bytes: int) -> bytes:
        with open(
            os.open(self._located(path), os.O_RDONLY | os.O_NOFOLLOW), "rb"
        ) as file:
            return file.read(min(os.fstat(file.fileno()).st_size, max_bytes) + 1)


class RemoteFileTree(FileTree):
    """A tree on an Arrow file system, which lists an entire directory at a time."""

    def __init__(self, root: str, filesystem: fs.FileSystem, base_path: str) -> None:
        super().__init__(root, base_path)
        self.storage = filesystem

    def children(self, directory: str) -> Iterator[FileEntry]:
        for child in self.storage.get_file_info(
            fs.FileSelector(self._located(directory))
        ):
            entry_type = _ARROW_ENTRY_TYPES.get(child.type.name, "other")
            mtime_micros = (child.mtime_ns or 0) // 1000
            yield FileEntry(
                f"{directory}/{child.base_name}",
                entry_type,
                child.size or 0,
                mtime_micros,
            )

    def read(self, path: str, max_bytes: int) -> bytes:
        with self.storage.open_input_file(self._located(path)) as file:
            return file.read(min(file.size(), max_bytes) + 1)


def make_tree_opener(
    spark: SparkSession, root: str, connector: FileSystemConnector | None = None
) -> Callable[[], FileTree]:
    """Return a factory that tasks call to open the tree at a mounted path or a URI.

    ``connector`` maps the URI to an Arrow file system and a path on it; pass one for custom
    credentials or storage. By default, the URI is resolved through Hadoop's mount tables and opened
    with Arrow, which supports S3, Google Cloud Storage, Azure and HDFS.
    """
    if connector:
        return lambda: RemoteFileTree(root, *connector(root))
    parsed_uri = urlsplit(root if root.startswith("/") else _resolve_uri(spark, root))
    if parsed_uri.scheme in ("", "file"):
        return lambda: MountedFileTree(root, parsed_uri.path)
    uri = parsed_uri._replace(
        scheme=ARROW_SCHEMES.get(parsed_uri.scheme, parsed_uri.scheme)
    ).geturl()
    return lambda: RemoteFileTree(root, *fs.FileSystem.from_uri(uri))


def _resolve_uri(spark: SparkSession, uri: str) -> str:
    """Resolve a URI through Hadoop. If that fails, return it unchanged for the tasks to try."""
    try:
        hadoop_fs, path = resolve_hadoop_path(spark, uri)
        return hadoop_fs.resolvePath(path).toString()
    except Py4JJavaError:
        return uri
