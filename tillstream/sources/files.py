"""Minimal file operations for publishing data on any file system that Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

_MAX_CONCURRENT_MOVES = 32


class FileSystem:
    """Wrapper for the Hadoop file system at `root`. Never overwrites a file or deletes a caller-supplied path."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._temporary: list[str] = []
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._hadoop.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List entry names, excluding those Spark treats as hidden. A missing directory gives an empty list."""
        if not self.exists(directory):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def usage(self, path: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for `path`."""
        summary = self._hadoop.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._hadoop.mkdirs(self._path(directory))

    def make_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named directory under the root. It is deleted when the application exits."""
        temp_dir = f"{self._root}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        self._hadoop.deleteOnExit(self._path(temp_dir))
        self._temporary.append(temp_dir)
        return temp_dir

    def remove_temporary_folders(self) -> None:
        """Delete the directories created by this instance's `make_temporary_folder` now instead of on exit."""
        while self._temporary:
            temp_dir = self._path(self._temporary.pop())
            self._hadoop.delete(temp_dir, True)
            self._hadoop.cancelDeleteOnExit(temp_dir)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raises `FileExistsError` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def move_contents(self, source: str, target: str) -> None:
        """Merge one directory tree into another. If interrupted, a retry moves the remaining files.

        Directories missing from the target are moved with a single rename, and moves run concurrently.
        """
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(
                pool.map(
                    lambda paths: self.move(*paths), list(self._moves(source, target))
                )
            )

    def _moves(self, source: str, target: str) -> Iterator[tuple[str, str]]:
        source_names = self.names(source)
        if source_names:
            self.make_folder(target)
        existing_names = set(self.names(target))
        for name in source_names:
            paths = f"{source}/{name}", f"{target}/{name}"
            yield from self._moves(*paths) if name in existing_names else [paths]

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._hadoop.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raises `FileExistsError` if it exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with closing(self._hadoop.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.move(temp_path, path)
