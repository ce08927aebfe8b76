"""File utilities for any Hadoop-compatible file system: HDFS, an object store or local disk."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

_HIDDEN_NAME_PATTERN = re.compile(r"\.|_[^=]*$")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._package = spark._jvm.org.apache.hadoop.fs
        self._path = self._package.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified ``path``, which includes its scheme and is independent of the working directory."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(folder))
        )

    def hidden_files(
        self, glob_pattern: str, exclude_pattern: re.Pattern[str]
    ) -> list[str]:
        """List the files at or under ``glob_pattern`` that Spark skips because a name starts with ``_`` or ``.``.

        Files and folders whose name fully matches ``exclude_pattern`` are excluded.
        """

        def find_hidden(
            status: Any, in_hidden_folder: bool, is_root: bool = False
        ) -> Iterator[str]:
            path = status.getPath()
            name = path.getName()
            is_hidden = in_hidden_folder or bool(_HIDDEN_NAME_PATTERN.match(name))
            if exclude_pattern.fullmatch(name):
                return
            if status.isDirectory():
                for child in self._hadoop.listStatus(path):
                    yield from find_hidden(child, is_hidden and not is_root)
            elif is_hidden:
                yield path.toString()

        roots = self._hadoop.globStatus(self._path(glob_pattern)) or ()
        return sorted(
            path
            for root in roots
            for path in find_hidden(root, in_hidden_folder=False, is_root=True)
        )

    def copy_from(self, source_fs: FileSystem, source: str, target: str) -> None:
        """Copy a file from ``source_fs`` to a new file on this file system."""
        copy_args = (
            source_fs._hadoop,
            self._path(source),
            self._hadoop,
            self._path(target),
        )
        self._package.FileUtil.copy(*copy_args, False, False, self._hadoop.getConf())

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}.")
