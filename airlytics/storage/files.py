"""Helpers for small JSON files and folder listings on any file system Spark is configured for."""

from __future__ import annotations

import json
from collections.abc import Sequence
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._root = self._path_type(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the folder's fully qualified URI."""
        return self._files.makeQualified(self._root).toString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._root)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._root)

    def subfolders(self) -> list[str]:
        """Return the sorted subfolder names, excluding hidden folders."""
        return self._names(folders=True)

    def files(self) -> list[str]:
        """Return the sorted file names, excluding hidden files."""
        return self._names(folders=False)

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry called ``name``."""
        return self._files.exists(self._entry(name))

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON file, overwriting any existing file."""
        stream = self._files.create(self._entry(name), True)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()

    def extend(
        self, name: str, paths: Sequence[str], trim_bytes: int, suffix: str
    ) -> None:
        """Append files to a small file, replacing the last ``trim_bytes`` bytes with ``suffix``.

        The file is rewritten because not every file system supports appends.
        """
        io_utils = getattr(self._jvm, "org.apache.commons.io.IOUtils")
        with closing(self._files.open(self._entry(name))) as source:
            existing_content = source.readAllBytes()
        with closing(self._files.create(self._entry(name), True)) as target:
            target.write(existing_content)
            for index, path in enumerate(map(self._path_type, paths), 1):
                fs = path.getFileSystem(self._files.getConf())
                size = fs.getFileStatus(path).getLen() - (
                    trim_bytes if index == len(paths) else 0
                )
                with closing(fs.open(path)) as source:
                    io_utils.copyLarge(source, target, 0, size)
            target.write(suffix.encode())

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, possibly into a subfolder. The target must not already exist."""
        target = self._entry(new_name)
        self._files.mkdirs(target.getParent())
        if self.has(new_name) or not self._files.rename(self._entry(name), target):
            raise FileExistsError(f"Cannot create {target.toString()}")

    def _names(self, folders: bool) -> list[str]:
        entries = self._files.listStatus(self._root) if self.exists() else []
        names = (
            entry.getPath().getName()
            for entry in entries
            if entry.isDirectory() == folders
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def _entry(self, name: str) -> Any:
        return self._path_type(self._root, name)
