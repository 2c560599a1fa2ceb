"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import os
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Hadoop option for a conditional write, which the store rejects if the object already exists.
_CONDITIONAL_CREATE_OPTION = "fs.option.create.conditional.overwrite"


class Folder:
    """A directory on a local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(str(path))
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(root).toString()

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at this relative path."""
        return self._files.exists(self._child(name))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.has(subdir):
            return []
        statuses = self._files.listStatus(self._child(subdir))
        return sorted(
            statuses[index].getPath().getName() for index in range(len(statuses))
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def delete(self, name: str) -> None:
        """Recursively delete a file or directory. Use only on paths the caller created."""
        self._files.delete(self._child(name), True)

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small file. If two writers use the same name, exactly one succeeds.

        Object stores use a conditional write. Other file systems commit a temporary file with an atomic operation
        that fails if the target exists: a hard link on local disk, or a rename on HDFS and similar systems.
        """
        target_path = self._child(name)
        if self._files.hasPathCapability(target_path, _CONDITIONAL_CREATE_OPTION):
            _write_and_close(
                self._files.createFile(target_path)
                .must(_CONDITIONAL_CREATE_OPTION, True)
                .build(),
                text,
            )
            return
        temp_path = self._new_path(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        _write_and_close(self._files.create(temp_path, False), text)
        try:
            if self.path.startswith("file:"):
                os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
            elif self._files.exists(target_path) or not self._files.rename(
                temp_path, target_path
            ):
                raise FileExistsError(f"{self.path}/{name} was written by someone else")
        finally:
            self._files.delete(temp_path, False)


def _write_and_close(stream: Any, text: str) -> None:
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
