"""Folder listing and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr


class Folder:
    """A folder that may not exist yet. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = self._system.makeQualified(self._hadoop_path(self.path)).toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern such as ``year=*/month=*``."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus(self._child(pattern)) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def children(self, name: str) -> list[str]:
        """List the files and folders directly under ``name``, or return an empty list if it does not exist."""
        entries = (
            self._system.listStatus(self._child(name)) if self.exists(name) else []
        )
        return [entry.getPath().getName() for entry in entries]

    def any_parquet_file(self, name: str) -> str | None:
        """Return the URI of the first Parquet file found at or under ``name``, without listing the rest."""
        files = self._system.listFiles(self._child(name), True)
        while files.hasNext():
            if (uri := files.next().getPath().toString()).endswith(".parquet"):
                return uri
        return None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically, never overwriting an existing one.

        This is safe across processes on HDFS, where rename fails if the target exists, and on local or shared disks,
        where a hard link does the same. On object stores, the check and the copy are separate, non-atomic steps.
        """
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.uri.startswith("file:"):
            try:
                os.link(
                    temp_path.toUri().getPath(), self._child(name).toUri().getPath()
                )
            finally:
                self._system.delete(temp_path, False)
        elif self.exists(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def parquet_files(self) -> DataFrame:
        """List Parquet files recursively as ``uri``, ``name`` and ``content``. Content is read only if it is used."""
        reader = self.spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        return reader.load([self.path] if self.exists() else []).select(
            col("path").alias("uri"),
            substr("path", lit(len(self.uri) + 2)).alias("name"),
            "content",
        )


@dataclass(frozen=True)
class Journal:
    """An append-only log of small JSON records under ``folder/name``, with unique sequence numbers starting at 1."""

    folder: Folder
    name: str

    def last(self) -> tuple[int, dict]:
        """Return the latest sequence number and its record, or ``(0, {})`` if the journal is empty.

        Uses exponential search to avoid listing every record.
        """
        seq_no, step = 0, 1
        while step:
            if self.folder.exists(self._file(seq_no + step)):
                seq_no, step = seq_no + step, step * 2
            else:
                step //= 2
        return seq_no, (
            json.loads(self.folder.read_text(self._file(seq_no))) if seq_no else {}
        )

    def add(self, seq_no: int, record: dict) -> None:
        """Write a record, raising ``FileExistsError`` if another writer has already used ``seq_no``."""
        self.folder.create_text(
            self._file(seq_no), json.dumps(record, indent=1, sort_keys=True)
        )

    def _file(self, seq_no: int) -> str:
        return f"{self.name}/{seq_no:09d}.json"
