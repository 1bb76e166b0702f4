"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Lists and adds entries, never deletes."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop = spark._jvm.org.apache.hadoop
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop.fs.Path(path).getFileSystem(hadoop_conf)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        statuses = self._files.globStatus(self._entry(pattern))
        if not statuses:
            return []
        paths = self._hadoop.fs.FileUtil.stat2Paths(statuses)
        depth = pattern.count("/") + 1
        return sorted("/".join(path.toString().split("/")[-depth:]) for path in paths)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def add_folder(self, name: str) -> None:
        self._files.mkdirs(self._entry(name))

    def read_json(self, name: str) -> dict:
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish_json(self, name: str, content: dict) -> None:
        self.publish(name, json.dumps(content).encode())

    def publish(self, name: str, content: bytes) -> None:
        """Write a small file atomically, raising ``FileExistsError`` instead of overwriting."""
        temp_path = self._entry(f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"another writer has published {self.path}/{name}")

    def _entry(self, name: str):
        return self._hadoop.fs.Path(f"{self.path}/{name}")
