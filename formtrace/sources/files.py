"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

import json
from collections.abc import Iterable
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._hadoop = spark._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")(self.uri)
        self._fs = self._path.getFileSystem(self._hadoop)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def absolute_uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way in any application."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> set[str]:
        """Return the names of this directory's immediate children."""
        return {
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        }

    def matches(self, patterns: Iterable[str]) -> set[str]:
        """Return relative paths matching any glob pattern. Patterns must have the same depth."""
        patterns = list(patterns)
        if not patterns:
            return set()
        statuses = self._fs.globStatus((self / f"{{{','.join(patterns)}}}")._path) or []
        depth = patterns[0].count("/") + 1
        return {
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        }

    def rename(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Cannot rename {self.uri} to {target.uri}")

    def read_json(self) -> dict | None:
        """Return the parsed JSON, or None if the file does not exist."""
        if not self.exists():
            return None
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: dict) -> None:
        """Write JSON to a temporary file and rename it, so readers never see a partial write."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid4().hex}.tmp")
        # A local rename only overwrites atomically if there is no accompanying checksum file.
        gateway = self.spark.sparkContext._gateway
        is_local = is_instance_of(
            gateway, self._fs, "org.apache.hadoop.fs.LocalFileSystem"
        )
        file_system = self._fs.getRawFileSystem() if is_local else self._fs
        stream = file_system.create(temp_file._path, False)
        try:
            stream.write(bytearray(json.dumps(content, indent=1).encode()))
        finally:
            stream.close()
        if is_local and file_system.rename(temp_file._path, self._path):
            return
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_class = self._java("org.apache.hadoop.fs.FileContext")
        file_context = file_context_class.getFileContext(
            self._fs.getUri(), self._hadoop
        )
        file_context.rename(temp_file._path, self._path, options)


class ManagedFolder(Location):
    """A new, uniquely named directory. Only these can be deleted, and only by their creator."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, f"{parent.uri}/{label}-{uuid4().hex}")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
