"""Basic file operations for any file system that Spark can access."""

import re
from functools import lru_cache

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


@lru_cache
def _resolve_arrow_root(scheme: str, authority: str) -> tuple[FileSystem, str]:
    if scheme == "file":
        return LocalFileSystem(), ""
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{authority}/")


def resolve_arrow_path(full_path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified `HadoopPath` string to an Arrow file system and a path within it.

    Python tasks have no access to Hadoop's file systems. Arrow supports local and mounted folders,
    HDFS and the common object stores.
    """
    scheme, authority, path = re.fullmatch(
        r"(?s)(\w+):((?://[^/]*)?)(.*)", full_path
    ).groups()
    fs, root = _resolve_arrow_root(scheme, authority)
    return fs, root.rstrip("/") + path


class HadoopPath:
    """A file or folder, accessed through the Hadoop file system for its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified URI, with special characters escaped."""
        return self._system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this folder."""
        prefix_length = len(str(self)) + 1
        matches = self._system.globStatus(self._inside(pattern)) or []
        return [match.getPath().toString()[prefix_length:] for match in matches]

    def move(self, source: str, target: str) -> None:
        """Rename a file inside this folder. Both paths are relative to it."""
        if not self._system.rename(self._inside(source), self._inside(target)):
            raise OSError(f"Could not move {source} to {target} in {self}")

    def _inside(self, relative_path: str):
        return self._path.suffix(f"/{relative_path}")
