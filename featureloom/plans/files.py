"""File system operations that Spark's readers and writers do not provide.

They use Hadoop's ``FileSystem``, so they work on any storage that Spark can read.
"""

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without fetching potentially millions of names via Py4J."""
    return len(df._jdf.inputFiles())


class SharedPath:
    """A file or directory on storage shared by the whole cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> "SharedPath":
        """Create a path from a percent-encoded URI, as returned by ``DataFrame.inputFiles``."""
        return cls(spark, unquote(uri))

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._storage.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._storage.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._storage.listStatus(self._path)
        ]

    def n_bytes(self) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._storage.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._storage.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        temp_path = self._path_class(self._path.getParent(), f".draft-{uuid4().hex}")
        stream = self._storage.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._storage.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def remove(self) -> None:
        """Recursively delete a directory created by this run."""
        self._storage.delete(self._path, True)
