"""File operations that Spark's readers and writers don't provide, for any Hadoop file system."""

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory on the file system identified by its URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden, or ``[]`` if the directory is missing."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory and its subdirectories."""
        return self._fs.getContentSummary(self._path).getLength()

    def create_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_file(text.encode("utf-8"))

    def create_file(self, content: bytes) -> None:
        """Create the file atomically by renaming a temporary file. The target must not already exist."""
        temp_file = Location(
            self.spark,
            f"{self._path.getParent().toString()}/.pending-{uuid.uuid4().hex}",
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(self.uri)


class TemporaryFolder(Location):
    """A uniquely named directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").uri)
        self.create_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
