"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a file system accessible to the Spark session. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._system.makeQualified(path).toString()

    def _path(self, name: str):
        return self._path_class(f"{self.location}/{name}")

    def contains(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of the files and folders directly under `subfolder`."""
        if not self.contains(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(subfolder))
        )

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subfolder."""
        return self._system.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically; raise FileExistsError if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.contains(name) or not self._system.rename(temp_path, self._path(name)):
            self._system.delete(temp_path, False)
            raise FileExistsError(f"{self.location}/{name}")


class ScratchFolder(Folder):
    """A uniquely named temporary folder under `parent`. This library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._system.delete(self._path_class(self.location), True)
