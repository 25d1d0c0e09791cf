"""Basic file operations on any file system accessible to the cluster's Hadoop client."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory, identified by a path or URL."""

    def __init__(self, spark: SparkSession, url: str) -> None:
        self.url = url
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(url)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute_url(self) -> str:
        """Return the fully qualified URL, which is independent of the working directory."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically via a rename. Raise ``FileExistsError`` if it exists."""
        temp_path = Location(self._spark, f"{self.url}.{uuid4().hex}.draft")._path
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self.url)

    def move_unless_taken(self, target: Location) -> None:
        """Rename this file or directory, or do nothing if the target exists."""
        if not target.exists():
            self._system.mkdirs(target._path.getParent())
            if not self._system.rename(self._path, target._path):
                raise OSError(f"cannot rename {self.url} to {target.url}")


class ManagedFolder(Location):
    """A directory with a unique random name. The library never deletes any other directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._path, True)
