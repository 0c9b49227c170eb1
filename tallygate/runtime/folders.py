"""Listing, renaming and marker file operations on any file system that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system, with file operations that PySpark does not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self.path.rpartition("/")[0])

    @property
    def qualified(self) -> str:
        """The absolute path with its scheme and authority."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    @property
    def uri(self) -> str:
        """The qualified path, percent-encoded."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def relative_to(self, ancestor: "Folder") -> str:
        return self.path.removeprefix(f"{ancestor.path}/")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def create(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching the glob, or ``[]`` if the folder is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        statuses = fs.listStatus(path, self._hadoop("GlobFilter")(pattern))
        return sorted(status.getPath().getName() for status in statuses)

    def data_names(self) -> list[str]:
        """Return the entry names that Spark reads as data, excluding marker and hidden files."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def move(self, name: str, target: "Folder", new_name: str | None = None) -> None:
        """Move the entry ``name`` into ``target``, failing if the destination already exists."""
        fs, source = (self / name)._resolve()
        _, destination = (target / (new_name or name))._resolve()
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(source, destination):
            raise OSError(f"Cannot move {source} to {destination}")

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f".{name}.partial"
        fs, path = (self / temp_name)._resolve()
        stream = fs.create(path)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def read_bytes(self, name: str) -> bytes:
        fs, path = (self / name)._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def _hadoop(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    def _resolve(self):
        path = self._hadoop("Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class TemporaryFolder(Folder):
    """A uniquely named folder that holds only this run's data and is therefore safe to delete."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}")

    def keep_until_exit(self) -> None:
        """Create the folder and mark it for deletion when the application exits."""
        fs, path = self._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)
