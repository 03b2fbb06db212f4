"""Folder operations built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.location: str = self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.location}/{name}")

    @property
    def uri_path(self) -> str:
        """The folder's path as it appears in Spark file metadata: percent-encoded, without a host."""
        return self._path.toUri().getRawPath()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._new_path(self._path, name))

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)
        return self

    def names(self, pattern: str = "*") -> list[str]:
        """List the entries that match a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def is_file(self) -> bool:
        """Return whether the location is a file rather than a folder."""
        return self._files.isFile(self._path)

    def size(self, name: str) -> int:
        """Return the size of a file in bytes."""
        return self._files.getFileStatus(self._new_path(self._path, name)).getLen()

    def files(self) -> list[str]:
        """Recursively list the relative paths of all files, including hidden ones."""
        paths = []
        for status in self._files.listStatus(self._path):
            name = status.getPath().getName()
            paths += (
                [f"{name}/{child_path}" for child_path in (self / name).files()]
                if status.isDirectory()
                else [name]
            )
        return paths

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a small UTF-8 file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path, f"_{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self._reveal(temp_path, name)

    def copy_from(self, source: Folder, source_name: str, name: str) -> None:
        """Atomically copy a file from ``source`` into this folder."""
        temp_path = self._new_path(self._path, f"_{uuid4().hex}")
        source_path = self._new_path(source._path, source_name)
        copy = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            source._files,
            source_path,
            self._files,
            temp_path,
            False,
            self._files.getConf(),
        )
        self._reveal(temp_path, name)

    def _reveal(self, temp_path, name: str) -> None:
        target_path = self._new_path(self._path, name)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.location}/{name} was written by someone else")

    def _matches(self, pattern: str):
        return self._files.globStatus(self._new_path(self._path, pattern)) or []


class OwnFolder(Folder):
    """A uniquely named folder owned by the current run. This is the only folder type that supports deletion."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(parent.spark, f"{parent.location}/{self.name}")

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._files.delete(self._path, True)
