"""Basic file operations through the Hadoop FileSystem API, using Spark's configuration."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

from bibliomill.errors import OutputExistsError


class Location:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(unqualified)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def arrow_uri(self) -> str:
        """The path as a ``pyarrow.fs`` URI, for Python code without access to the JVM."""
        return self._path.toUri().toASCIIString().replace("s3a://", "s3://", 1)

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so Spark's readers match it literally."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names of a small metadata folder, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def subfolder_names(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        entries = self._files.listStatus(self._path)
        return sorted(
            status.getPath().getName() for status in entries if status.isDirectory()
        )

    def make_folder(self) -> None:
        """Create this folder and its parents, if they are missing."""
        self._files.mkdirs(self._path)

    def make_temporary_child(self, name: str) -> Location:
        """Create a subfolder that is deleted when the application exits. Fails if it already exists."""
        child = self / name
        if child.exists():
            raise FileExistsError(child.path)
        child.make_folder()
        self._files.deleteOnExit(child._path)
        return child

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Return the content of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_file = (
            Location(self._spark, self._path.getParent().toString())
            / f".draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)


def require_new_folder(spark: SparkSession, folder: str) -> None:
    """Refuse an output folder that exists already."""
    if Location(spark, folder).exists():
        raise OutputExistsError(f"Output folder {folder} exists already.")
