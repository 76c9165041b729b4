"""Hadoop FileSystem helpers for file operations other than DataFrame reads and writes."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that Spark is configured to access."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(location)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self._file_system.exists(self._root):
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._root)
        ]

    def holds(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._file_system.exists(self._hadoop_path(self._root, name))

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(
            self._file_system.open(self._hadoop_path(self._root, name))
        ) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._hadoop_path(self._root, f"{name}.pending")
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        if not self._file_system.rename(temp_path, self._hadoop_path(self._root, name)):
            raise OSError(f"could not create {name} in {self._root}")

    def replace_text(self, name: str, text: str) -> None:
        """Overwrite a small text file non-atomically; readers may find it missing or truncated."""
        with closing(
            self._file_system.create(self._hadoop_path(self._root, name), True)
        ) as stream:
            stream.write(bytearray(text.encode()))
