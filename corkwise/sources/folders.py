"""File system operations that DataFrame readers and writers lack. None of them delete data."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified_path(self) -> str:
        """The absolute path, including its URI scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._make_path(self._path, name))

    def holds_files(self) -> bool:
        """Return whether the folder or any of its subfolders contains a file."""
        return self.exists() and self._files.listFiles(self._path, True).hasNext()

    def add_marker(self, name: str) -> None:
        """Create an empty marker file in the folder, failing if it already exists."""
        self._files.create(self._make_path(self._path, name), False).close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to the folder, failing if it already exists."""
        with closing(
            self._files.create(self._make_path(self._path, name), False)
        ) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._make_path(self._path, name))) as stream:
            return stream.readAllBytes().decode()
