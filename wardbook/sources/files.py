"""Access folders and small text files through Spark's configured Hadoop file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system, with atomic writes of text files."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark._jvm
        self._folder = self._jvm.org.apache.hadoop.fs.Path(folder)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._folder, name)

    @property
    def address(self) -> str:
        """The folder's fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._folder).toString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._folder)

    def names(self, pattern: str) -> list[str]:
        """List the paths that match the glob pattern, relative to the folder."""
        matches = self._files.globStatus(self._path(pattern)) or []
        prefix = f"{self.address}/"
        return [match.getPath().toString().removeprefix(prefix) for match in matches]

    def read_last(self, pattern: str) -> str | None:
        """Read the matching file whose name sorts last, or return None if nothing matches."""
        matches = self._files.globStatus(self._path(pattern))
        if not matches:
            return None
        stream = self._files.open(matches[len(matches) - 1].getPath())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add(self, name: str, text: str) -> None:
        """Write a hidden temporary file, then rename it to ``name``, which must not exist."""
        temp_path = self._path(f".{uuid.uuid4().hex}.tmp")
        target_path = self._path(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by another job"
            )
