"""Small-file I/O and directory listing on any storage configured for the session (HDFS, S3, local)."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._make_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toString().rstrip("/")

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._fs.exists(self._make_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def folder_names(self) -> list[str]:
        """Return the sorted subdirectory names. The directory must exist."""
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path)
            if status.isDirectory()
        )

    def hand_over(self, name: str, target: "Folder", new_name: str) -> None:
        """Move an entry into ``target`` as ``new_name``, which must not already exist."""
        self._fs.mkdirs(target._path)
        new_path = self._make_path(target._path, new_name)
        if target.has(new_name) or not self._fs.rename(
            self._make_path(self._path, name), new_path
        ):
            raise FileExistsError(f"{target.path}/{new_name}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._make_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._make_path(self._path, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.hand_over(temp_name, self, name)
