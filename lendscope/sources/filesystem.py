"""File utilities built on the Hadoop FileSystem API, so that they work wherever Spark can write."""

import uuid

from pyspark.sql import SparkSession


class SharedFolder:
    """A directory on HDFS, an object store or any other file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and subdirectories that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names`, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def remove(self, name: str) -> None:
        """Delete a file, or recursively delete a subdirectory."""
        self._files.delete(self._child(name), True)

    def move_into(self, name: str, subdir: str) -> None:
        """Move a file or directory into a subdirectory, creating the subdirectory if needed."""
        self._files.mkdirs(self._child(subdir))
        if not self._files.rename(self._child(name), self._child(f"{subdir}/{name}")):
            raise OSError(f"Cannot move {self._child(name).toString()} into {subdir}")

    def _child(self, name: str):
        return self._new_path(self._root, name)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []
