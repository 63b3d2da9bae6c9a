"""Small-file I/O and directory listings on the Hadoop file system that Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved through the Hadoop FileSystem API: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """The sorted names of the folder's entries; none if it does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create the file ``name`` by renaming a temporary file. Raises if it already exists."""
        temp_path, target_path = (
            self._hadoop_path(self._root, part)
            for part in (f"_draft-{uuid.uuid4().hex}", name)
        )
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class ScratchFolder(HadoopPath):
    """A uniquely named temporary directory under ``parent``. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str = "waypost"):
        super().__init__(spark, f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex}")

    def discard_at_exit(self) -> "ScratchFolder":
        """Create the directory and register it for deletion on application exit."""
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)
        return self

    def discard(self) -> None:
        self._files.cancelDeleteOnExit(self._root)
        self._files.delete(self._root, True)
