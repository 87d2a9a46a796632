"""Directory operations on Spark's storage through the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class SharedPath:
    """A path on the cluster's storage: HDFS, an object store, or the local disk in local mode."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the names of this directory's immediate children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def overlaps(self, other: "SharedPath") -> bool:
        """Return whether the two paths are equal or one contains the other."""
        self_uri, other_uri = (
            f"{path._file_system.makeQualified(path._path).toString()}/"
            for path in (self, other)
        )
        return self_uri.startswith(other_uri) or other_uri.startswith(self_uri)

    def touch(self) -> None:
        """Create an empty marker file if it does not already exist."""
        self._file_system.createNewFile(self._path)


class TemporaryFolder(SharedPath):
    """A temporary directory, created on construction and deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        if self.exists():
            raise FileExistsError(location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)
