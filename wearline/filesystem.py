"""Directory operations on any file system configured for Spark (local, HDFS, object stores)."""

from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self.hadoop_path = self._to_path(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def entries(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.file_system.exists(self.hadoop_path):
            return []
        return [
            status.getPath().getName()
            for status in self.file_system.listStatus(self.hadoop_path)
        ]

    def segments(self) -> list[str]:
        """Return the components of the absolute path, excluding the scheme and host."""
        return [
            name
            for name in self.file_system.makeQualified(self.hadoop_path)
            .toUri()
            .getPath()
            .split("/")
            if name
        ]

    def add_empty_file(self, name: str) -> None:
        self.file_system.create(self._to_path(self.hadoop_path, name)).close()

    def holds(self, relative_path: str) -> bool:
        return self.file_system.exists(self._to_path(self.hadoop_path, relative_path))

    def has_match(self, pattern: str) -> bool:
        return bool(
            self.file_system.globStatus(self._to_path(self.hadoop_path, pattern))
        )

    def bytes_in(self, relative_path: str) -> int:
        return self.file_system.getContentSummary(
            self._to_path(self.hadoop_path, relative_path)
        ).getLength()
