"""Inspect directories through the Hadoop FileSystem API that Spark uses."""

import re

from pyspark.sql import SparkSession


class Storage:
    """A directory on any Hadoop-compatible file system. Its path is treated as a literal, not a glob."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._hadoop_path(str(path))
        self._files = self._folder.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the directory's fully qualified URI, which resolves identically on every node."""
        return self._files.makeQualified(self._folder).toUri().toASCIIString()

    def has(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at ``relative_path`` under this directory."""
        return self._files.exists(self._hadoop_path(self._folder, relative_path))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._folder)
        )


def escape_glob(path: str) -> str:
    """Escape brackets, braces and wildcards so that Spark's readers do not treat the path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
