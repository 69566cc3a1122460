"""Small-file I/O on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Lists, reads and writes files using the session's Hadoop configuration. Never deletes files."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def locate(self, path: str):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` exists and is a file."""
        fs, hadoop_path = self.locate(path)
        return fs.isFile(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of non-hidden entries in ``directory``, or an empty list if it does not exist."""
        fs, hadoop_path = self.locate(directory)
        if not fs.exists(hadoop_path):
            return []
        # Join the listing into a string in the JVM to fetch it in one Py4J call instead of several per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(hadoop_path)
        )
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith("."))

    def any_name(self, path: str) -> str:
        """Return the name of any data file or directory in ``path``, or of the file itself; empty if there is none.

        Unlike ``names``, this is cheap regardless of directory size.
        """
        fs, hadoop_path = self.locate(path)
        if fs.exists(hadoop_path):
            entries = fs.listStatusIterator(hadoop_path)
            while entries.hasNext():
                if not (name := entries.next().getPath().getName()).startswith(
                    (".", "_")
                ):
                    return name
        return ""

    def move(self, path: str, destination: str) -> None:
        """Move a file or directory to ``destination``, which must not exist."""
        (fs, source), (_, target) = self.locate(path), self.locate(destination)
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(source, target):
            raise FileExistsError(f"Cannot move {path} to {destination}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, content: str) -> None:
        """Create a small UTF-8 file."""
        self.write_bytes(path, content.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing and then renaming a temporary file."""
        fs, hadoop_path = self.locate(path)
        temp_path = self._path(hadoop_path.getParent(), f".{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"Cannot create {path}")
