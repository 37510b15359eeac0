"""File system operations that Spark's readers and writers don't provide."""

import re
from contextlib import closing

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path, since tasks can't use the Hadoop API."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


class Folder:
    """A path on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._apache = spark._jvm.org.apache
        self._as_path = self._apache.hadoop.fs.Path
        self._location = self._as_path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, using the default file system if the path has no scheme."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def is_mounted(self) -> bool:
        """Return whether the path is on a local or network disk, not HDFS or an object store."""
        return self._files.getUri().getScheme() == "file"

    def row_groups(self) -> int:
        """Estimate the number of Parquet row groups by extrapolating from the first file."""
        hadoop = self._apache.parquet.hadoop
        entries = self._files.listStatus(
            self._location, hadoop.util.HiddenFileFilter.INSTANCE
        )
        if not entries or entries[0].isDirectory():
            return self._files.getContentSummary(self._location).getFileCount()
        first_file = hadoop.util.HadoopInputFile.fromStatus(
            entries[0], self._files.getConf()
        )
        with closing(hadoop.ParquetFileReader.open(first_file)) as reader:
            return len(entries) * reader.getRowGroups().size()

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def create_temporary(self) -> None:
        """Create the directory and delete it on application exit. Fails if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._files.deleteOnExit(self._location)

    def add_marker(self, name: str) -> None:
        """Create an empty marker file. Fails if it already exists."""
        self._files.create(self._as_path(self._location, name), False).close()

    def remove_entry(self, name: str) -> None:
        """Recursively delete an entry. Only use this on entries the caller created."""
        self._files.delete(self._as_path(self._location, name), True)
