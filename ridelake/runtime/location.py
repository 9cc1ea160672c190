"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import copy
import re
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop file system and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()
        jvm_path = self._hadoop_path(str(path))
        self._files = jvm_path.getFileSystem(self._configuration)
        self.uri: str = self._files.makeQualified(jvm_path).toString()

    def __truediv__(self, name: str) -> Location:
        return self._at(f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        """The parent directory."""
        return self._at(self.uri.rpartition("/")[0])

    @property
    def pattern(self) -> str:
        """The URI with glob characters escaped, since Spark's readers would expand them."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.uri)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def require_folder(self) -> Location:
        """Raise ``FileNotFoundError`` unless this is an existing directory."""
        if not self._files.isDirectory(self._path):
            raise FileNotFoundError(f"There is no folder {self.uri}")
        return self

    def glob(self, pattern: str) -> list[Location]:
        """Return the locations under this directory that match a glob pattern, sorted by path."""
        matches = (
            self._files.globStatus(self._hadoop_path(f"{self.pattern}/{pattern}")) or []
        )
        return [
            self._at(uri)
            for uri in sorted(match.getPath().toString() for match in matches)
        ]

    def file_sizes(self) -> dict[str, int]:
        """Map the name of each file directly in this directory to its size in bytes."""
        entries = self._files.listStatus(self.require_folder()._path)
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in entries
            if entry.isFile()
        }

    def make_folder(self) -> Location:
        """Create this directory and any missing parents, if it does not exist."""
        self._files.mkdirs(self._path)
        return self

    def touch(self) -> None:
        """Create an empty file. Fails if the file already exists."""
        self._files.create(self._path, False).close()

    def write_text(self, text: str) -> None:
        """Atomically write a short string to this file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes, followed_by: Iterable[Location] = ()) -> None:
        """Atomically write ``content`` and then the ``followed_by`` files, which are streamed."""
        temp_file = self.parent / f"_{self.name}.draft"
        with closing(self._files.create(temp_file._path, True)) as output_stream:
            output_stream.write(content)
            for file in followed_by:
                with closing(file._files.open(file._path)) as input_stream:
                    input_stream.transferTo(output_stream)
        temp_file.move_to(self)

    def read_text(self) -> str:
        """Read a small file as text."""
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        """Read a small file as bytes."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, overwriting any file there. Its parent directory must exist."""
        if self._files.rename(self._path, target._path):
            return
        # HDFS and object stores only support an overwriting rename through FileContext.
        hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self._files.getUri(), self._configuration
        )
        file_context.rename(self._path, target._path, options)

    @property
    def _path(self):
        return self._hadoop_path(self.uri)

    def _at(self, uri: str) -> Location:
        location = copy.copy(self)
        location.uri = uri
        return location


class OwnedFolder:
    """An ownership handle for a new directory, and the library's only way to delete data.

    The directory must not exist yet, so removing it only deletes data that its owner wrote.
    """

    def __init__(self, location: Location) -> None:
        if location.exists():
            raise FileExistsError(location.uri)
        self.location = location

    def remove(self) -> None:
        """Delete the directory recursively."""
        self.location._files.delete(self.location._path, True)
