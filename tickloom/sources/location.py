"""Paths on any Hadoop-compatible file system available to the Spark session."""

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from tickloom.session import new_scratch_path


@dataclass(frozen=True)
class Location:
    """A file or directory. Handles only paths and small metadata files; Spark handles the data."""

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Location":
        """Return an unused location in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, label))

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def create_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._hadoop_path)
        )
        # Join the paths in the JVM, because one Py4J call per entry is slow for large listings.
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def draft(self) -> "Location":
        """Return a hidden sibling path for staging content before it is moved here."""
        return (
            Location(self.spark, self._hadoop_path.getParent().toString())
            / f"_{uuid.uuid4()}"
        )

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(
                f"cannot move {self.path} to {target.path}; is another job writing?"
            )

    def set_modified(self, epoch_millis: int) -> None:
        """Set the file's modification time."""
        self._file_system.setTimes(self._hadoop_path, epoch_millis, -1)

    def read_text(self) -> str:
        """Return the content of a small text file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically."""
        staging_file = self.draft()
        stream = self._file_system.create(staging_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_file.move_to(self)

    def identity(self) -> str:
        """Return the directory's persistent random ID. A recreated directory gets a new one."""
        id_file = self / "_identity"
        if not id_file.exists():
            id_file.write_text(uuid.uuid4().hex)
        return id_file.read_text()
