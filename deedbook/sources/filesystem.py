"""Directory listing and small-file I/O through Spark's Hadoop client, on any storage that Spark can read.

Only paths created by the current run can be moved or deleted, so a mistyped path cannot cause data loss.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# On object stores, a file becomes visible atomically on close, whereas a rename copies it.
_OBJECT_STORE_SCHEMES = ("s3", "s3a", "gs", "oss")

_created_by_this_run: set[str] = set()


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def encoded_uri(self) -> str:
        """The fully qualified URI, percent-encoded for non-Hadoop clients."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def require(self) -> None:
        if not self.exists():
            raise FileNotFoundError(self.uri)

    def names(self, visible: bool = False) -> list[str]:
        """The sorted names in the folder, or only those that are ``visible`` to Spark; none if it does not exist."""
        names = (
            [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )
        return sorted(
            name for name in names if not (visible and name.startswith(("_", ".")))
        )

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def read_text(self) -> str:
        with closing(self._without_checksums().open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Write a small state file atomically. Readers see the old or new content, never a partial write."""
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        fs = self._without_checksums()
        is_object_store = fs.getUri().getScheme() in _OBJECT_STORE_SCHEMES
        write_path = (
            self._path
            if is_object_store
            else hadoop.Path(self._path.getParent(), f".{uuid.uuid4().hex}")
        )
        with closing(fs.create(write_path, True)) as stream:
            stream.write(text.encode())
        # Local and mounted file systems overwrite on rename. HDFS requires the explicit OVERWRITE option.
        if not is_object_store and not fs.rename(write_path, self._path):
            rename_enum = getattr(hadoop, "Options$Rename")
            rename_options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            rename_options[0] = rename_enum.OVERWRITE
            hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
                write_path, self._path, rename_options
            )

    def create_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def create_until_exit(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        self.claim().create_folder()
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def created_for_now(self) -> Iterator[str]:
        """Create a new directory that is deleted when the ``with`` block exits."""
        self.claim().create_folder()
        try:
            yield self.uri
        finally:
            self.remove_own()

    def claim(self) -> "Location":
        """Mark the path as owned by this run before creating it. Raises ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(self.uri)
        _created_by_this_run.add(self.uri)
        return self

    def is_own(self) -> bool:
        """Return whether this run created the path or one of its ancestors."""
        uri = self.uri
        return any(
            uri.rsplit("/", levels_up)[0] in _created_by_this_run
            for levels_up in range(uri.count("/"))
        )

    def move_own(self, path: str) -> None:
        self._require_own()
        target = Location(self._spark, path).claim()
        if not self._fs.rename(self._path, target._path):
            _created_by_this_run.discard(target.uri)
            raise OSError(f"Could not move {self.uri} to {target.uri}")

    def remove_own(self) -> None:
        self._require_own()
        self._fs.delete(self._path, True)
        _created_by_this_run.discard(self.uri)

    def _without_checksums(self):
        """Return the file system without local checksums, as a file and its checksum cannot be updated atomically."""
        return (
            self._fs.getRawFileSystem()
            if self._fs.getUri().getScheme() == "file"
            else self._fs
        )

    def _require_own(self) -> None:
        if not self.is_own():
            raise PermissionError(f"{self.uri} was not made by this run")
