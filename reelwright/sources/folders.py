"""File system operations that DataFrame readers and writers lack, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location with its scheme and authority, so that every process resolves it the same way."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under a folder."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents, if absent."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)


def rename(spark: SparkSession, location: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if exists(spark, target) or not file_system.rename(
        path, _get_filesystem_and_path(spark, target)[1]
    ):
        raise OSError(f"could not move {location} to {target}")


def move_to_archive(spark: SparkSession, location: str, archive: str) -> None:
    """Move a file or folder, if it exists, into the ``archive`` folder, named with the current UTC timestamp."""
    if exists(spark, location):
        make_folder(spark, archive)
        rename(spark, location, f"{archive}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}")


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file; fail if it exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.create(path, False).close()


class TemporaryFolder:
    """A randomly named folder under ``parent``, deleted on application exit unless removed earlier.

    This is the only kind of folder that the library deletes.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._file_system, self._path = _get_filesystem_and_path(
            spark, f"{parent}/reelwright-{uuid4().hex}"
        )
        self.location = self._file_system.makeQualified(self._path).toString()
        if self._file_system.exists(self._path):
            raise FileExistsError(f"{self.location} exists already")
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


class ReplaceableFolder:
    """A folder at a fixed location whose content is replaced in full, with previous versions archived, never deleted.

    New content is written once and, when complete, staged in ``<aside>.next`` until it is swapped in. Previous versions
    are archived under ``<aside>.replaced``. By default both are siblings of the folder itself.
    """

    def __init__(
        self, spark: SparkSession, location: str, aside: str | None = None
    ) -> None:
        self.spark = spark
        self.location = qualify_path(spark, location)
        self._aside = qualify_path(spark, aside) if aside else self.location

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a staging path to write to. It replaces the folder if the block succeeds, and is discarded otherwise."""
        self.finish_swap()
        staging = TemporaryFolder(self.spark, self._aside.rpartition("/")[0])
        try:
            yield f"{staging.location}/content"
            rename(self.spark, f"{staging.location}/content", f"{self._aside}.next")
        finally:
            staging.remove()
        self.finish_swap()

    def finish_swap(self) -> bool:
        """Complete a pending swap, such as one interrupted between renames. Return whether one was pending."""
        if not exists(self.spark, f"{self._aside}.next"):
            return False
        move_to_archive(self.spark, self.location, f"{self._aside}.replaced")
        rename(self.spark, f"{self._aside}.next", self.location)
        return True
