"""Hadoop file system operations that Spark's readers and writers do not provide.

A run only deletes folders that it created. When it replaces data from an earlier run, that data is
archived under ``_superseded``, where readers ignore it, and a warning is logged with its path.
"""

import logging
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

SUPERSEDED = "_superseded"

_NEXT = "_next"
_JOURNAL = "_replaces"

# The current paths of the folders created by this process.
_made: set[str] = set()


def is_own(path: str) -> bool:
    """Return whether this process created ``path`` or one of its ancestors."""
    while path and path not in _made:
        path = path.rpartition("/")[0]
    return bool(path)


class Storage:
    """A wrapper around the Hadoop ``FileSystem`` for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
        entries = (
            self._files.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def create(self, folder: str) -> None:
        if not self.exists(folder):
            self._files.mkdirs(self._path(folder))

    def new_name(self, prefix: str) -> str:
        """Generate a unique folder path and register it as deletable by this process."""
        _made.add(folder := f"{prefix}-{uuid.uuid4().hex}")
        return folder

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Could not rename {source} to {target}")
        _made.discard(target)
        if source in _made:
            _made.remove(source)
            _made.add(target)

    def remove(self, folder: str) -> None:
        """Recursively delete a folder created by this process."""
        if not is_own(folder):
            raise PermissionError(f"{folder} was not made by this run")
        self._files.delete(self._path(folder), True)
        _made.discard(folder)

    @contextmanager
    def pending(self, parent: str) -> Iterator[str]:
        """Yield a hidden staging path, which is deleted on exit unless it has been renamed."""
        staging_dir = self.new_name(f"{parent}/_pending")
        try:
            yield staging_dir
        finally:
            if staging_dir in _made:
                self.remove(staging_dir)

    @contextmanager
    def replacing(self, parent: str, old: Iterable[str], new: str) -> Iterator[str]:
        """Yield a staging path that replaces the ``old`` folders under the name ``new`` on exit.

        All names are relative to ``parent``. A single rename commits the change, after which
        ``settle`` can recover from any interruption. Old and new rows are never visible together.
        """
        with self.pending(parent) as staging_dir:
            yield staging_dir
            with closing(
                self._files.create(self._path(f"{staging_dir}/{_JOURNAL}"))
            ) as journal:
                journal.write("\n".join([new, *old]).encode())
            self.rename(staging_dir, f"{parent}/{_NEXT}")
        self.settle(parent)

    def settle(self, parent: str) -> None:
        """Complete a committed replacement, if there is one."""
        committed_dir = f"{parent}/{_NEXT}"
        if not self.exists(committed_dir):
            return
        with closing(
            self._files.open(self._path(f"{committed_dir}/{_JOURNAL}"))
        ) as journal:
            new, *old = journal.readAllBytes().decode().split("\n")
        for name in old:
            if self.exists(f"{parent}/{name}"):
                self._retire(parent, name)
        self.rename(committed_dir, f"{parent}/{new}")

    def _retire(self, parent: str, name: str) -> None:
        if is_own(f"{parent}/{name}"):
            self.remove(f"{parent}/{name}")
            return
        archive_path = (
            f"{parent}/{SUPERSEDED}/{name.replace('/', '-')}-{uuid.uuid4().hex}"
        )
        self.create(f"{parent}/{SUPERSEDED}")
        self.rename(f"{parent}/{name}", archive_path)
        log.warning(
            "An earlier run wrote %s. It is no longer read, and is kept as %s",
            name,
            archive_path,
        )
