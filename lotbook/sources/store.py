"""A directory of tables updated together in versioned, atomic transactions.

A transaction (``Store.step``) writes data to new directories, then commits by adding a small manifest that lists each
table's directories. Files are never overwritten. An aborted transaction leaves orphaned directories. Concurrency is
optimistic: if two writers start from the same version, the second to commit fails.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from lotbook import folders


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. The transaction had no effect and can be retried."""


@dataclass
class Commit:
    """Store state at ``version``: each table's directories, oldest first, and each stream's last batch ID."""

    version: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)


class Store:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._seen = Commit()
        self._draft: Commit | None = None

    def commit(self, version: int | None = None) -> Commit:
        """Return the commit at ``version``. Defaults to the latest, or to the base commit inside a transaction."""
        if version is not None:
            return (
                Commit(**json.loads(folders.read(self.spark, self._file(version))))
                if version
                else Commit()
            )
        if (
            self._draft is None
            and (latest_version := self._newest_version()) != self._seen.version
        ):
            self._seen = self.commit(latest_version)
        return self._seen

    @contextmanager
    def step(self) -> Iterator[Commit]:
        """Run the block as an atomic transaction. Reads do not see its writes. Nested calls join the outer one."""
        if self._draft is not None:
            yield self._draft
            return
        base = self.commit()
        self._draft = draft = deepcopy(base)
        draft.version += 1
        try:
            yield draft
        finally:
            self._draft = None
        if (draft.tables, draft.last_batches) != (base.tables, base.last_batches):
            try:
                folders.write_new(
                    self.spark,
                    self._file(draft.version),
                    json.dumps(asdict(draft)).encode(),
                )
            except FileExistsError as error:
                raise ConcurrentWriteError(
                    f"Another writer has made version {draft.version} of {self.path}."
                ) from error

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, which relies on versions being contiguous."""
        version, stride = self._seen.version, 1
        while stride:
            if folders.exists(self.spark, self._file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version

    def _file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:012d}.json"
