"""Versioned table storage with atomic, idempotent commits, so jobs are safe to stop, restart or rerun.

Data is written to new Parquet folders and only becomes visible once a commit file references it.
Nothing is overwritten or deleted, so readers see the last committed snapshot even if a writer fails,
and earlier snapshots stay readable. Each folder supports one writer at a time.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomill.errors import OutputExistsError, UnfinishedOutputError
from bibliomill.session import run_concurrently, create_small_dataframe
from bibliomill.sources.filesystem import Location

MAX_PARTS = 32


class CommitLog:
    """A log of committed steps under ``root``, with one file per version recording where its data is stored.

    Before committing, a step writes a claim file that maps its name to its version. The latest version
    is found by exponential search, so looking up a step reads only a few files even in a long log.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._folder = Location(spark, root) / "_commits"
        self._length = 0
        if len(self) and not self.has(self._entry(1)["step"]):
            # Claims are only an index, so rebuild them if missing. Version 1 goes last to mark completion.
            for version in range(len(self), 0, -1):
                self._claim(self._entry(version)["step"], version)

    def __len__(self) -> int:
        stride = 1
        while stride:
            if self._file(self._length + stride).exists():
                self._length, stride = self._length + stride, stride * 2
            else:
                stride //= 2
        return self._length

    def has(self, step: str) -> bool:
        """Return whether ``step`` has been committed."""
        return self._number(step) > 0

    def note(self, step: str | None = None) -> dict | None:
        """Return the commit metadata of ``step`` (default: the latest), or None if there is no such step."""
        version = len(self) if step is None else self._number(step)
        return self._entry(version)["note"] if version else None

    def record(self, step: str, metadata: Mapping, after: int) -> None:
        """Commit ``step``. Fails if it is already committed or the log is no longer at version ``after``."""
        if self.has(step) or len(self) != after:
            raise OutputExistsError(
                f"Another run has written to {self._folder.path} meanwhile."
            )
        self._claim(step, after + 1)
        self._file(after + 1).create_text(json.dumps({"step": step, "note": metadata}))

    def _number(self, step: str) -> int:
        """Return the commit version of ``step``, or 0. Ignores stale claims from interrupted attempts."""
        claims = (int(name) for name in self._claims(step).names() if name.isdigit())
        return next(
            (
                version
                for version in claims
                if version <= len(self) and self._entry(version)["step"] == step
            ),
            0,
        )

    def _claim(self, step: str, version: int) -> None:
        if not (claim := self._claims(step) / str(version)).exists():
            claim.create_text("")

    def _claims(self, step: str) -> Location:
        return self._folder / f"steps/{hashlib.sha256(step.encode()).hexdigest()}"

    def _entry(self, version: int) -> dict:
        return json.loads(self._file(version).read_text())

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:08d}.json"


def unique_folder_name(prefix: str) -> str:
    """Return a folder name with a random suffix to avoid collisions with earlier attempts."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Table:
    """A stored table to which each batch appends a part.

    ``merge`` combines the rows of several parts into the table's content, for example by summing
    counts or keeping the latest row per key. It must be associative and leave a single part unchanged.
    ``rows_per_file`` limits the file size for tables used for point lookups.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] = lambda df: df
    rows_per_file: int = 0


class Store:
    """A set of tables under one folder that each batch updates atomically.

    A batch writes only its own rows, so its cost doesn't grow with the tables. Once a table has
    ``max_parts`` parts, the next batch compacts them into one.
    """

    def __init__(self, spark: SparkSession, root: str, max_parts: int = MAX_PARTS):
        self._spark = spark
        self._root = root
        self._max_parts = max_parts
        self._log = CommitLog(spark, root)

    def has(self, batch: str) -> bool:
        """Return whether ``batch`` has been committed."""
        return self._log.has(batch)

    def require(self, batch: str) -> None:
        """Raise ``UnfinishedOutputError`` unless ``batch`` has been committed."""
        if not self.has(batch):
            raise UnfinishedOutputError(f"{self._root} holds no batch {batch!r}.")

    def batch_count(self) -> int:
        """Return the number of committed batches."""
        return len(self._log)

    def read(self, table: Table, as_of: str | None = None) -> DataFrame:
        """Read the latest snapshot of ``table``, or the snapshot committed by batch ``as_of``."""
        parts = self._parts(as_of).get(table.name, [])
        df = self._scan(table, parts)
        return table.merge(df) if len(parts) > 1 else df

    def read_unmerged(self, table: Table) -> DataFrame:
        """Read all current parts without merging, so the caller can filter them first."""
        return self._scan(table, self._parts().get(table.name, []))

    def read_since(self, table: Table, batch: str) -> DataFrame:
        """Read the unmerged rows of the parts added (``sign`` 1) or removed (``sign`` -1) since ``batch``."""
        previous_parts, current_parts = (
            self._parts(as_of).get(table.name, []) for as_of in (batch, None)
        )
        added_df = self._scan(
            table, [part for part in current_parts if part not in previous_parts]
        )
        removed_df = self._scan(
            table, [part for part in previous_parts if part not in current_parts]
        )
        return added_df.withColumn("sign", F.lit(1)).union(
            removed_df.withColumn("sign", F.lit(-1))
        )

    def directory(self, table: Table, key: str) -> DataFrame:
        """Return a ``(key, file)`` index with paths relative to the store root. Only the key column is read."""
        relative_path = F.substring_index(F.input_file_name(), "/", -3)
        return self.read_unmerged(table).select(key, relative_path.alias("file"))

    def read_files(self, table: Table, file_index: DataFrame) -> DataFrame:
        """Read only the files listed in ``file_index``, a subset of the rows from :meth:`directory`."""
        return self._scan(
            table, [file for (file,) in file_index.select("file").distinct().collect()]
        )

    def commit(
        self,
        batch: str,
        append: Mapping[Table, DataFrame] | None = None,
        replace: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        """Atomically append to some tables and replace others. A no-op if ``batch`` is already committed."""
        base_version = self.batch_count()
        if self.has(batch):
            return
        parts = self._parts()
        writers = []
        for table, df in {**(append or {}), **(replace or {})}.items():
            retained_parts = (
                [] if table in (replace or {}) else parts.get(table.name, [])
            )
            if len(retained_parts) >= self._max_parts:
                df = table.merge(df.unionByName(self._scan(table, retained_parts)))
                retained_parts = []
            new_part = f"{table.name}/{unique_folder_name('part')}"
            parts[table.name] = [*retained_parts, new_part]
            options = {
                "path": f"{self._root}/{new_part}",
                "maxRecordsPerFile": table.rows_per_file,
            }
            writers.append(df.write.format("parquet").options(**options))
        run_concurrently(self._spark, lambda writer: writer.save(), writers)
        self._log.record(batch, parts, after=base_version)

    def compact(self, table: Table) -> None:
        """Compact the parts of ``table`` into one, so reads need no merge."""
        self.commit(unique_folder_name("compact"), replace={table: self.read(table)})

    def _parts(self, as_of: str | None = None) -> dict[str, list[str]]:
        if as_of is not None:
            self.require(as_of)
        return self._log.note(as_of) or {}

    def _scan(self, table: Table, parts: list[str]) -> DataFrame:
        if not parts:
            return create_small_dataframe(self._spark, [], table.schema)
        return self._spark.read.schema(table.schema).parquet(
            *(f"{self._root}/{part}" for part in parts)
        )
