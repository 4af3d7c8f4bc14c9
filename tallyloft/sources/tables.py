"""A folder of published tables with atomic, restart-safe writes.

Parquet folders have no transactions, so every write goes to a fresh version
folder, is optionally validated by reading it back, and only counts once a
``_PUBLISHED`` marker is created next to the data. The marker holds the
version's tag: which delivery its rows come from. Readers always take the
newest published version; a write that dies half-way, or fails validation,
leaves an unpublished folder that nobody reads. Nothing is ever overwritten
in place, so a rerun can never see half a table.

Append-only logs (used by the streaming loads) hold one committed part per
batch id; a replayed batch whose part is already committed is skipped.

The store never deletes what earlier runs wrote; it removes only scratch
folders and versions it created itself in the same run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "v="
_PART_PREFIX = "batch="
_MARKER = "_PUBLISHED"


class TableStore:
    """Versioned Parquet tables under one root folder (a warehouse namespace)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._made_this_run: list[str] = []
        self._published_this_run: list[str] = []

    # -- file system helpers -------------------------------------------------
    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def _exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def _children(self, p: str) -> list[str]:
        if not self._exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs(p).listStatus(self._path(p)))

    def _committed(self, p: str) -> bool:
        return self._exists(f"{p}/{_MARKER}")

    def _mark(self, p: str, tag: str = "") -> None:
        out = self._fs(p).create(self._path(f"{p}/{_MARKER}"), False)
        out.write(bytearray(tag, "utf-8"))
        out.close()

    def create_namespace(self) -> str:
        if not self._exists(self.root):
            self._fs(self.root).mkdirs(self._path(self.root))
        return self.root

    # -- versioned tables ------------------------------------------------------
    def _versions(self, name: str) -> list[str]:
        return [c for c in self._children(f"{self.root}/{name}") if c.startswith(_VERSION_PREFIX)]

    def current_path(self, name: str) -> str | None:
        """Folder of the newest committed version of ``name``, if any."""
        for v in reversed(self._versions(name)):
            p = f"{self.root}/{name}/{v}"
            if self._committed(p):
                return p
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        p = self.current_path(name)
        if p is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(p)

    def tag(self, name: str) -> str | None:
        """The tag of the newest published version, or None if there is none."""
        p = self.current_path(name)
        if p is None:
            return None
        marker = self._fs(p).open(self._path(f"{p}/{_MARKER}"))
        try:
            return bytes(marker.readAllBytes()).decode("utf-8")
        finally:
            marker.close()

    def _write_version(self, name: str, df: DataFrame, sort_by: Sequence[str] | None,
                       validate: Callable[[DataFrame], None] | None) -> str:
        versions = self._versions(name)
        seq = 1 + max((int(v[len(_VERSION_PREFIX):].split("-")[0]) for v in versions), default=0)
        p = f"{self.root}/{name}/{_VERSION_PREFIX}{seq:06d}-{uuid.uuid4().hex[:8]}"
        (df.orderBy(*sort_by) if sort_by else df).write.mode("errorifexists").parquet(p)
        if validate is not None:
            validate(self.spark.read.parquet(p))
        return p

    def publish(self, name: str, df: DataFrame, sort_by: Sequence[str] | None = None,
                validate: Callable[[DataFrame], None] | None = None, tag: str | None = None) -> str:
        """Write ``df`` as the next version of ``name``; visible only once published.

        ``validate`` receives the written rows (read back from storage, so
        checks do not recompute the lineage) and raises to refuse publishing.
        Without a ``tag``, the version keeps that of the one before it.
        """
        keep = self.tag(name) or "" if tag is None else tag
        p = self._write_version(name, df, sort_by, validate)
        self._mark(p, keep)
        self._published_this_run.append(p)
        return p

    def withdraw(self, p: str) -> None:
        """Delete a version that this store published itself; any other folder is refused."""
        self._published_this_run.remove(p)
        self._fs(p).delete(self._path(p), True)

    def publish_together(self, tables: dict[str, DataFrame], sort_by: dict[str, Sequence[str]] | None = None,
                         validate: dict[str, Callable[[DataFrame], None]] | None = None) -> None:
        """Publish new versions of several tables, none before all are written and valid.

        Tables become visible one right after the other, in the given order;
        each keeps the tag of its version before.
        """
        written = {name: (self._write_version(name, df, (sort_by or {}).get(name), (validate or {}).get(name)),
                          self.tag(name) or "") for name, df in tables.items()}
        for p, tag in written.values():
            self._mark(p, tag)

    # -- append-only logs -----------------------------------------------------
    def _parts(self, name: str) -> dict[int, str]:
        found: dict[int, str] = {}
        base = f"{self.root}/{name}"
        for c in self._children(base):
            if c.startswith(_PART_PREFIX) and self._committed(f"{base}/{c}"):
                bid = int(c[len(_PART_PREFIX):].split("-")[0])
                found.setdefault(bid, f"{base}/{c}")
        return found

    def has_part(self, name: str, batch_id: int) -> bool:
        return batch_id in self._parts(name)

    def next_batch(self, name: str) -> int:
        """The batch id after the last one committed to the log."""
        return max(self._parts(name), default=-1) + 1

    def append_part(self, name: str, batch_id: int, df: DataFrame) -> bool:
        """Append one batch's rows; returns False if that batch is already committed."""
        if self.has_part(name, batch_id):
            return False
        p = f"{self.root}/{name}/{_PART_PREFIX}{batch_id:09d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(p)
        self._mark(p)
        return True

    def read_log(self, name: str, schema, before: int | None = None) -> DataFrame:
        """All committed parts (optionally only batches before ``before``)."""
        parts = [p for b, p in sorted(self._parts(name).items()) if before is None or b < before]
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*parts)

    # -- scratch -----------------------------------------------------------------
    def scratch(self, label: str) -> str:
        """A new scratch folder path for this run; :meth:`clean_scratch` removes it."""
        p = f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        self._made_this_run.append(p)
        return p

    def stage(self, label: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new scratch folder and return it read back.

        Later steps that read the result more than once share one computation,
        and the lineage is cut there.
        """
        path = self.scratch(label)
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def clean_scratch(self) -> None:
        for p in self._made_this_run:
            if self._exists(p):
                self._fs(p).delete(self._path(p), True)
        self._made_this_run.clear()
