"""Versioned table store with atomic multi-table commits.

Each save writes every table to a new folder ``<root>/tables/<name>/<commit>``; only
when all of them are complete is one manifest record per table appended to
``<root>/_manifest``. Readers resolve a name through the manifest, so a failed or
interrupted save never hides or damages the previous version, and a job never
overwrites a path that its own plan is reading.

A commit either replaces a table (a full new version) or appends a part to it; a
table reads as its last full version plus the parts appended since (delivery logs
are only ever appended; the sales history is replaced by full loads and appended to
by incremental loads). Old versions are left in place; their retention is an operations choice.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starmart.sources.dialect import CLEAN_CSV_OPTIONS

# Writer and reader options per stored format.
FORMAT_OPTIONS = {"csv": CLEAN_CSV_OPTIONS, "parquet": {"compression": "zstd"}}
# Tables stored in one folder per value of a column. Their commits are partitions too.
PARTITIONED = {"rechazos": "motivo"}

MANIFEST_SCHEMA = "commit STRING, name STRING, path STRING, format STRING, kind STRING, committed_at TIMESTAMP"


class Warehouse:
    """Named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._entries: list[dict] | None = None
        # Jobs of one warehouse may commit from several threads.
        self._lock = threading.Lock()

    # -- manifest ---------------------------------------------------------
    def _manifest(self) -> list[dict]:
        with self._lock:
            if self._entries is None:
                try:
                    rows = self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.root}/_manifest").collect()
                except AnalysisException:
                    rows = []
                self._entries = sorted((r.asDict() for r in rows), key=lambda e: e["commit"])
            return list(self._entries)

    def refresh(self) -> None:
        with self._lock:
            self._entries = None

    def names(self) -> list[str]:
        return sorted({e["name"] for e in self._manifest()})

    def has(self, name: str) -> bool:
        return any(e["name"] == name for e in self._manifest())

    def _current(self, name: str) -> list[dict]:
        entries = [e for e in self._manifest() if e["name"] == name]
        # The current table is its last full version plus every part appended after it.
        last_full = max((i for i, e in enumerate(entries) if e["kind"] == "replace"), default=0)
        return entries[last_full:]

    # -- read -------------------------------------------------------------
    def table(self, name: str, schema: str | None = None, since: str = "") -> DataFrame:
        """The current table, or its parts from commit ``since`` on.

        ``schema`` is needed where all its parts may be empty and partitioned.
        """
        entries = [e for e in self._current(name) if e["commit"] >= since]
        if not entries:
            raise KeyError(f"no committed table {name!r} under {self.root}")
        fmt = entries[-1]["format"]
        reader = self.spark.read.format(fmt).options(**FORMAT_OPTIONS.get(fmt, {}))
        if fmt == "csv":
            reader = reader.option("inferSchema", "false").option("mode", "PERMISSIVE")
        if name in PARTITIONED:
            reader = reader.option("basePath", f"{self.root}/tables/{name}")
        if schema is not None and fmt == "parquet":
            reader = reader.schema(schema)
        return reader.load([e["path"] for e in entries])

    def added_since(self, name: str, commit: str) -> DataFrame | None:
        """What was appended to a table after ``commit``; None where the table was replaced after it."""
        entries = self._current(name)
        if entries[0]["commit"] > commit:
            return None
        later = [e["commit"] for e in entries if e["commit"] > commit]
        return self.table(name, since=later[0]) if later else self.table(name).limit(0)

    # -- write ------------------------------------------------------------
    def commit(
        self,
        replace: dict[str, DataFrame] | None = None,
        append: dict[str, DataFrame] | None = None,
        fmt: str = "parquet",
        before_publish: Callable[[], None] | None = None,
    ) -> str:
        """Write all given tables, then publish them together in one manifest append.

        ``before_publish`` runs after the data is written and before it is published
        (a hook for checks, or to simulate a crash in tests).
        """
        commit = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        records = []
        for kind, tables in (("replace", replace or {}), ("append", append or {})):
            for name, df in tables.items():
                path = f"{self.root}/tables/{name}/{'commit=' if name in PARTITIONED else ''}{commit}"
                writer = df.write.mode("errorifexists").format(fmt).options(**FORMAT_OPTIONS.get(fmt, {}))
                if name in PARTITIONED:
                    writer = writer.partitionBy(PARTITIONED[name])
                writer.save(path)
                records.append((commit, name, path, fmt, kind, now))
        if before_publish is not None:
            before_publish()
        if records:
            manifest = self.spark.createDataFrame(records, MANIFEST_SCHEMA)
            with self._lock:
                manifest.coalesce(1).write.mode("append").json(f"{self.root}/_manifest")
                if self._entries is not None:
                    cols = ["commit", "name", "path", "format", "kind", "committed_at"]
                    self._entries.extend(dict(zip(cols, r)) for r in records)
                    self._entries.sort(key=lambda e: e["commit"])
        return commit

    def share(self, names: Sequence[str], source: Warehouse) -> None:
        """Replace tables here by what ``source`` holds under their names now, in one step and without copying rows."""
        commit = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        parts = [(i, e) for name in names for i, e in enumerate(source._current(name))]
        first = [dict(e, kind="append" if i else "replace", commit=f"{commit}-{i:06d}") for i, e in parts]
        records = [tuple(e[c] for c in ("commit", "name", "path", "format", "kind", "committed_at")) for e in first]
        self.spark.createDataFrame(records, MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/_manifest")
        self.refresh()

    def version(self, name: str) -> str:
        """The commit that last changed a table."""
        return self._current(name)[-1]["commit"]

    def compact(self, name: str) -> None:
        """Rewrite a table's full version and appended parts as one new full version.

        Tables that grow by appends (history, delivery log) gain a small part per
        step; compaction writes them together to a new folder and publishes it, so
        readers never see a partial table and nothing is deleted.
        """
        entries = self._current(name)
        if len(entries) > 1:
            self.commit(replace={name: self.table(name)}, fmt=entries[-1]["format"])

    def save(self, name: str, df: DataFrame, fmt: str = "parquet") -> DataFrame:
        """Replace one table and return it as read back from the store."""
        self.commit(replace={name: df}, fmt=fmt)
        return self.table(name)


def read_or_empty(wh: Warehouse, name: str, schema: str) -> DataFrame:
    """The committed table, or an empty frame of ``schema`` when none was committed."""
    if wh.has(name):
        return wh.table(name, schema)
    return wh.spark.createDataFrame([], schema)
