"""A folder of Parquet tables whose changes become visible together.

Parquet has no transactions, so each table is a list of immutable segment
folders, and a numbered commit record names the segments of every table.
Readers see only committed segments; a failed job leaves unnamed folders
that nobody reads. A replace writes a new segment and drops the old ones
from the next commit; an append adds a segment under its run or batch id.
Every attempt writes a folder of its own, so nothing committed is ever
overwritten, and a run that is committed already writes nothing when it is
repeated. One writer at a time is assumed. The segments of one commit are written
by concurrent Spark jobs (``parallel`` threads), since they are independent.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Marks a segment that is a table outside the store's folder.
OUTSIDE = "outside:"


def run_of(segment: str) -> str:
    """The run that wrote a segment; empty for one that replaced or joined others."""
    return "" if segment.startswith(OUTSIDE) else segment.rpartition(".")[0]


class TableStore:
    def __init__(self, spark: SparkSession, root: str, parallel: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parallel = max(1, parallel)
        self._written: set[str] = set()
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- commit records -------------------------------------------------
    def _commit_dir(self) -> str:
        return f"{self.root}/_commits"

    def _commits(self) -> list[int]:
        path = self._Path(self._commit_dir())
        if not self._fs.exists(path):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(path)]
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def last_commit(self) -> int:
        """Number of the latest commit, 0 for an empty store."""
        return (self._commits() or [0])[-1]

    def state(self) -> dict[str, list[str]]:
        """Committed segments per table."""
        seqs = self._commits()
        if not seqs:
            return {}
        stream = self._fs.open(self._Path(f"{self._commit_dir()}/{seqs[-1]:012d}.json"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(lines))["tables"]

    def commit(self, tables: Mapping[str, list[str]]) -> int:
        """Publish new segment lists for the given tables, keeping the others."""
        current = self.state()
        current.update({k: list(v) for k, v in tables.items()})
        seq = (self._commits() or [0])[-1] + 1
        tmp = self._Path(f"{self._commit_dir()}/.{seq:012d}-{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps({"seq": seq, "tables": current}, sort_keys=True), "utf-8"))
        finally:
            out.close()
        final = self._Path(f"{self._commit_dir()}/{seq:012d}.json")
        if not self._fs.rename(tmp, final):
            raise RuntimeError(f"commit {seq} lost a race with another writer")
        return seq

    # -- segments -------------------------------------------------------
    def segment_path(self, table: str, segment: str) -> str:
        return segment[len(OUTSIDE):] if segment.startswith(OUTSIDE) else f"{self.root}/{table}/{segment}"

    def write_segment(self, table: str, df: DataFrame, run: str = "") -> str:
        """Write ``df`` as a new segment of ``run`` and return the segment's id."""
        segment = f"{run}.{uuid.uuid4().hex}"
        self._written.add(segment)
        df.write.parquet(self.segment_path(table, segment))
        return segment

    def write_parts(self, table: str, df: DataFrame, column: str) -> list[str]:
        """Write ``df`` as one new segment for each value of ``column``."""
        folder = uuid.uuid4().hex
        df.write.partitionBy(column).parquet(self.segment_path(table, folder))
        found = self._fs.listStatus(self._Path(self.segment_path(table, folder)))
        return sorted(f"{folder}/{f.getPath().getName()}" for f in found if f.isDirectory())

    def holds(self, path: str) -> bool:
        """Whether a file or folder exists on the store's file system."""
        return self._fs.exists(self._Path(path))

    def discard(self, table: str, segment: str) -> None:
        """Delete a segment that this object has written and not committed."""
        if segment not in self._written or segment in self.segments(table):
            raise ValueError(f"segment {segment} of {table} is not this run's own, or is committed")
        self._fs.delete(self._Path(self.segment_path(table, segment)), True)

    def segments(self, table: str) -> list[str]:
        return self.state().get(table, [])

    def committed(self, table: str, run: str) -> str | None:
        """The committed segment of a run, or None."""
        return next((s for s in self.segments(table) if run_of(s) == run), None)

    def read(self, table: str, schema: StructType | str | None = None, exclude: str | None = None,
             only: str | None = None) -> DataFrame:
        """The committed rows of ``table``; empty with ``schema`` when it has none.

        ``exclude`` leaves out one run, so a retried run or batch sees only
        what earlier runs committed; ``only`` reads the rows of one run.
        """
        segs = [s for s in self.segments(table) if (exclude is None or run_of(s) != exclude) and (only is None or run_of(s) == only)]
        return self.read_segments(table, segs, schema)

    def read_segments(self, table: str, segments: list[str], schema: StructType | str | None = None) -> DataFrame:
        """The rows of given segments, committed or not; empty with ``schema`` when there are none."""
        if not segments:
            if schema is None:
                raise KeyError(f"table {table} has no rows and no schema was given")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*[self.segment_path(table, s) for s in segments])

    def exists(self, table: str) -> bool:
        return table in self.state()

    def write_segments(self, tables: Mapping[str, DataFrame], run: str = "") -> dict[str, str]:
        """Write one segment per table, as concurrent jobs; returns the segment id per table."""
        if len(tables) <= 1 or self.parallel == 1:
            return {name: self.write_segment(name, df, run) for name, df in tables.items()}
        with ThreadPoolExecutor(max_workers=min(self.parallel, len(tables))) as pool:
            futures = {name: pool.submit(self.write_segment, name, df, run) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write each frame as the table's only segment, then switch all of them in one commit."""
        written = self.write_segments(tables)
        self.commit({name: [seg] for name, seg in written.items()})
        return written

    def add(self, written: Mapping[str, str]) -> None:
        """Commit written segments behind those that their tables have."""
        state = self.state()
        self.commit({name: [*state.get(name, []), segment] for name, segment in written.items()})

    def append(self, tables: Mapping[str, DataFrame], run: str) -> bool:
        """Add one segment per table under a run or batch id, together; False if the run is committed already."""
        if any(self.committed(name, run) for name in tables):
            return False
        self.add(self.write_segments(tables, run))
        return True

    def fold(self, *tables: str) -> None:
        """Join the segments of finished runs into one per table, so that small files don't pile up.

        The latest run keeps its own segment, as it may be repeated.
        Segments that were joined before are left alone.
        """
        state, folded = self.state(), {}
        for table in tables:
            runs = [s for s in state.get(table, []) if run_of(s)][:-1]
            if len(runs) > 1:
                rows = self.spark.read.parquet(*[self.segment_path(table, s) for s in runs])
                rest = [s for s in state[table] if s not in runs]
                folded[table] = [self.write_segment(table, rows), *rest]
        if folded:
            self.commit(folded)
