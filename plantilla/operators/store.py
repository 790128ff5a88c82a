"""A folder of warehouse tables with an append-only manifest of commits.

Every commit writes a new folder, ``<table>/commit=<id>``, which readers see once the manifest rows
appended after the write name it.  Nothing is ever overwritten or deleted, so a stopped job leaves
at most an unreferenced folder behind, and a rerun resumes from the manifest.

A table can be kept in numbered parts, such as the years of its facts or buckets of its key.  A commit may then replace some parts only.  Which rows of a folder still count follows from
the later commits, as a condition on partition columns, so Spark skips the files of all others.

The manifest is itself a Parquet table with one small file per commit.  It records which runs each
table has seen and the highest surrogate key given out, so neither needs a look at the data.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from plantilla.operators.tables import spread
from plantilla.session import new_shared_path

MANIFEST_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("kind", StringType()),  # 'replace', 'append', 'merge' or 'batch'
        StructField("path", StringType()),
        StructField("run_ts", TimestampNTZType()),
        StructField("rows_added", LongType()),
        StructField("rows_closed", LongType()),
        StructField("committed_at", TimestampNTZType()),
        StructField("number", LongType()),  # order of the commits, whatever the clock says
        StructField("parts", ArrayType(IntegerType())),  # parts that a replace is limited to
        StructField("merged", ArrayType(StringType())),  # folders whose rows a merge took over
        StructField("top_key", LongType()),
    ]
)

# A table with more folders than this gets the smaller half of them merged.
MOST_FOLDERS = 16
BUCKETS = 32


def bucket(key: list[str]) -> Column:
    """The part of a table that a record key belongs to."""
    return F.pmod(F.xxhash64(*key), F.lit(BUCKETS)).cast("int")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"
        self._cache: list | None = None
        self._pending: list[Row] = []

    # -- manifest -----------------------------------------------------------
    def commits(self, table: str | None = None) -> list:
        if self._cache is None:
            try:
                rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path).collect()
            except Exception as exc:  # no commit yet
                if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                    rows = []
                else:
                    raise
            self._cache = sorted(rows, key=lambda r: r.number)
        return [r for r in self._cache if r.table_name == table] if table else self._cache

    def record(
        self, table: str, kind: str, path: str | None, run_ts, added: int, closed: int,
        parts: list[int] | None = None, merged: list[str] | None = None, top_key: int | None = None,
    ) -> None:
        """Stage a manifest row; it becomes visible to other readers at ``commit``.

        Staged rows are already visible to this store object, so later steps
        of the same run read the versions earlier steps wrote.
        """
        number = max((r.number for r in self.commits()), default=0) + 1
        row = (table, kind, path, run_ts, int(added), int(closed), dt.datetime.now(), number, parts, merged, top_key)
        self._pending.append(Row(**dict(zip(MANIFEST_SCHEMA.fieldNames(), row))))
        self.commits().append(self._pending[-1])

    def commit(self) -> None:
        """Append all staged rows to the manifest as one file (one atomic commit)."""
        if not self._pending:
            return
        rows = [tuple(r) for r in self._pending]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.manifest_path
        )
        self._pending = []

    def mark_batch(self, batch_id: int) -> None:
        """Record a finished stream micro-batch and commit what it staged."""
        self.record("_batch", "batch", None, None, batch_id, 0)
        self.commit()

    def finished_batches(self) -> set:
        return {r.rows_added for r in self.commits() if r.kind == "batch"}

    def finished_runs(self, table: str) -> set:
        """Runs that ``table`` has seen, whatever other tables have."""
        return {r.run_ts for r in self.commits(table) if r.run_ts is not None}

    def top_key(self, table: str) -> int:
        """Highest surrogate key given out for ``table``, 0 before the first."""
        return max((r.top_key for r in self.commits(table) if r.top_key is not None), default=0)

    # -- writing ------------------------------------------------------------
    def write(self, table: str, df: DataFrame, by: Column | None = None, file: Column | None = None, tasks: int | None = None) -> str:
        """Write ``df`` to a new folder, in parts if ``by`` gives the number of each row's part.

        ``file`` numbers the files of a part, for tables that shall have no more of them.  With ``tasks``, so
        many tasks write the rows from where they are, each one file per part, and nothing is shuffled.

        Nobody sees the folder before ``record`` names it.  Rows of one part are brought together, and
        large parts split again, so that files are few and no task writes a whole hot part.
        """
        path = f"{self.root}/{table}/commit=c{uuid.uuid4().hex}"
        if file is not None:
            numbered = df.withColumns({"part": by, "_file": file})
            spread(numbered, ["part", "_file"]).drop("_file").write.partitionBy("part").parquet(path)
        elif tasks is not None:
            df.withColumn("part", by).coalesce(tasks).write.partitionBy("part").parquet(path)
        elif by is not None:
            df.withColumn("part", by).hint("rebalance", "part").write.partitionBy("part").parquet(path)
        else:
            df.write.parquet(path)
        return path

    def replace(
        self, table: str, df: DataFrame, run_ts=None, added: int = 0, closed: int = 0, commit: bool | None = None,
        by: Column | None = None, parts: list[int] | None = None, top_key: int | None = None,
    ) -> str:
        """Write ``df`` as the next version of ``table``, or of some ``parts`` of it, and switch readers to it."""
        path = self.write(table, df, by)
        self.record(table, "replace", path, run_ts, added, closed, parts=parts, top_key=top_key)
        if commit or (commit is None and run_ts is None):
            self.commit()
        return path

    def append(
        self, table: str, df: DataFrame, run_ts=None, added: int = 0, commit: bool | None = None,
        by: Column | None = None, top_key: int | None = None,
    ) -> str:
        path = self.write(table, df, by)
        self.record(table, "append", path, run_ts, added, 0, top_key=top_key)
        if commit or (commit is None and run_ts is None):
            self.commit()
        return path

    def replace_partitioned(self, table: str, df: DataFrame, column: str) -> str:
        """Write ``df``, partitioned by ``column``, as the next whole version of ``table`` and commit it."""
        path = f"{self.root}/{table}/{uuid.uuid4().hex}"
        df.write.partitionBy(column).parquet(path)
        self.record(table, "replace", path, None, 0, 0)
        self.commit()
        return path

    def merge_small(self, table: str, schema: StructType, by: Column | None = None) -> None:
        """Keep reads cheap after many small commits: stage a merge of the smaller half of the folders.

        A row is merged again only when its folder is among the smaller ones once more, so the work
        for each grows with the logarithm of the table.
        """
        live = self.folders(table)
        if len(live) <= MOST_FOLDERS:
            return
        sizes = {r["commit"]: r["count"] for r in self._read(table, schema, live).groupBy("commit").count().collect()}
        smaller = sorted(live, key=lambda path: sizes.get(path.rsplit("=", 1)[1], 0))[: len(live) // 2]
        rows = self._read(table, schema, {path: live[path] for path in smaller})
        path = self.write(table, rows.select(schema.fieldNames()), by)
        self.record(table, "merge", path, None, 0, 0, merged=smaller)

    # -- reading ------------------------------------------------------------
    def exists(self, table: str) -> bool:
        return bool(self.commits(table))

    def folders(self, table: str) -> dict[str, set[int]]:
        """Folders that hold rows of ``table``, each with the parts that later commits replaced."""
        live: dict[str, set[int]] = {}
        for r in self.commits(table):
            if r.path is None:
                continue
            if r.kind == "replace" and r.parts is None:
                live = {}
            for path in live if r.kind == "replace" else ():
                live[path] |= set(r.parts)
            for path in r.merged or ():
                live.pop(path)
            live[r.path] = set()
        return live

    def _read(self, table: str, schema: StructType, live: dict[str, set[int]]) -> DataFrame:
        # The part is declared, as empty folders don't show that they have parts.
        schema = StructType([*schema.fields, StructField("part", IntegerType())])
        frame = self.spark.read.option("basePath", f"{self.root}/{table}").schema(schema).parquet(*live)
        gone = [(path, parts) for path, parts in live.items() if parts]
        if gone:
            replaced = [(F.col("commit") == path.rsplit("=", 1)[1]) & F.col("part").isin(sorted(parts)) for path, parts in gone]
            frame = frame.filter(~reduce(Column.__or__, replaced))
        return frame

    def read(self, table: str, schema: StructType, parts: list[int] | None = None) -> DataFrame:
        """Current contents of ``table``, or of some ``parts`` of it; an empty typed frame before the first commit."""
        live = self.folders(table)
        if not live:
            return self.spark.createDataFrame([], schema)
        frame = self._read(table, schema, live)
        if parts is not None:
            frame = frame.filter(F.col("part").isin(parts))
        return frame.select(schema.fieldNames())

    def report(self, tables: tuple[str, ...]) -> DataFrame:
        """Rows added and closed per run and table, from the committed manifest."""
        return (
            self.spark.read.schema(MANIFEST_SCHEMA)
            .parquet(self.manifest_path)
            .filter(F.col("table_name").isin(*tables) & F.col("run_ts").isNotNull())
            .select("run_ts", "table_name", "rows_added", "rows_closed")
        )


def fresh_store_root(spark: SparkSession, name: str) -> str:
    """A new folder for a warehouse under the session's shared checkpoint folder."""
    return new_shared_path(spark, name)
