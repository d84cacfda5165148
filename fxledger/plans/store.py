"""Tables that a run changes, in one folder per run.

A run leaves the tables it starts from as they are.  It writes only the
partitions that it changes, with Spark's partitioned writer and dynamic
partition overwrite, and a table then reads as its changed partitions plus the
rest of the source.  So a change costs what its partitions cost, however the
source is laid out, and a stopped run never harms the source.

A step that is finished leaves a small mark, by which a restarted run skips it.
Steps can be repeated: one that was stopped while Spark moved its partitions
into place runs again and gives the same rows.  One writer per folder is
assumed, and a table read before a change must be read again after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxledger.functions.tasks import range_rows

PartFn = Callable[[], Column]
PART, LIVE = "_part", "_live"
MARK_SCHEMA = "at long, table string, run_id string, step string, note string"


def work_root(spark: SparkSession) -> str:
    """Shared folder the cluster names for checkpoints (spark.checkpoint.dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write tables")
    return root.rstrip("/")


def new_store_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one store under the shared checkpoint folder."""
    return f"{work_root(spark)}/fxledger/{name}-{uuid.uuid4().hex[:12]}"


def whole_table() -> Column:
    """Partition function of a table that is always written whole."""
    return F.lit("all")


def part_name(part: PartFn) -> Column:
    """Name of a row's partition, in column `_part`."""
    return F.coalesce(part().cast("string"), F.lit("none")).alias(PART)


class TableStore:
    """Tables under one folder.

    `sources` names for each table that exists already its Parquet path and the
    function that tells the partition of a row."""

    def __init__(self, spark: SparkSession, root: str, sources: Mapping[str, tuple[str, PartFn]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sources = dict(sources or {})
        self._marks: list | None = None
        self._schemas: dict[str, T.StructType] = {}

    # Finished steps -------------------------------------------------------------

    def marks(self, table: str) -> list:
        """Finished changes of a table, oldest first."""
        if self._marks is None:
            try:
                found = self.spark.read.schema(MARK_SCHEMA).json(f"{self.root}/_steps").collect()
                self._marks = sorted(map(tuple, found))
            except AnalysisException:
                self._marks = []
        return [m for m in self._marks if m[1] == table]

    def _mark(self, table: str, run_id: str | None, step: str | None, note: str | None) -> None:
        self.marks(table)
        mark = (1 + len(self._marks), table, run_id, step, note)
        self.spark.createDataFrame([mark], MARK_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/_steps")
        self._marks.append(mark)

    def done(self, table: str, run_id: str, step: str) -> bool:
        """Whether `step` of run `run_id` finished its change of the table."""
        return any(m[2:4] == (run_id, step) for m in self.marks(table))

    def note(self, table: str, run_id: str, step: str) -> str | None:
        """What the step left for a restart to know."""
        return next((m[4] for m in self.marks(table) if m[2:4] == (run_id, step)), None)

    def version(self, table: str) -> int:
        """Number of changes the table has seen."""
        return len(self.marks(table))

    def last_step(self, table: str) -> str | None:
        """Step that changed the table last."""
        return self.marks(table)[-1][3] if self.marks(table) else None

    def exists(self, table: str) -> bool:
        return bool(self.marks(table)) or table in self.sources

    # Reading ----------------------------------------------------------------------

    def _changed(self, table: str) -> DataFrame | None:
        if not self.marks(table):
            return None
        path = f"{self.root}/{table}"
        if table not in self._schemas:
            # Names of partitions may look like dates or numbers and are text all the same.
            found = self.spark.read.parquet(path).drop(PART).schema
            self._schemas[table] = T.StructType([*found, T.StructField(PART, T.StringType())])
        return self.spark.read.schema(self._schemas[table]).parquet(path)

    def read_with_part(self, table: str) -> DataFrame:
        """The table's rows with the name of their partition in `_part`."""
        if not self.exists(table):
            raise KeyError(f"table {table} does not exist in {self.root}")
        changed = self._changed(table)
        rows = None if changed is None else changed.where(LIVE).drop(LIVE)
        if table not in self.sources:
            return rows
        path, part = self.sources[table]
        source = self.spark.read.parquet(path).withColumn(PART, part_name(part))
        if changed is None:
            return source
        # Names alone, of which there are few: this reads no rows.
        names = F.broadcast(changed.select(PART).distinct())
        return source.join(names, PART, "left_anti").select(*rows.columns).unionByName(rows)

    def read(self, table: str) -> DataFrame:
        return self.read_with_part(table).drop(PART)

    def read_parts(self, table: str, parts: DataFrame) -> DataFrame:
        """Rows of the partitions that `parts` names in `_part`."""
        return self.read_with_part(table).join(F.broadcast(parts.select(PART).distinct()), PART, "left_semi").drop(PART)

    # Writing ----------------------------------------------------------------------

    def keep(self, rows: DataFrame) -> DataFrame:
        """`rows` written to a folder of their own, which no later change touches."""
        path = f"{self.root}/_kept/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def overwrite_parts(self, table: str, rows: DataFrame, part: PartFn, touched: DataFrame | Iterable[str] = (),
                        run_id: str | None = None, step: str | None = None, note: str | None = None) -> None:
        """Make `rows` the whole content of the partitions they fall in, and of
        those named in `touched`, which they may leave empty.  Other partitions stay."""
        # A partition without rows keeps one that does not count, so that it replaces the old
        # one.  So does the table itself, which then exists even when it is empty.
        empty = self.spark.createDataFrame([("-",), *([] if isinstance(touched, DataFrame) else [(t,) for t in touched])], f"{PART} string")
        if isinstance(touched, DataFrame):
            empty = empty.unionByName(touched.select(PART))
        empty = empty.distinct().withColumn(LIVE, F.lit(False))
        # Written as they come first: then their number is known, and each task of the
        # second write sorts a bounded number of them into partitions.
        live = self.keep(rows.withColumn(LIVE, F.lit(True)).withColumn(PART, part_name(part)))
        (range_rows(live.unionByName(empty, allowMissingColumns=True), live.count(), PART, F.xxhash64(*rows.columns))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(f"{self.root}/{table}"))
        self._mark(table, run_id, step, note)

    def overwrite(self, table: str, rows: DataFrame, part: PartFn = whole_table, run_id: str | None = None,
                  step: str | None = None, note: str | None = None) -> None:
        """Make `rows` the whole table."""
        if part is whole_table and not self.exists(table):
            # A first version has nothing to replace, so its rows need no sorting into partitions.
            rows.withColumn(LIVE, F.lit(True)).write.mode("overwrite").parquet(f"{self.root}/{table}/{PART}=all")
            self._mark(table, run_id, step, note)
            return
        before = self.read_with_part(table).select(PART) if self.exists(table) else ()
        self.overwrite_parts(table, rows, part, before, run_id, step, note)

    def append(self, table: str, rows: DataFrame, part: PartFn, key: list[str] | None = None,
               run_id: str | None = None, step: str | None = None) -> None:
        """Add rows to a table, rewriting only the partitions they fall in.
        With `key`, the append fails and changes nothing when a key value
        would occur twice in those partitions."""
        if self.exists(table):
            old = self.read_parts(table, rows.select(part_name(part)))
            rows = old.unionByName(rows.select(*old.columns))
        if key:
            repeated = rows.groupBy(*key).count().where("count > 1").limit(1).collect()
            if repeated:
                raise ValueError(f"append to {table} repeats key {dict(zip(key, repeated[0][:len(key)]))}")
        self.overwrite_parts(table, rows, part, run_id=run_id, step=step)
