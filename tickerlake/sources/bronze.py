"""The stored bar table (bronze) and the published mart tables.

Bronze is a Parquet folder partitioned by ``month`` with a fixed schema. Parquet
has no unique index, so key rules are checked before writing: a strict
append rejects any repeated or existing ``(date, symbol)``, and
insert-if-absent writes only keys not yet stored, looking only at the months
the batch touches (partition pruning). One writer at a time is assumed.
Each load is written to a folder that readers skip and gets its final name once it
is complete, so a load that fails midway leaves the table as it was.

A load may also replace stored bars. It then holds the new bars and, in the same
folder, a list of what changed, so both appear together. Nothing stored is
rewritten: readers take the newest version of the bars on those lists.

Marts are published as snapshots: each rebuild writes a new folder and marks it
complete; readers take the newest complete one, so a failed rebuild leaves the
previous mart readable.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake import schemas
from tickerlake.operators.ingest import check_storable
from tickerlake.operators.joins import broadcast_if_small
from tickerlake.session import checkpointed
from tickerlake.sources.files import delete, list_dirs, path_exists, read_text, rename, write_marker

PARTITION_COLUMN = "month"
BRONZE_COLUMNS = [f.name for f in schemas.BRONZE.fields]
KEY = ["date", "symbol"]
VALUES = [c for c in BRONZE_COLUMNS if c not in KEY]
# A load's folder name ends with these if it came from a stream, and if it replaced stored bars.
STREAMED, REPLACING = "-streamed", "-replacing"
CHANGES = "_changes"
CHANGE_SCHEMA = T.StructType(
    [f for f in schemas.BRONZE.fields if f.name in KEY]
    + [T.StructField(f"{side}_{f.name}", f.dataType) for side in ("old", "new") for f in schemas.BRONZE.fields if f.name not in KEY]
    + [T.StructField("load", T.StringType())]
)


class DuplicateKeyError(ValueError):
    """A strict append met a repeated or already stored ``(date, symbol)``; nothing was written."""


def month_of(date_col: str = "date"):
    return F.date_format(F.col(date_col), "yyyy-MM")


class BronzeTable:
    """A month-partitioned Parquet table of stored bars at ``path``.

    ``base`` optionally names an existing, read-only store (any Parquet layout
    with the bronze columns) that the table extends: reads return the base's
    rows plus the rows written here, key checks look at both, and writes only
    ever go to ``path``. A load can so start from a large existing store
    without copying it.
    """

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base

    @property
    def schema(self) -> T.StructType:
        return T.StructType(schemas.BRONZE.fields + [T.StructField(c, T.StringType()) for c in ("load", PARTITION_COLUMN)])

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def create_if_absent(self, initial: DataFrame | None = None) -> bool:
        """Create the table if it does not exist; never touch an existing one.

        ``initial`` optionally gives the rows a new table starts with. Returns
        True when the table was created.
        """
        if self.exists():
            return False
        rows = initial if initial is not None else self.spark.createDataFrame([], schemas.BRONZE)
        self._write(rows.select(BRONZE_COLUMNS))
        return True

    def _own(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _base(self) -> DataFrame | None:
        if self.base is None:
            return None
        return self.spark.read.schema(schemas.BRONZE).parquet(self.base)

    def read(self) -> DataFrame:
        """Every stored row with the bronze columns (the partition columns left out)."""
        return self._newest(self._versions()).select(BRONZE_COLUMNS)

    def _versions(self, months: list[str] | None = None, span: tuple | None = None) -> DataFrame:
        """Every version of the stored bars and the ``load`` that brought it ('' for the base's), of some months if named."""
        own, base = self._own(), self._base()
        if months is not None:
            own = own.filter(F.col(PARTITION_COLUMN).isin(months))
        own = own.select(*BRONZE_COLUMNS, "load")
        if base is None:
            return own
        if span is not None:
            base = base.filter((F.col("date") >= F.lit(span[0])) & (F.col("date") <= F.lit(span[1])))
        return base.select(*BRONZE_COLUMNS, F.lit("").alias("load")).unionByName(own)

    def _newest(self, versions: DataFrame) -> DataFrame:
        """``versions`` without those that a later load replaced."""
        changes = self.changes()
        if changes is None:
            return versions
        last = changes.groupBy(KEY).agg(F.max("load").alias("last"))
        joined = versions.join(broadcast_if_small(last), KEY, "left")
        return joined.filter(F.col("last").isNull() | (F.col("load") >= F.col("last"))).drop("last")

    def changes(self) -> DataFrame | None:
        """Each replaced bar with its old and new values and the load that did it; None if nothing was ever replaced."""
        folders = [f"{self.path}/{d}/{CHANGES}" for d in list_dirs(self.spark, self.path) if d.startswith("load=") and d.endswith(REPLACING)]
        return self.spark.read.schema(CHANGE_SCHEMA).parquet(*folders) if folders else None

    def _write(self, rows: DataFrame, changes: DataFrame | None = None, kind: str = "") -> None:
        """Add ``rows`` to the table, and ``changes`` to its log, all or none. Rows that break its limits raise an error."""
        check_storable(rows)
        load = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}{kind}{REPLACING if changes is not None else ''}"
        hidden = f"{self.path}/_loading-{load}"
        try:
            (
                rows.withColumn(PARTITION_COLUMN, month_of())
                .hint("rebalance", PARTITION_COLUMN)
                .write.partitionBy(PARTITION_COLUMN)
                .parquet(hidden)
            )
            if changes is not None:
                changes.withColumn("load", F.lit(load)).write.parquet(f"{hidden}/{CHANGES}")
            rename(self.spark, hidden, f"{self.path}/load={load}")
        except BaseException:
            delete(self.spark, hidden)
            raise

    def merge(self, found: DataFrame, wins: Column, kind: str = "", loaded_at=None) -> int:
        """Write each bar of ``found`` that is not stored yet, or that ``wins`` over the stored one.

        ``found`` has one row per key; ``wins`` may use its columns and ``old``,
        the stored bar with its ``load``. What is replaced goes into the change
        log with the new bars. Returns the number of bars written; without any,
        the table is not touched.
        """
        touched = self._touched(found)
        if touched is None:
            return 0
        stored = self._newest(self._versions(*touched)).select(*KEY, F.struct(*VALUES, "load").alias("old"))
        new = found.join(stored, KEY, "left").filter(F.col("old").isNull() | wins)
        stamped = new.withColumn("loaded_at", loaded_at if loaded_at is not None else F.current_timestamp())
        staged = checkpointed(stamped.select(*BRONZE_COLUMNS, "old"))
        written, replaced = staged.agg(F.count("*"), F.count("old")).first()
        if written:
            changes = staged.filter("old is not null").select(
                *KEY, *[F.col(f"old.{c}").alias(f"old_{c}") for c in VALUES], *[F.col(c).alias(f"new_{c}") for c in VALUES]
            )
            self._write(staged.select(BRONZE_COLUMNS), changes if replaced else None, kind)
        return written

    def _touched(self, batch: DataFrame) -> tuple[list[str], tuple] | None:
        """The months of ``batch`` and its first and last date; None if it has no rows."""
        span = batch.agg(F.min("date"), F.max("date")).first()
        if span[0] is None:
            return None
        return [r[0] for r in batch.select(month_of().alias("m")).distinct().collect()], tuple(span)

    def _stored_keys_for(self, batch: DataFrame) -> DataFrame:
        """Stored keys in the months the batch touches: partition pruning on this
        table, a pushed-down date range on the base."""
        touched = self._touched(batch)
        if touched is None:
            return self.spark.createDataFrame([], "date date, symbol string")
        return self._versions(*touched).select(KEY)

    def append(self, batch: DataFrame, loaded_at=None) -> int:
        """Strict append: fail, writing nothing, if any key repeats or is stored.

        ``batch`` has the stored columns without ``loaded_at``. Returns rows written.
        """
        batch = batch.select(KEY + ["open", "high", "low", "close", "volume"]).persist()
        try:
            if not batch.groupBy(KEY).count().filter("count > 1").isEmpty():
                raise DuplicateKeyError("a (date, symbol) repeats in the batch")
            if not batch.join(self._stored_keys_for(batch), KEY, "left_semi").isEmpty():
                raise DuplicateKeyError("a (date, symbol) of the batch is already stored")
            stamped = batch.withColumn("loaded_at", loaded_at if loaded_at is not None else F.current_timestamp())
            self._write(stamped.select(BRONZE_COLUMNS))
            return batch.count()
        finally:
            batch.unpersist()

    def insert_new(self, first: DataFrame, loaded_at=None) -> tuple[DataFrame, int]:
        """Write the bars whose key is not stored yet; stored bars always win.

        ``first`` holds one row per key (see ``first_delivery``). The new rows
        are staged in a checkpoint before writing, so the write never reads the
        table it appends to. Returns the rows written (the staged copy) and
        their count; replaying the same rows writes nothing.
        """
        first = first.select(KEY + ["open", "high", "low", "close", "volume"])
        stored = self._stored_keys_for(first)
        new = first.join(stored, KEY, "left_anti")
        staged = new.withColumn("loaded_at", loaded_at if loaded_at is not None else F.current_timestamp())
        staged = checkpointed(staged.select(BRONZE_COLUMNS))
        n = staged.count()
        if n:
            self._write(staged)
        return staged, n

    def insert_if_absent(self, first: DataFrame, loaded_at=None) -> int:
        """Like :meth:`insert_new`, returning only the number of rows written."""
        return self.insert_new(first, loaded_at)[1]

    def row_count(self) -> int:
        return self.read().count()


class SnapshotTable:
    """A table replaced whole on each write; readers see the newest complete snapshot.

    A snapshot is either full (its own rows) or a patch: new rows for some
    symbols from a date on, or for whole dates, layered over the snapshot before it. Reading a
    patch takes the base's rows except those replaced, plus the patch's rows,
    so a refresh rewrites only what changed and leaves every other stored row
    untouched. Nothing is ever deleted; a full write starts a new chain.
    """

    MARK = "_COMPLETE"
    BASE = "_BASE"

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by

    def _snapshots(self) -> list[str]:
        names = [n for n in list_dirs(self.spark, self.path) if n.startswith("snapshot=")]
        return [n for n in names if path_exists(self.spark, f"{self.path}/{n}/{self.MARK}")]

    def current_path(self) -> str | None:
        snaps = self._snapshots()
        return f"{self.path}/{snaps[-1]}" if snaps else None

    def _new_target(self) -> str:
        return f"{self.path}/snapshot={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, complete: bool = True) -> str:
        """Write ``df`` as a new full snapshot and return its folder.

        With ``complete=False`` readers do not see it until :meth:`mark_complete`.
        """
        target = self._new_target()
        writer = df.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        writer.parquet(target)
        if complete:
            self.mark_complete(target)
        return target

    def mark_complete(self, target: str) -> None:
        """Let readers see the snapshot in ``target``."""
        write_marker(self.spark, f"{target}/{self.MARK}")

    def write_patch(self, rows: DataFrame, replaced: DataFrame, complete: bool = True) -> str:
        """Layer ``rows`` over the current snapshot and return the patch's folder.

        ``replaced`` lists what they stand for: either ``symbol`` and
        ``from_date``, for a symbol's rows from that date on, or ``date``, for
        all rows of a date. With ``complete=False`` readers do not see the patch
        until :meth:`mark_complete`.
        """
        base = self.current_path()
        if base is None:
            raise FileNotFoundError(f"no complete snapshot under {self.path} to patch")
        target = self._new_target()
        rows.write.mode("errorifexists").parquet(f"{target}/rows")
        replaced.write.mode("errorifexists").parquet(f"{target}/replaced")
        write_marker(self.spark, f"{target}/{self.BASE}", base.rsplit("/", 1)[-1])
        if complete:
            self.mark_complete(target)
        return target

    def _read_at(self, folder: str, schema: T.StructType | None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if not path_exists(self.spark, f"{folder}/{self.BASE}"):
            return reader.parquet(folder)
        base = self._read_at(f"{self.path}/{read_text(self.spark, f'{folder}/{self.BASE}').strip()}", schema)
        replaced = broadcast_if_small(self.spark.read.parquet(f"{folder}/replaced"))
        if "symbol" in replaced.columns:
            marked = base.join(replaced, "symbol", "left")
            kept = marked.filter(F.col("from_date").isNull() | (F.col("date") < F.col("from_date")))
        else:
            kept = base.join(replaced, "date", "left_anti")
        return kept.select(base.columns).unionByName(reader.parquet(f"{folder}/rows").select(base.columns))

    def read(self, schema: T.StructType | None = None, at: str | None = None) -> DataFrame:
        """The newest complete snapshot, or the one in the folder ``at``, complete or not."""
        current = at or self.current_path()
        if current is None:
            raise FileNotFoundError(f"no complete snapshot under {self.path}")
        return self._read_at(current, schema)
