"""Keyed tables on Parquet: a later write of a key replaces the whole row.

Plain Parquet tables have no primary key and no MERGE, so a keyed table is a
folder of write versions, ``<location>/_version=<n>/``. A write reduces its
batch to one row per key and overwrites its own version folder, so it costs the
size of the batch, not of the table, and rewriting the same version (a
micro-batch replayed after a failure) is idempotent. A read keeps, per key, the
row with the greatest ordering columns, then the greatest version.

Reducing to one row per key is a grouped ``max`` over a struct whose leading
fields are the ordering columns: an aggregation with map-side partial
combining, so repeated keys and hot keys are collapsed before the shuffle.

``compact`` rewrites the current rows into a single version at a new location; the old
one stays readable. In a continuous run, ``rewrite`` does so after every ``rewrite_every``
batches and moves the table there, so a read never merges more batches than that.
``newest_location`` tells other processes where it is. One writer per table is assumed.

``TotalsTable`` keeps sums: rows of different writes add up instead of replacing each other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.operators.keys import latest_by_position

VERSION = "_version"

#: Batches after which a table is rewritten: half an hour of 2-second batches.
REWRITE_EVERY = 900


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` by name (string to number, double to float...)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` columns (then the others)."""
    payload = [c for c in df.columns if c not in keys]
    ranked = [*order, *[c for c in payload if c not in order]]
    if not ranked:
        return df.select(*keys).distinct()
    best = F.max(F.struct(*[F.col(c) for c in ranked])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def _fs(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def newest_location(spark: SparkSession, location: str) -> str:
    """Where the table created at ``location`` has been rewritten to last; ``location`` itself if never."""
    fs, path = _fs(spark, location.rstrip("/"))
    jvm = spark.sparkContext._jvm
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}-*/{VERSION}=-1/_SUCCESS")) or []
    return max((f.getPath().getParent().getParent().toString() for f in found), default=location)


class KeyedTable:
    """A Parquet table with a primary key and replace-on-write semantics."""

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType,
                 keys: Sequence[str], order: Sequence[str] = (), name: str | None = None,
                 message_position: bool = False, rewrite_every: int = REWRITE_EVERY,
                 trim: Callable[[DataFrame], DataFrame] | None = None):
        """``order`` names the columns whose greatest value wins for a key.

        With ``message_position`` the order is a message position
        (offset, partition), reduced with a hash aggregate over the packed
        position instead of a sort-based struct maximum. ``trim`` takes the current
        rows and leaves out those that have served their time, as in a preview of the newest.
        """
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.keys = tuple(keys)
        self.order = tuple(order)
        self.name = name
        self.message_position = message_position
        self.rewrite_every = rewrite_every
        self.trim = trim or (lambda rows: rows)
        self.first_location = self.location
        self._made_here = False
        self._left: str | None = None  # made here, and no longer read by queries that start now
        if message_position and len(self.order) != 2:
            raise ValueError("a message position is (offset, partition)")

    def _reduce(self, df: DataFrame, extra_order: Sequence[str] = ()) -> DataFrame:
        if self.message_position:
            payload = [c for c in df.columns if c not in self.keys]
            return latest_by_position(df, self.keys, self.order[0], self.order[1], payload)
        return latest_per_key(df, self.keys, (*self.order, *extra_order))

    # -- creation -----------------------------------------------------------
    def create(self) -> KeyedTable:
        """Create the table if it does not exist; creating it again only finds where it was rewritten to."""
        self.location = newest_location(self.spark, self.first_location)
        fs, path = _fs(self.spark, self.location)
        if not fs.exists(path):
            fs.mkdirs(path)
            self._made_here = True
        if self.name:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({cols}, {VERSION} BIGINT) "
                f"USING parquet PARTITIONED BY ({VERSION}) LOCATION '{self.location}' "
                f"TBLPROPERTIES ('primary_key' = '{','.join(self.keys)}', "
                f"'order_by' = '{','.join(self.order)}')")
        return self

    def versions(self) -> list[int]:
        fs, path = _fs(self.spark, self.location)
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(VERSION + "="):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def last_rewritten(self) -> int:
        """The last write that the table's latest rewrite took in; -1 if it was never rewritten."""
        return -1 if self.location == self.first_location else int(self.location[-12:])

    def next_version(self) -> int:
        return max(self.last_rewritten(), *self.versions(), -1) + 1

    # -- writes -------------------------------------------------------------
    def upsert(self, df: DataFrame, version: int | None = None, distinct_keys: bool = False) -> int:
        """Write a batch; its rows replace stored rows with the same key.

        ``version`` is the write's identity: rewriting a version replaces that
        write instead of adding another one, and a write that a rewrite has already taken in
        is skipped. So a table belongs to one stream's checkpoint, whose batches number its writes.
        Null keys fail the write. With ``distinct_keys`` the caller says that no key repeats in the
        batch, which saves a shuffle.
        """
        if version is None:
            version = self.next_version()
        if version <= self.last_rewritten():
            df.write.format("noop").mode("overwrite").save()  # a stream's own state still needs the batch to run
            return version
        rows = conform(df, self.schema)
        not_null = F.lit(True)
        for k in self.keys:
            not_null = not_null & F.col(k).isNotNull()
        rows = rows.where(F.assert_true(not_null, "null key in keyed table write").isNull())
        self._write(rows if distinct_keys else self._reduce(rows), version)
        if (version + 1) % self.rewrite_every == 0:
            self.rewrite(version)
        return version

    def _write(self, rows: DataFrame, version: int) -> None:
        path = f"{self.location}/{VERSION}={version}"
        rows.write.mode("overwrite").parquet(path)
        if self.name:
            # The catalog tracks partitions; register the version just written.
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION ({VERSION} = {version}) "
                           f"LOCATION '{path}'")
            self.spark.catalog.refreshTable(self.name)

    def rewrite(self, after: int) -> None:
        """Rewrite the current rows beside the table and go on there, between two writes.

        ``after`` is the last version written and names the new folder; a table that was rewritten
        after that version stays where it is. The folder left behind
        serves queries that are still reading it until the next rewrite; then it is removed if this
        object made it. A rewrite that stops half-way leaves the table where it was.
        """
        if after <= self.last_rewritten():
            return
        moved = self.compact(f"{self.first_location}-{after:012d}")
        left, versions = self.location, self.versions()
        self.location = moved.location
        if self.name:
            folded = f"PARTITION ({VERSION} = -1)"
            if -1 in versions:
                self.spark.sql(f"ALTER TABLE {self.name} {folded} SET LOCATION '{self.location}/{VERSION}=-1'")
            else:
                self.spark.sql(f"ALTER TABLE {self.name} ADD {folded} LOCATION '{self.location}/{VERSION}=-1'")
            for version in versions:
                if version != -1:
                    self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({VERSION} = {version})")
            self.spark.catalog.refreshTable(self.name)
        if self._left:
            fs, path = _fs(self.spark, self._left)
            fs.delete(path, True)
        self._left, self._made_here = left if self._made_here else None, True

    # -- reads --------------------------------------------------------------
    def stored_rows(self, max_version: int | None = None) -> DataFrame:
        """Every row as it is stored, replaced ones included, with its ``_version``."""
        stored = T.StructType([*self.schema.fields, T.StructField(VERSION, T.LongType())])
        df = self.spark.read.schema(stored).parquet(self.location)
        if max_version is not None:
            df = df.where(F.col(VERSION) <= max_version)
        return df

    def current(self, max_version: int | None = None) -> DataFrame:
        """The current rows: the latest row per key across all versions."""
        df = self.stored_rows(max_version)
        if len(self.versions()) == 1:  # a version holds each key once
            return self.trim(df.select(*self.schema.names))
        best = self._reduce(df.drop(VERSION) if self.message_position else df, (VERSION,))
        return self.trim(best.select(*[f.name for f in self.schema.fields]))

    def compact(self, new_location: str) -> KeyedTable:
        """Rewrite the current rows as one version at ``new_location`` and return it.

        The old location is untouched and stays readable; switch readers and
        writers to the returned table once this returns. The compacted rows are
        stored as version -1, below every write id, so a later write, and a
        replayed micro-batch that was already folded in, can never overwrite
        them; where order falls to the version, such a write still wins.
        """
        version = -1
        target = type(self)(self.spark, new_location, self.schema, self.keys, self.order,
                            message_position=self.message_position, trim=self.trim)
        target.create()
        self.current().write.mode("overwrite").parquet(f"{target.location}/{VERSION}={version}")
        return target


class TotalsTable(KeyedTable):
    """A keyed table whose rows of one key add up, column by column.

    Each write brings what its batch adds. A replayed batch replaces its own share, or is
    skipped once a rewrite holds it, so nothing is counted twice.
    """

    def _reduce(self, df: DataFrame, extra_order: Sequence[str] = ()) -> DataFrame:
        return df.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.schema.names if c not in self.keys])
