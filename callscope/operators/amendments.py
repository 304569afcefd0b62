"""Keeping each call at its latest delivered version.

A call can be delivered several times: the original record, later
corrections, exact re-sends.  The current table holds, per call_id, the row
with the greatest created_at.  When different rows share a call's greatest
created_at, the call cannot be decided and goes to quarantine instead.

A merge writes only the new rows, as a small delta beside the stored table, so
it costs as much as the corrections, wherever their calls lie. Readers apply the
deltas to the calls they name and take all other calls as stored. After a number
of merges the deltas are folded into the table, which is split by a hash bucket
of call_id: buckets without corrections stay as they are. One small file, written
last, makes each step current. A merge that dies before that changes nothing, and
merging the same rows again, or in another order or batching, yields the same
table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.functions.copies import split_repeated
from callscope.schema import RAW_COLUMNS, RAW_SCHEMA
from callscope.sources.tables import path_exists

BUCKETS = 64
# Deltas that readers apply before they are folded into the table.
MAX_DELTAS = 16

_STORED_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("tied", T.BooleanType())])
_BUCKETED_SCHEMA = T.StructType(_STORED_SCHEMA.fields + [T.StructField("bucket", T.IntegerType())])
_COMMIT_SCHEMA = "bucket int, version long, folder string"


def bucket_of(c: str = "call_id", buckets: int = BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(c)), F.lit(buckets)).cast("int")


def labelled_latest(rows: DataFrame) -> DataFrame:
    """Per call_id its latest distinct rows, with `tied` set when more than one row is latest.

    Versions of one call are few, so the window on call_id holds a handful of
    rows per key.  Rows are shuffled once, on call_id: that partitioning also
    clusters whole rows, so the copy removal and both windows run in the same
    tasks without a second exchange.
    """
    distinct = rows.select(*RAW_COLUMNS).repartition("call_id").dropDuplicates()
    per_call = Window.partitionBy("call_id")
    latest = distinct.withColumn("_max", F.max("created_at").over(per_call)).where(F.col("created_at").eqNullSafe(F.col("_max")))
    return latest.select(*RAW_COLUMNS, (F.count(F.lit(1)).over(per_call) > 1).alias("tied"))


def latest_versions(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined): per call_id the single latest distinct row, or all tied latest rows."""
    labelled = labelled_latest(rows)
    kept = labelled.where(~F.col("tied")).select(*RAW_COLUMNS)
    return kept, quarantined_rows(labelled)


def quarantined_rows(labelled: DataFrame, reason: str = "tied_latest_versions") -> DataFrame:
    """The tied rows with the reason they are held back."""
    return labelled.where(F.col("tied")).select(*RAW_COLUMNS, F.lit(reason).alias("reason"))


def upsert_call_amendments(records: DataFrame, amendments: DataFrame) -> DataFrame:
    """The call table with every amendment applied: the latest version per call_id."""
    kept, _ = latest_versions(records.select(*RAW_COLUMNS).unionByName(amendments.select(*RAW_COLUMNS)))
    return kept


class CallTable:
    """A stored call table with its quarantine, for one writer at a time.

    Choose `buckets` so that one holds a few gigabytes, and keep it for the life
    of the table.  Replaced versions stay on disk, so a running reader can
    finish; folders that are no longer current may be deleted once no reader
    needs them.
    """

    # Decides which of a call's rows are stored, and which of them are tied.
    label = staticmethod(labelled_latest)
    reason = "tied_latest_versions"

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS, max_deltas: int = MAX_DELTAS):
        self.spark = spark
        self.buckets = buckets
        self.max_deltas = max_deltas
        self.versions_path = os.path.join(path, "versions")
        self.commits_path = os.path.join(path, "commits")

    def create(self, records: DataFrame) -> None:
        """Start the table from delivered records (exact copies once, ties quarantined)."""
        self._write_buckets(self._labelled(records))

    def _labelled(self, records: DataFrame) -> DataFrame:
        """All records labelled; a call with a single row is stored as it is, so only the others are compared."""
        alone, others = split_repeated(records.select(*RAW_COLUMNS), ["call_id"])
        return alone.withColumn("tied", F.lit(False)).unionByName(self.label(others))

    def merge(self, changes: DataFrame) -> None:
        """Store new rows as a delta; every max_deltas merges, fold the deltas into the table."""
        version, folder = self._new_version()
        self.label(changes).write.parquet(os.path.join(self.versions_path, folder))
        self._commit(self.spark.createDataFrame([(None, version, folder)], _COMMIT_SCHEMA))
        if len(self._current()[1]) >= self.max_deltas:
            self.compact()

    def compact(self) -> None:
        """Fold all deltas into the buckets whose calls they change."""
        buckets, deltas = self._current()
        if deltas:
            changes = self._delta_rows(deltas)
            touched = [r[0] for r in changes.select(bucket_of("call_id", self.buckets)).distinct().collect()]
            self._write_buckets(self._with_deltas(self._bucket_rows({b: f for b, f in buckets.items() if b in touched}), changes))

    def read(self) -> DataFrame:
        """The current calls, each at its latest version."""
        return self._stored().where(~F.col("tied")).select(*RAW_COLUMNS)

    def read_quarantine(self) -> DataFrame:
        """Calls whose versions tie."""
        return quarantined_rows(self._stored(), self.reason)

    def _stored(self) -> DataFrame:
        """Current and quarantined rows, deltas applied."""
        buckets, deltas = self._current()
        rows = self._bucket_rows(buckets)
        return self._with_deltas(rows, self._delta_rows(deltas)) if deltas else rows

    def _with_deltas(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        """Stored rows with the changed calls decided anew; only those calls' rows are compared."""
        changed = changes.select("call_id").distinct()
        versions = rows.join(changed, "call_id", "left_semi").unionByName(changes)
        return rows.join(changed, "call_id", "left_anti").unionByName(self.label(versions))

    def _write_buckets(self, rows: DataFrame) -> None:
        """Write labelled rows as the new contents of their buckets, then commit them.

        Rows are rebalanced on the bucket: each task writes one bucket's rows,
        and adaptive execution splits a large bucket over several tasks.
        """
        version, folder = self._new_version()
        target = os.path.join(self.versions_path, folder)
        bucketed = rows.withColumn("bucket", bucket_of("call_id", self.buckets)).hint("rebalance", "bucket")
        bucketed.write.partitionBy("bucket").parquet(target)
        written = self.spark.read.schema(_BUCKETED_SCHEMA).parquet(target).select("bucket").distinct()
        self._commit(written.select("bucket", F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder")))

    def _commit(self, entries: DataFrame) -> None:
        """Make what was written current, by one small file that appears whole or not at all."""
        entries.coalesce(1).write.mode("append").parquet(self.commits_path)

    def _commits(self) -> list:
        """One entry per bucket write and delta, in order."""
        if not path_exists(self.spark, self.commits_path):
            return []
        return self.spark.read.schema(_COMMIT_SCHEMA).parquet(self.commits_path).orderBy("version").collect()

    def _new_version(self) -> tuple[int, str]:
        version = max((c["version"] for c in self._commits()), default=0) + 1
        return version, f"{version}-{uuid.uuid4().hex[:12]}"

    def _current(self) -> tuple[dict[int, str], list[str]]:
        """The current folder of each bucket, and the deltas written since any bucket was."""
        commits = self._commits()
        buckets = {c["bucket"]: c["folder"] for c in commits if c["bucket"] is not None}
        folded = max((c["version"] for c in commits if c["bucket"] is not None), default=0)
        return buckets, [c["folder"] for c in commits if c["bucket"] is None and c["version"] > folded]

    def _bucket_rows(self, buckets: dict[int, str]) -> DataFrame:
        return self._read([os.path.join(self.versions_path, folder, f"bucket={b}") for b, folder in sorted(buckets.items())])

    def _delta_rows(self, deltas: list[str]) -> DataFrame:
        return self._read([os.path.join(self.versions_path, folder) for folder in deltas])

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], _STORED_SCHEMA)
        return self.spark.read.schema(_STORED_SCHEMA).parquet(*folders)
