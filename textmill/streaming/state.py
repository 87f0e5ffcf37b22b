"""Keyed tables kept as one Parquet partition per micro-batch.

A streaming job writes what batch ``b`` adds or changes into partition
``batch_id=b`` with dynamic partition overwrite, and reads only partitions
``< b`` as the state before the batch. Replaying a batch after a restart
therefore rewrites the same partition from the same inputs: the tables are
idempotent without any transaction log. Readers take the latest row per key
(merge on read). Every ``snapshot_every`` batches a table also writes its
newest rows to a snapshot folder, and readers start from the newest complete
snapshot, so a long stream does not re-read its whole history each batch. A
batch that changes most rows can store the whole table as a snapshot instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

BATCH = "batch_id"


BUCKET = "bucket"


class BatchTable:
    """A table under ``path`` with key columns ``keys`` and a fixed schema.

    With ``bucket_by=(column, n)`` rows are also partitioned by a hash bucket
    of that column, so a lookup for the keys of one micro-batch reads only
    the buckets the batch touches instead of the whole table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str],
                 bucket_by: tuple[str, int] | None = None, snapshot_every: int | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self.bucket_by = bucket_by
        self.snapshot_every = snapshot_every
        self.snapshot_root = path.rstrip("/") + "__snapshots"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hadoop = jvm.org.apache.hadoop.fs.Path(path)
        return hadoop, hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _snapshots(self) -> list[int]:
        """Batch ids of complete snapshots (those whose write finished)."""
        root, fs = self._fs_path(self.snapshot_root)
        if not fs.exists(root):
            return []
        done = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("upto=") and fs.exists(self._fs_path(f"{status.getPath().toString()}/_SUCCESS")[0]):
                done.append(int(name.split("=", 1)[1]))
        return done

    def bucket_of(self, df: DataFrame) -> Column:
        column, n = self.bucket_by
        return F.pmod(F.xxhash64(df[column]), F.lit(n)).cast("int")

    def buckets(self, df: DataFrame) -> list[int]:
        """The bucket ids ``df`` touches: at most the table's bucket count."""
        return [r[0] for r in df.select(self.bucket_of(df).alias(BUCKET)).distinct().collect()]

    def _batches(self) -> list[int]:
        """Ids of the batches that wrote rows."""
        root, fs = self._fs_path(self.path)
        names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
        return [int(name.split("=", 1)[1]) for name in names if name.startswith(f"{BATCH}=")]

    def _all(self) -> DataFrame:
        extra = [StructField(BUCKET, IntegerType())] if self.bucket_by else []
        full = StructType([*self.schema.fields, StructField(BATCH, LongType()), *extra])
        if not self._batches():
            # The filter tells the optimizer that there are no rows, so joins with them need no shuffle.
            return self.spark.createDataFrame([], full).where(F.lit(False))
        return self.spark.read.schema(full).parquet(self.path)

    def has(self, batch_id: int) -> bool:
        """Whether batch ``batch_id`` wrote rows."""
        return batch_id in self._batches()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Replace partition ``batch_id`` with ``df``, which has one row per key."""
        cols = [F.col(f.name).cast(f.dataType) for f in self.schema.fields]
        parts = [BATCH]
        if self.bucket_by:
            cols.append(self.bucket_of(df).alias(BUCKET))
            parts.append(BUCKET)
        out = df.select(*cols, F.lit(batch_id).cast("long").alias(BATCH))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy(*parts).parquet(self.path))
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            # A replayed batch rewrites the same snapshot from the same partitions, never from itself.
            self.latest(before=batch_id + 1, snapshots_before=batch_id).write.mode("overwrite").parquet(
                f"{self.snapshot_root}/upto={batch_id}")

    def write_whole(self, df: DataFrame, batch_id: int) -> None:
        """Store ``df``, which has every row of the table after batch ``batch_id``, as a snapshot in place of a partition."""
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        rows.write.mode("overwrite").option("compression", "zstd").parquet(f"{self.snapshot_root}/upto={batch_id}")

    def rows(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """Every stored row (of batches before ``before``, in ``buckets``), with its batch id."""
        rows = self._all()
        if before is not None:
            rows = rows.where(F.col(BATCH) < before)
        if buckets is not None:
            rows = rows.where(F.col(BUCKET).isin(buckets))
        return rows.drop(BUCKET) if self.bucket_by else rows

    def batch(self, batch_id: int) -> DataFrame:
        """The rows batch ``batch_id`` wrote."""
        rows = self._all().where(F.col(BATCH) == batch_id).drop(BATCH)
        return rows.drop(BUCKET) if self.bucket_by else rows

    def latest(self, before: int | None = None, snapshots_before: int | None = None) -> DataFrame:
        """The newest row per key (of batches before ``before``).

        Starts from the newest complete snapshot older than ``before``, and
        than ``snapshots_before`` if given, and adds only the partitions written
        after it. Where all rows come from one write, they are the newest already.
        """
        limit = min((b for b in (before, snapshots_before) if b is not None), default=None)
        upto = max((u for u in self._snapshots() if limit is None or u < limit), default=None)
        later = [b for b in self._batches() if (before is None or b < before) and (upto is None or b > upto)]
        rows = self.rows(before)
        if upto is not None:
            base = self.spark.read.schema(self.schema).parquet(f"{self.snapshot_root}/upto={upto}")
            rows = base.withColumn(BATCH, F.lit(upto).cast("long")).unionByName(rows.where(F.col(BATCH) > upto))
        if len(later) + (upto is not None) < 2:
            return rows.drop(BATCH)
        newest = Window.partitionBy(*self.keys).orderBy(F.col(BATCH).desc())
        return rows.withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r", BATCH)
