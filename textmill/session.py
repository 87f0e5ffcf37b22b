"""Session helpers: table loading and a shared scratch folder.

Jobs that must store an intermediate result (a frequency file that is reloaded,
a checkpoint that cuts a long lineage) write under the folder the cluster
names in ``spark.checkpoint.dir``, so the data survives the loss of any
executor. Only a local session without that setting gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def parallelism(spark: SparkSession) -> int:
    """Cores the session can use; the shuffle partition count where that is not exposed."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def splittable(df: DataFrame) -> DataFrame:
    """``df`` dealt out evenly, for the small side of a join with hot keys.

    Spark splits a skewed join only where both sides are shuffled for the join
    itself. The result of an aggregate on the same key is not, unless it is
    dealt out anew in between.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the session; a local session without one gets a fresh folder
    under the system temporary directory. A cluster session without one is
    an error, since a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    root = tempfile.mkdtemp(prefix="textmill-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint folder for this run's files."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, with its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder and read again.

    Spark knows the size of files, so it joins a small table without a shuffle of the other side.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
