"""Where jobs write: a shared folder taken from the session.

Jobs that materialise tables (the staged table, exports, saved models,
streaming checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder must be set, because a
machine-local folder would not be visible to every executor. Only a local
session without the setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundcast.sources.tables import conform


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate and output tables of this session."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="fundcast-")
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder below :func:`work_dir` for one run of one job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; any other trouble with the path raises an error."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, using the shared work folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_dir(spark))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives lost executors)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, key: str) -> DataFrame:
    """The rows shared out over all cores by a unique key, for costly work on each row.

    Texts are compressed well, so even a large table may be read by one or two tasks.
    """
    return df.repartition(F.col(key))


def write_partitioned(df: DataFrame, path: str, partition_by: str) -> None:
    df.write.mode("errorifexists").partitionBy(partition_by).parquet(path)


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table back and bind it to declared types by column name."""
    return conform(spark.read.parquet(path), schema)
