"""Exactly-once incremental tables from a file stream.

A delivery stream (new Parquet files of a table) is read with Structured
Streaming and de-duplicated on its event id with Spark's checkpointed state,
so a copy of an event is dropped however late it arrives. Each micro-batch
(``foreachBatch``) then:

1. writes its new events into a de-duplicated event table, in a folder named
   by the batch id and partitioned by a pruning column (day, or a hash bucket
   of the key), so a replayed batch rewrites exactly its own folder;
2. recomputes the result rows of only the keys the batch touched, reading the
   event table pruned to the touched partitions;
3. appends those rows to a state log, also under the batch id.

The current result is the latest logged row per key. Nothing depends on
arrival order: late events simply make their key be recomputed. Restarts
resume from the checkpoint; replays overwrite their own batch folders only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundcast.sources.storage import exists


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table delivered as Parquet: a folder of files, or one file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(str(hpath.getParent()))
    return reader.parquet(path)


#: Rows of a batch for which one file per value of the pruning column is enough; larger batches write more.
ROWS_TOGETHER = 1_000_000


@dataclass(frozen=True)
class UpsertPlan:
    """How one incremental table is maintained.

    ``recompute(events)`` gets every de-duplicated event of the touched keys
    and returns one result row per key, with the ``key`` columns.
    """

    event_id: str
    key: tuple[str, ...]
    part_name: str
    part_expr: Column
    recompute: Callable[[DataFrame], DataFrame]


def run_upsert_stream(spark: SparkSession, events: DataFrame, plan: UpsertPlan, root: str,
                      trigger_once: bool = True, stop_after_batches: int | None = None):
    """Run the stream until the available input is consumed; return the query.

    ``stop_after_batches`` stops after that many batches (used to exercise
    restarts); a later call with the same ``root`` resumes from the checkpoint.
    """
    dedup_path, state_path = f"{root}/events", f"{root}/state"
    staged = events.withColumn(plan.part_name, plan.part_expr).dropDuplicates([plan.event_id])

    def batch(df: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and batch_id >= stop_after_batches:
            raise _Stop()
        new = df.persist()
        # Otherwise each task would write a file for every value of the pruning column.
        share = F.pmod(F.xxhash64(plan.event_id), F.lit(new.count() // ROWS_TOGETHER + 1))
        (new.repartition(F.col(plan.part_name), share).write.mode("overwrite").partitionBy(plan.part_name)
            .parquet(f"{dedup_path}/batch_id={batch_id}"))
        parts = [r[0] for r in new.select(plan.part_name).distinct().collect()]
        if parts:
            s = new.sparkSession
            all_events = (s.read.parquet(dedup_path)
                           .where(F.col(plan.part_name).isin(parts))
                           .where(F.col("batch_id") <= F.lit(batch_id)))
            keys = new.select(*plan.key).distinct()
            touched = all_events.join(keys, list(plan.key), "left_semi").drop("batch_id")
            rows = plan.recompute(touched)
            rows.write.mode("overwrite").parquet(f"{state_path}/batch_id={batch_id}")
        new.unpersist()

    writer = staged.writeStream.foreachBatch(batch).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    q = writer.start()
    try:
        q.awaitTermination()
    except Exception as e:  # a requested stop surfaces as a query failure
        if stop_after_batches is None or "_Stop" not in str(e):
            raise
    return q


class _Stop(Exception):
    """Raised inside a batch to stop the stream on purpose."""


def bucket(col: str, buckets: int = 64) -> Column:
    """A pruning partition value for a key: one of ``buckets`` hash buckets."""
    return F.concat(F.lit("b"), F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("string"))


def month_part(col: str) -> Column:
    """A pruning partition value for a timestamp: its calendar month.

    Months rather than days keep the number of partition folders (and small
    files) per batch low while late rows still touch only their own month.
    """
    return F.concat(F.lit("m"), F.date_format(F.col(col), "yyyyMM"))


def current_rows(spark: SparkSession, root: str, key: Sequence[str], schema: T.StructType) -> DataFrame:
    """Latest logged row per key: the current state of the incremental table."""
    columns = schema.fieldNames()
    if not exists(spark, f"{root}/state"):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(f"{root}/state")
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*[c for c in columns if c not in key]),
                                            F.col("batch_id")).alias("__row"))
    return latest.select(*key, "__row.*").select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
