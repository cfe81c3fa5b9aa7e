"""Exactly-once upserts from a stream of updates into a change log.

A stateful stream in update mode emits, per micro-batch, the new value of
every key the batch touched. Each batch is stored in its own partition
``batch_id=<n>`` with dynamic partition overwrite, so a batch that Spark
replays after a failure replaces its own partition instead of adding rows.
Reading the current table keeps, per key, the value from the latest batch.
State lives in the query's checkpoint, so a restart resumes where the last
committed batch ended.

So that reads do not slow down as batches pile up, each run ends by storing
the current table as a snapshot ``upto=<last batch>`` in a new folder;
readers then take the newest finished snapshot plus only the batches after
it, which partition pruning on ``batch_id`` skips to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


def keep_current(updates: DataFrame, work_dir: str, keys: list[str], name: str) -> DataFrame:
    """Run a stream of updates over everything available now and return the latest row of every key.

    ``work_dir`` holds the checkpoint, the change log and its snapshots. A stream without any row gives an empty
    table with the columns of ``updates``.
    """
    spark, log_dir, schema = updates.sparkSession, f"{work_dir}/changes", updates.schema
    with_batch = StructType([*schema.fields, StructField(BATCH, LongType())])
    spark.createDataFrame([], with_batch).write.mode("append").partitionBy(BATCH).parquet(log_dir)

    def store(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(log_dir))

    query = (
        updates.writeStream.queryName(name).outputMode("update")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(store)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    snapshots = f"{work_dir}/snapshots"
    log = spark.read.schema(with_batch).parquet(log_dir)
    last, upto = log.agg(F.max(BATCH)).first()[0], _latest_snapshot(spark, snapshots)
    if last is not None and last != upto:
        _latest(log, keys, snapshots, upto).write.mode("overwrite").parquet(f"{snapshots}/upto={last}")
        upto = last
    return _latest(log, keys, snapshots, upto)


def _latest_snapshot(spark: SparkSession, snapshot_dir: str) -> int | None:
    """The batch id of the newest finished snapshot under ``snapshot_dir``, if any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(snapshot_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name[len("upto="):]))
    return max(done) if done else None


def _latest(log: DataFrame, keys: list[str], snapshot_dir: str, upto: int | None) -> DataFrame:
    """The latest row of every key: one partial aggregate over the newest snapshot and later batches."""
    columns = [c for c in log.columns if c != BATCH]
    if upto is not None:
        snap = log.sparkSession.read.schema(log.drop(BATCH).schema).parquet(f"{snapshot_dir}/upto={upto}")
        log = snap.withColumn(BATCH, F.lit(upto).cast("bigint")).unionByName(log.filter(F.col(BATCH) > upto))
    latest = F.max_by(F.struct(*[c for c in columns if c not in keys]), F.col(BATCH)).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*[c if c in keys else F.col(f"_v.{c}").alias(c) for c in columns])
