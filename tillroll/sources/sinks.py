"""Where jobs store tables and answers.

Outputs live under the shared folder that the cluster names in
``spark.checkpoint.dir``; a job never falls back to a machine-local folder.
Every write replaces the earlier output with Spark's overwrite mode and ends
with Spark's ``_SUCCESS`` marker, so a reader can tell a finished answer from
one cut short by a stop, and rerunning a job replaces any partial answer.
"""

from __future__ import annotations

import hashlib
import tempfile
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for durable job output, read from the session.

    On a cluster the folder must be named by ``spark.checkpoint.dir``. Only a
    single-machine ``local`` session with no folder set gets a fresh folder of
    its own, since there every task runs on the one machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their output")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def job_root(spark: SparkSession, job: str) -> str:
    return f"{shared_root(spark)}/tillroll/{job}"


def source_root(spark: SparkSession, job: str, source_dir: str) -> str:
    """Where ``job`` keeps what it makes from the tables of one source folder.

    Each source folder gets its own place, so a run over one never replaces the tables made from another, and a
    rerun over the same folder finds its earlier ones.
    """
    digest = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{job_root(spark, job)}/{digest}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` at ``path``, replacing earlier output, and return a reader of the stored copy."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished write (Spark's ``_SUCCESS`` marker is present)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_answers(
    spark: SparkSession, answers: dict[str, DataFrame], out_dir: str, partition_by: dict | None = None, concurrent: int = 4
) -> DataFrame:
    """Write each answer whole to ``out_dir/<name>`` and report the rows stored per answer.

    Answers are independent Spark jobs, most of them small, so up to
    ``concurrent`` of them are submitted at once from separate threads and
    share the executors instead of running one after another. The row count
    is read back from the stored output, so it states what a reader will see
    rather than what the plan meant to write.
    """
    partition_by = partition_by or {}

    def store(name: str) -> tuple[str, int]:
        return name, write_table(answers[name], f"{out_dir}/{name}", partition_by.get(name)).count()

    with ThreadPoolExecutor(max_workers=max(1, concurrent)) as pool:
        rows = list(pool.map(store, list(answers)))
    return spark.createDataFrame(rows, "query string, rows bigint")
