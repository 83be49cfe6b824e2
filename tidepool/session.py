"""Session-level helpers: the shared work folder and per-run warehouses."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from tidepool.sources.tables import Warehouse


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written work tables.

    This is the session's checkpoint directory (``spark.checkpoint.dir``).
    Only a local-mode session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tidepool-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_warehouse(spark: SparkSession, job: str, own_namespaces: bool = False) -> Warehouse:
    """The session catalog's warehouse, with a new storage folder for one run of a job.

    Tables keep their names (staging.page_load_v1, star.dim_user, ...); every
    version a run writes lands below the run's own folder, so runs never
    write into each other's files.  With ``own_namespaces`` the run also gets
    namespaces of its own (a run-specific prefix), for jobs whose result
    depends on what the catalog already holds, such as create-if-absent and
    append.
    """
    run = uuid.uuid4().hex[:12]
    return Warehouse(spark, f"{shared_folder(spark)}/tidepool/{job}-{run}",
                     namespace_prefix=f"run{run}_" if own_namespaces else "")


def materialize(spark: SparkSession, df, label: str = "work"):
    """Write a frame as Parquet in the shared folder and read it back.

    Used where several branches of one job read the same expensive input:
    it is computed once, and the lineage is cut, so a lost executor re-reads
    files instead of re-running the input's plan.
    """
    path = f"{shared_folder(spark)}/tidepool/work/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scale_settings(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for a job reading ``input_bytes``.

    Shuffles start with one partition per ``partition_bytes`` of input and
    adaptive execution merges small ones, splits skewed join partitions and
    switches to broadcast joins when a side's measured size is small.
    """
    partitions = max(200, input_bytes // partition_bytes)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)


def run_concurrently(tasks: dict, max_workers: int = 8) -> dict:
    """Run independent driver-side steps (each submitting Spark jobs) in threads.

    Spark schedules the jobs of all threads at once, so small jobs fill
    executors that one of them alone would leave idle.  Returns each task's
    result by name; the first failure is raised after all tasks finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
    return {name: f.result() for name, f in futures.items()}
