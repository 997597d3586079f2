"""Session settings and the shared folder where jobs keep their stored tables and models."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session option naming the shared folder for stored results (scenario CSV, raw tables, models).
OUTPUT_DIR_CONF = "spark.gapwise.outputDir"


def build_session(app_name: str = "gapwise", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with settings suited to these jobs.

    Adaptive execution is on so that shuffle partitions coalesce at run time and skewed join
    partitions are split; the session time zone is UTC because request times are UTC. Stages
    whose generated code exceeds what HotSpot compiles (8000 bytecodes per method) run
    without whole-stage code generation instead of interpreted, as Spark's documentation
    recommends; the request checks are such a stage.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.codegen.hugeMethodLimit": "8000",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def output_root(spark: SparkSession) -> str:
    """Folder that holds what the jobs store.

    Taken from ``spark.gapwise.outputDir`` when set, else from the cluster's
    ``spark.checkpoint.dir``. A local session with neither gets a fresh folder of its own,
    which also becomes its checkpoint folder; a cluster session with neither is an error,
    since a machine-local folder would not be shared by the executors.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/") + "/gapwise"
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="gapwise-")
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
    spark.conf.set(OUTPUT_DIR_CONF, folder)
    return folder


def stored_step(df: DataFrame) -> DataFrame:
    """Write an intermediate result once to the shared output folder and read it from there.

    Later steps then see the same rows, and a lost executor costs no recomputation before this point.
    """
    path = f"{output_root(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dataset_folder(spark: SparkSession, tables_dir: str) -> str:
    """Sub-folder of the output root for results derived from one folder of input tables."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    key = hashlib.sha1(fs.makeQualified(path).toString().encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{key}"


def files_version(df: DataFrame) -> str:
    """A short digest of the names, sizes and times of the files that ``df`` reads."""
    context = df.sparkSession.sparkContext
    found = []
    for name in sorted(df.inputFiles()):
        path = context._jvm.org.apache.hadoop.fs.Path(context._jvm.java.net.URI(name))
        status = path.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(path)
        found.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(found).encode("utf-8")).hexdigest()[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def spread(df, *keys: str):
    """Give per-row work at least one partition per core.

    An input read as fewer partitions than the session has cores (a small file, one row group)
    is repartitioned - by ``keys`` when given, else round-robin. Larger inputs keep the
    partitioning of their scan, so at scale this adds no shuffle. For table scans only: behind a
    shuffle, asking for the number of partitions can run that shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)


# Rows that a task should hold at most while it merges them by key.
ROWS_A_PART = 500_000


def parts_for(df: DataFrame) -> int:
    """Into how many parts to deal the rows of a table so that each holds about ROWS_A_PART at most.

    Spark sizes parts by their compressed bytes; narrow rows compress so well that millions fit.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_A_PART))
