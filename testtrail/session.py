"""Session settings the jobs rely on, and a local session for development.

On a cluster the session comes from the platform; :func:`configure` only adds
what the jobs need (adaptive execution, UTC) and never overrides a checkpoint
directory the cluster already names.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session like the caller's that tells columns apart by case, such as ``AGE`` and ``age``.

    A result with such names can be written from this session; the caller's own stays as it is.
    """
    other = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            other.conf.set(key, value)
    other.conf.set("spark.sql.caseSensitive", "true")
    return other


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` as the cluster names it. When the session
    has none, a ``_checkpoints`` folder under the SQL warehouse directory (shared
    storage on a cluster) is used and registered with the session.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        d = warehouse.rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", d)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def local_session(cores: int = 8, app: str = "testtrail", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session for development and tests, with a private checkpoint folder if none is set."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", os.environ.get("TESTTRAIL_DRIVER_MEMORY", "8g"))
    )
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        d = tempfile.mkdtemp(prefix="testtrail-ckpt-")
        spark.conf.set("spark.checkpoint.dir", d)
        spark.sparkContext.setCheckpointDir(d)
    return spark


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used where one intermediate table (a cohort, a scored risk set) feeds several
    outputs or an iterative fit: it is computed once, and a lost executor
    recomputes from the copy. The copy is a Parquet table under
    ``spark.checkpoint.dir``, read back with the same schema: compressed and
    columnar, so later reads prune columns, and written by the job that
    computes it (``DataFrame.checkpoint`` runs the plan's last stage again to
    write serialized rows).
    Columns are stored under positional names, so names that differ only in
    case (``AGE``, ``age``) survive the file format.
    """
    spark = df.sparkSession
    base = checkpoint_dir(spark)
    names = df.columns
    stored = [f"_c{i}" for i in range(len(names))]
    path = f"{base.rstrip('/')}/tables/{uuid.uuid4().hex}"
    renamed = df.toDF(*stored)
    renamed.write.parquet(path)
    return spark.read.schema(renamed.schema).parquet(path).toDF(*names)
