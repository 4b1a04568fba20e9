"""Session settings and the shared folder where jobs keep their tables.

Jobs that store tables, quarantines or streaming progress write below the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that
setting must point at shared storage. Only a local-mode session with the
setting unset gets a fresh folder of its own, because there the local
disk is the only storage there is.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: The JVM never compiles methods of over 8000 bytes, such as those Spark generates for tables of 40 columns.
#: Above this limit Spark generates several small methods instead.
METHOD_CONF, METHOD_BYTES = "spark.sql.codegen.hugeMethodLimit", "8000"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "sondeo", driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs rely on (AQE on, UI off)."""
    b = (SparkSession.builder.master(master).appName(app_name)
         .config("spark.driver.memory", driver_memory)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def compile_wide_tables(spark: SparkSession) -> None:
    """Let code generated for wide tables be compiled, unless the session has a limit of its own."""
    if spark.conf.get(METHOD_CONF, None) is None:
        spark.conf.set(METHOD_CONF, METHOD_BYTES)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When unset: in local mode a fresh folder is made and registered;
    otherwise this raises, since a machine-local folder is not shared.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage for this job")
    root = tempfile.mkdtemp(prefix="sondeo-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def warehouse_for(spark: SparkSession, source_dir: str) -> str:
    """Stable folder for the stored tables built from one source folder.

    The same source always maps to the same warehouse, so a rerun after a
    stop finds and replaces what an earlier run left.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/sondeo-warehouse/{tag}"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one run."""
    return f"{shared_root(spark)}/sondeo-runs/{name}-{uuid.uuid4().hex[:12]}"
