"""Session helpers: a local session for development, and the shared folder
that jobs write their tables and streaming checkpoints to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are written for: adaptive execution (coalescing small
#: shuffle partitions, splitting skewed join partitions) and UTC timestamps.
#: Triangle work is CPU-heavy per shuffled byte (each row carries a list to
#: intersect), so coalesced partitions are kept small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

#: Rows of a large table that one task of a shuffle should get.
TASK_ROWS = 1 << 20


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "trisketch") -> SparkSession:
    """A ``local[cores]`` session with the recommended settings and no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def fit_shuffles(spark: SparkSession, rows: int) -> None:
    """Lets the session's shuffles grow in tasks, not in rows a task, for a table of
    ``rows`` rows.

    Compressed rows of a few numbers take some 25 times their size in a task's sorts
    and hash tables, so partitions are joined up to a smaller size than by default,
    and there are enough of them for ``TASK_ROWS`` rows each."""
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, RECOMMENDED_CONF[size])
    known = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.shuffle.partitions", str(max(known, -(-rows // TASK_ROWS))))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their output tables and streaming checkpoints there, so they
    survive the loss of any executor.  When the setting is missing on a local
    master (development and tests) a fresh temporary folder is created and
    set; on a cluster a missing setting is an error, because a machine-local
    folder would not be visible to the other machines.
    """
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            value = None
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    value = tempfile.mkdtemp(prefix="trisketch-")
    spark.conf.set("spark.checkpoint.dir", value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder ``<shared>/<name>/<run id>`` for one run of a job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"
