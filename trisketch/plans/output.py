"""Writing job results as tables under the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trisketch.session import run_dir, shared_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the stored table.

    Reading the written table back cuts the lineage: later actions start from
    storage, not from a re-run of the plan, and survive lost executors."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def job_dir(spark: SparkSession, name: str, run: str | None = None) -> str:
    """Output folder of job ``name``: a fresh one, or that of the named run,
    which a later call with the same name continues."""
    return f"{shared_dir(spark)}/{name}/{run}" if run else run_dir(spark, name)
