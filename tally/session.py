"""Session settings the jobs are designed for, and the checkpoint folder.

The jobs rely on adaptive query execution: the per-group bounds tables
they join back are aggregates whose size is only known at run time, so
AQE decides from the measured stage size whether to broadcast them, and
splits skewed shuffle partitions when it does not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}

# For very large inputs, set spark.sql.shuffle.partitions to about the
# shuffled bytes / 256 MB (AQE then coalesces small stages back down),
# so that no post-shuffle partition outgrows executor memory.


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime options above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    Iterative jobs cut their lineage there. The folder is never invented
    here: a cluster must name one that every executor can reach.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc_dir = spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        sc_dir = None
        if configured:
            return configured
    if configured:
        if not sc_dir:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if sc_dir:
        return sc_dir
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    Cuts the lineage of a result that several later steps read: it is
    computed once, stored column-wise in the shared folder (so a lost
    executor costs a re-read, not a recomputation), and each reader scans
    only the columns it needs. Unlike an RDD checkpoint, the input is not
    computed a second time to write it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tally-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)  # known, so no job looks for it in the files
