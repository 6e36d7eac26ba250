"""Session helpers: the shared working folder and a session for local runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"
# Stored tables are written and read about as fast with it as with Spark's default, and take less room.
COMPRESSION = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Jobs write lineage cuts and intermediate tables there, never to a
    machine-local temporary folder. Without the setting they use a folder
    inside Spark's warehouse, which a cluster shares as well.
    """
    d = spark.conf.get(SHARED_DIR_CONF, None)
    return d.rstrip("/") if d else f"{spark.conf.get(WAREHOUSE_CONF).rstrip('/')}/_work"


def work_location(spark: SparkSession, label: str) -> str:
    """A fresh, unique location under the shared folder for one job's outputs."""
    return f"{shared_dir(spark)}/tillroll/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This runs its plan once, however often the result is used, and cuts the
    lineage: a lost executor costs a reread, not a recomputation.
    """
    path = work_location(df.sparkSession, label)
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))


def local_session(app_name: str = "tillroll", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution, for running jobs on one machine."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
