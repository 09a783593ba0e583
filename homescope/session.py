"""Session-level helpers: checkpoint storage and small-table joins."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows above which a lookup table is joined with a shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 200_000


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder for this session.

    The folder named by ``spark.checkpoint.dir`` (or already set on the
    SparkContext) is used as is. Only a local-mode session without one gets a
    fresh temporary folder; on a cluster a missing setting is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="homescope-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage that every "
        "executor can reach"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to reliable checkpoint storage and cut its lineage.

    Used before work that reads the same rows many times (forest fits, cross
    validation), so that a lost executor re-reads the checkpoint instead of
    recomputing every upstream statistic.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def attach(df: DataFrame, small: DataFrame, on, how: str = "left",
           max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a lookup table of statistics onto ``df``.

    The lookup side is broadcast only after its row count is checked against
    ``max_rows``; a larger one is joined with an ordinary shuffle join.
    """
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return df.join(side, on=on, how=how)
