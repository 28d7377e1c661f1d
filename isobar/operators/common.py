"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task sorts or groups at most, so that its memory does not grow with the table.
TASK_ROWS = 500_000
#: Rows that are worth a task of their own.
LEAST_TASK_ROWS = 20_000


def require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Rows over all shuffle partitions by ``columns``.

    For few rows that are about to unfold into many: with a stated number of partitions
    adaptive execution does not merge them for being small.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def tasks_for(spark: SparkSession, rows: int) -> int:
    """In how many tasks to sort or group a number of narrow rows.

    At least one for each ``TASK_ROWS``; up to the session's shuffle partitions, more are
    used to share the work.
    """
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, -(-rows // TASK_ROWS), min(usual, rows // LEAST_TASK_ROWS))
