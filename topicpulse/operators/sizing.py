"""Size checks that guard every broadcast or inlined dimension table, and task sizes that fit large tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables above these sizes are joined with a shuffle instead.
MAX_BROADCAST_ROWS = 1_000_000
MAX_INLINE_ROWS = 200_000
# Posts that a task holds after a shuffle, and the shuffled size of about as many.
POSTS_PER_TASK = 100_000
TASK_BYTES = "8m"


def rows_within(df: DataFrame, limit: int) -> int | None:
    """Row count of ``df`` if it is at most ``limit``, else None (one small job)."""
    n = df.limit(limit + 1).count()
    return n if n <= limit else None


def maybe_broadcast(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``limit`` rows.

    Larger tables are returned unhinted, so Spark plans a shuffle join.
    """
    return F.broadcast(df) if rows_within(df, limit) is not None else df


@contextmanager
def small_tasks(posts: DataFrame) -> Iterator[int]:
    """Cut the shuffles of jobs that run inside the block into tasks of about POSTS_PER_TASK posts.

    With a fixed number of partitions, each task's memory would grow with the
    table. Gives the number of such tasks that ``posts`` need. The session's own
    settings hold again after the block, also for frames that are not computed in it.
    """
    conf = posts.sparkSession.conf
    tasks = posts.count() // POSTS_PER_TASK + 1
    partitions = max(tasks, int(conf.get("spark.sql.shuffle.partitions")))
    settings = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES}
    before = {key: conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            conf.set(key, value)
        yield tasks
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
