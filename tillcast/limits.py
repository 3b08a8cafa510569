"""Size limits for broadcasts and single-task operations.

Each limit guards a fast path. The input is measured first and falls back to a fully distributed plan if it
exceeds the limit. Every limit can be overridden through its Spark config key without affecting results.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """A Spark config key and its default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured limit, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum rows in a broadcast lookup table. Larger tables use a shuffle join that splits skewed keys.
MAX_BROADCAST_ROWS = Limit("spark.tillcast.maxBroadcastRows", 250_000)

# Maximum total tree nodes broadcast for scoring, at 36 bytes each. Above this, models are applied in batches.
MAX_BROADCAST_TREE_NODES = Limit("spark.tillcast.maxBroadcastTreeNodes", 1_000_000)

# Maximum rows in a group sorted by a single task. Larger groups are range-partitioned.
MAX_ORDERED_ROWS_PER_TASK = Limit("spark.tillcast.maxOrderedRowsPerTask", 1_000_000)

# Maximum rows a single task groups by nearly unique keys. Larger tables are repartitioned first.
MAX_GROUPED_ROWS_PER_TASK = Limit("spark.tillcast.maxGroupedRowsPerTask", 500_000)

ALL_LIMITS = (
    MAX_BROADCAST_ROWS,
    MAX_BROADCAST_TREE_NODES,
    MAX_ORDERED_ROWS_PER_TASK,
    MAX_GROUPED_ROWS_PER_TASK,
)
