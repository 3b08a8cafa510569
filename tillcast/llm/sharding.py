"""Split a corpus into shards of near-equal size using only built-in Spark functions.

Groups that must share a shard are sorted by hash and assigned cumulative size offsets. A binary search finds
the smallest capacity at which greedy packing fits into the available shards, which minimises the largest shard
over all contiguous splits. Greedy packing underfills the last shard, so the boundaries are then rebalanced
within that capacity. Only the groups near the boundaries are collected to the driver.
"""

from bisect import bisect_right
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import SettingsError
from tillcast.llm.frames import unique_column_name, stage, text_or_empty
from tillcast.operators.ordering import with_preceding, with_rank

# Bytes per record in addition to its text.
RECORD_OVERHEAD = 8

# Groups near a boundary are fetched by page. A page spans this many average-sized groups, up to the maximum size.
_PAGE_GROUPS = 1024
_MAX_PAGE_SIZE = 1 << 22


class Group(NamedTuple):
    """A group's cumulative start and end offsets, and its hash key."""

    start: int
    end: int
    key: int


@dataclass(frozen=True)
class ShardPlan:
    """The shard capacity and the smallest group hash of each shard after the first."""

    capacity: int
    first_keys: tuple[int, ...]

    def shard_of(self, group_col: Column) -> Column:
        """Return a group's shard index, using a balanced tree of comparisons."""
        key = F.xxhash64(group_col)

        def build_search_expr(low: int, high: int) -> Column:
            if low == high:
                return F.lit(low)
            mid = (low + high) // 2
            return F.when(
                key < self.first_keys[mid], build_search_expr(low, mid)
            ).otherwise(build_search_expr(mid + 1, high))

        return build_search_expr(0, len(self.first_keys))


class _Layout:
    """The groups loaded so far. Unloaded positions are assumed to be valid boundaries and recorded in ``guessed``."""

    def __init__(self, total: int):
        self.total = total
        self.known: list[Group] = []
        self.guessed: set[int] = set()

    def at(self, position: int) -> Group:
        index = bisect_right(self.known, position, key=lambda group: group.start) - 1
        if index >= 0 and position < self.known[index].end:
            return self.known[index]
        self.guessed.add(position)
        return Group(position, position + 1, 0)


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` plus the per-record overhead."""
    return F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD


def _find_greedy_boundaries(layout: _Layout, n_shards: int, capacity: int) -> list[int]:
    """Return 0 followed by each shard's end offset under greedy packing. An oversized group gets its own shard."""
    ends = [0]
    for _ in range(n_shards):
        if ends[-1] + capacity >= layout.total:
            ends.append(layout.total)
        else:
            overflow_group = layout.at(ends[-1] + capacity)
            ends.append(
                overflow_group.start
                if overflow_group.start > ends[-1]
                else overflow_group.end
            )
    return ends


def _find_min_capacity(layout: _Layout, n_shards: int) -> int:
    low, high = -1, layout.total
    while high - low > 1:
        mid = (low + high) // 2
        fits = _find_greedy_boundaries(layout, n_shards, mid)[-1] == layout.total
        low, high = (low, mid) if fits else (mid, high)
    return high


def _find_balanced_boundaries(
    layout: _Layout, n_shards: int, capacity: int
) -> list[Group]:
    """Return the first group of each shard after the first, working backwards to split the remainder about evenly."""
    greedy_ends = _find_greedy_boundaries(layout, n_shards, capacity)
    end = layout.total
    first_groups = []
    for shard in range(n_shards - 1, 0, -1):
        if end == 0:
            break
        target = end * shard // (shard + 1)
        candidate = layout.at(target)
        nearest = (
            candidate.start
            if target - candidate.start <= candidate.end - target
            else candidate.end
        )
        min_start = layout.at(end - capacity - 1).end if end > capacity else 0
        end = min(max(nearest, min_start), layout.at(end - 1).start, greedy_ends[shard])
        first_groups.append(layout.at(end))
    return [group for group in reversed(first_groups) if group.start > 0]


def _read_pages(offsets_df: DataFrame, page_size: int, pages: list[int]) -> list[Group]:
    first_page = F.expr(f"start div {page_size}")
    last_page = F.expr(f"(`end` - 1) div {page_size}")
    overlaps_page = (first_page < last_page) & F.exists(
        F.lit(pages), lambda page: page.between(first_page, last_page)
    )
    return [
        Group(*row)
        for row in offsets_df.where(first_page.isin(pages) | overlaps_page).collect()
    ]


def plan_shards(
    df: DataFrame, n_shards: int, size: Column, group_col: Column
) -> ShardPlan:
    """Compute shard boundaries from each row's ``size``, keeping rows with the same ``group_col`` in one shard.

    The search first assumes that unloaded ranges can be split anywhere, then loads the pages containing its
    boundaries. It repeats until loaded groups confirm that the capacity fits and the next smaller one does not.
    """
    if n_shards < 1:
        raise SettingsError("There must be at least one shard.")
    sizes_df = (
        df.groupBy(F.xxhash64(group_col).alias("key"))
        .agg(F.sum(size).cast("long").alias("size"))
        .where("size > 0")
    )
    groups_df, n_groups, total = stage(sizes_df, F.sum("size"))
    offsets_df = with_preceding(groups_df, [], ["key"], sums={"start": F.col("size")})
    offsets_df, _ = stage(
        offsets_df.selectExpr("start", "start + size AS `end`", "key")
    )
    page_size = min(_MAX_PAGE_SIZE, _PAGE_GROUPS * total // max(n_groups, 1))

    layout = _Layout(total)
    while True:
        capacity = _find_min_capacity(layout, n_shards)
        layout.guessed.clear()
        _find_greedy_boundaries(layout, n_shards, max(capacity - 1, 0))
        first_groups = _find_balanced_boundaries(layout, n_shards, capacity)
        if not layout.guessed:
            return ShardPlan(capacity, tuple(group.key for group in first_groups))
        pages = sorted({position // page_size for position in layout.guessed})
        layout.known = sorted(
            {*layout.known, *_read_pages(offsets_df, page_size, pages)}
        )


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, group_col: Column
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based index in its shard, ordered by group hash and ``doc_id``.

    All columns are shuffled, so pass narrow rows; use ``write_shards`` for whole documents. A group larger than
    the capacity gets its own shard and is excluded from balancing. Its rows are still numbered in parallel.
    With few groups, trailing shards stay empty. Null group keys form one group, a null size counts as 0,
    and duplicate rows get adjacent slots. Empty input produces an empty result.
    """
    temp_names = {
        name: unique_column_name(df, name) for name in ("own_size", "own_group", "tie")
    }
    temp_cols = dict(
        zip(
            temp_names.values(),
            (size, group_col, F.monotonically_increasing_id()),
            strict=True,
        )
    )
    staged_df, _ = stage(df.withColumns(temp_cols).drop("shard", "slot"))
    row_size, group_key, tiebreaker = map(F.col, temp_cols)
    shard = plan_shards(staged_df, n_shards, row_size, group_key).shard_of(group_key)
    sort_key = F.struct(F.xxhash64(group_key), "doc_id", tiebreaker)
    packed_df = staged_df.select(
        F.struct("*").alias("row"), shard.alias("shard"), sort_key.alias("place")
    )
    ranked_df = with_rank(packed_df, ["shard"], ["place"], "rank")
    return ranked_df.select("row.*", "shard", (F.col("rank") - 1).alias("slot")).drop(
        *temp_cols
    )


def write_shards(docs_df: DataFrame, path: str, n_shards: int) -> ShardPlan:
    """Write documents to the new directory ``path``, partitioned by ``shard``, keeping identical texts together.

    The texts are shuffled once. A shard may span several files, whose names sort in slot order.
    """
    group_key = F.xxhash64(text_or_empty())
    plan = plan_shards(docs_df, n_shards, record_size(), group_key)
    sort_cols = [F.col("shard"), F.xxhash64(group_key), F.col("doc_id")]
    sharded_df = (
        docs_df.withColumn("shard", plan.shard_of(group_key))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    sharded_df.write.partitionBy("shard").parquet(path)
    return plan
