"""Running sums and global numbering that stay balanced when one group holds most rows.

A window partitioned by a group key puts the whole group in one task, and a window without a
partition key puts the whole table in one task. Both fail when one client, product or the whole
table is large. :func:`prefix_sum` instead splits the sorted key space into balanced ranges,
computes running sums inside each range and adds, for the few groups that cross a range
boundary, the sum of their rows in earlier ranges. Fewer than ``n_ranges`` (group, range) pairs
need such an offset, so the offsets are broadcast with a proven size bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywalk.runtime import materialize, shuffle_partitions

# Inputs up to this many rows are small enough for one task, so a plain window is used.
SINGLE_TASK_ROWS = 1_000_000

_BLOCK = "_range_block"
_LOCAL = "_range_local_sum"
_GROUP_TOTAL = "_range_group_total"


def prefix_sum(
    df: DataFrame,
    group_cols: list[str],
    order: list,
    value,
    out_col: str,
    n_ranges: int | None = None,
    single_task_rows: int = SINGLE_TASK_ROWS,
    stored: bool = False,
) -> DataFrame:
    """Adds ``out_col``: the inclusive running sum of ``value`` within each group, in ``order``.

    ``group_cols`` are column names with non-null values (empty for one global running sum);
    ``order`` holds column names or sort expressions that order the rows of a group totally.
    When a count shows at most ``single_task_rows`` rows, no group can exceed one task's share
    and a plain window is used.

    The input is counted, sampled for its ranges and read, so it is stored first and computed once. Pass
    ``stored`` if ``df`` only reads a stored table.
    """
    spark = df.sparkSession
    n = n_ranges or shuffle_partitions(spark)
    value_col = F.col(value) if isinstance(value, str) else value
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    sort_keys = [F.col(g) for g in group_cols] + order_cols
    frame = Window.unboundedPreceding, Window.currentRow
    df = df if stored else materialize(df, "unnumbered")
    if df.count() <= single_task_rows:
        window = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
        return df.withColumn(out_col, F.sum(value_col).over(window.orderBy(*order_cols).rowsBetween(*frame)))

    ranged = materialize(
        df.withColumn("_range_value", value_col)
        .repartitionByRange(n, *sort_keys)
        .withColumn(_BLOCK, F.spark_partition_id())
    )
    in_block = Window.partitionBy(_BLOCK, *group_cols)
    local = ranged.withColumn(
        _LOCAL,
        F.sum("_range_value").over(
            in_block.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    ).withColumn(_GROUP_TOTAL, F.sum("_range_value").over(in_block))

    # The last group of each range and that group's sum within the range: one row per range.
    last = local.groupBy(_BLOCK).agg(
        F.max(F.struct(*[F.col(g) for g in group_cols], F.col(_GROUP_TOTAL))).alias("_last")
    )
    last = last.select(
        _BLOCK, *[F.col(f"_last.{g}").alias(g) for g in group_cols], F.col(f"_last.{_GROUP_TOTAL}").alias("_part")
    )
    # A group continues into the next non-empty range only as that range's first group; its
    # offset there is the sum of its parts in all earlier ranges. Both windows run over at most
    # n rows.
    by_block = Window.orderBy(_BLOCK)
    grouped = Window.partitionBy(*group_cols).orderBy(_BLOCK) if group_cols else by_block
    offsets = (
        last.withColumn("_next_block", F.lead(_BLOCK).over(by_block))
        .withColumn("_offset", F.sum("_part").over(grouped.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where(F.col("_next_block").isNotNull())
        .select(F.col("_next_block").alias(_BLOCK), *group_cols, "_offset")
    )
    joined = local.join(F.broadcast(offsets), [_BLOCK, *group_cols], "left")
    return joined.withColumn(
        out_col, F.col(_LOCAL) + F.coalesce(F.col("_offset"), F.lit(0).cast(joined.schema[_LOCAL].dataType))
    ).drop(_BLOCK, _LOCAL, _GROUP_TOTAL, "_offset", "_range_value")


def global_row_number(
    df: DataFrame, order: list, out_col: str, start: int = 1, n_ranges: int | None = None
) -> DataFrame:
    """Numbers all rows consecutively from ``start`` in ``order`` (which must be total).

    Equivalent to ``row_number()`` over an unpartitioned window, without moving every row into
    one task.
    """
    numbered = prefix_sum(df, [], order, F.lit(1).cast("long"), out_col, n_ranges)
    if start != 1:
        numbered = numbered.withColumn(out_col, F.col(out_col) + F.lit(start - 1))
    return numbered
