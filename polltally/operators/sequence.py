"""Running totals and row numbers that never put one group in one task.

``row_number()`` or a running ``sum`` over a window sends each window
partition to a single task, and a window without a partition sends the whole
table there. One candidate can hold a third of all votes and the listing can
have billions of pages, so both would stall. Here the rows are
range-partitioned on the full ordering, which splits a hot group across many
slices; each row is numbered inside its (group, slice), and shifted by the
totals of the group's earlier slices. The table of slice totals has at most
``groups + slices`` rows.

A row's slice is its range partition. The sliced rows are checkpointed to the
shared folder before the totals are taken, so the numbering and the totals
read the same slice of every row however the plan is re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polltally.session import shared_dir

_SLICE = "__running_slice"
_GROUP = "__running_group"
_VALUE = "__running_value"
_LOCAL = "__running_local"
_BASE = "__running_base"
_TOTAL = "__running_slice_total"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def running_total(df: DataFrame, order_by: Sequence[str | Column], value: str | Column,
                  out: str, group_by: Sequence[str] = (), inclusive: bool = True) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows of the same group that
    come before (and, if inclusive, at) this row in ``order_by`` order.

    ``order_by`` must be a total order within a group (end it with a unique
    column); ties would be numbered in an arbitrary order. Null group keys
    form one group.
    """
    shared_dir(df.sparkSession)
    groups = list(group_by)
    order = _cols(order_by)
    val = F.col(value) if isinstance(value, str) else value
    group_key = F.struct(*[F.col(g) for g in groups]) if groups else F.lit(0)
    ranged = (df.withColumn(_GROUP, group_key).withColumn(_VALUE, val)
              .repartitionByRange(*_cols(groups), *order)
              .withColumn(_SLICE, F.spark_partition_id()))
    frame_end = Window.currentRow if inclusive else -1
    local_w = (Window.partitionBy(_SLICE, _GROUP).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, frame_end))
    local = ranged.withColumn(_LOCAL, F.coalesce(F.sum(_VALUE).over(local_w), F.lit(0)))
    local = local.checkpoint(eager=True)

    slice_totals = local.groupBy(_GROUP, _SLICE).agg(F.sum(_VALUE).alias(_TOTAL))
    earlier_w = (Window.partitionBy(_GROUP).orderBy(_SLICE)
                 .rowsBetween(Window.unboundedPreceding, -1))
    bases = slice_totals.select(
        _GROUP, _SLICE, F.coalesce(F.sum(_TOTAL).over(earlier_w), F.lit(0)).alias(_BASE))
    if not groups:
        # One row per slice: bounded by the number of shuffle partitions.
        bases = F.broadcast(bases)
    joined = local.join(bases, [_GROUP, _SLICE])
    total = F.col(_BASE) + F.col(_LOCAL)
    return joined.withColumn(out, total.cast("long")).drop(_SLICE, _GROUP, _VALUE, _LOCAL, _BASE)


def number_rows(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column],
                out: str = "row_no") -> DataFrame:
    """``row_number() over (partition by group_by order by order_by)``,
    computed without sending a whole group to one task."""
    return running_total(df, order_by, F.lit(1), out, group_by=group_by, inclusive=True)
