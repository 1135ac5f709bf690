"""Running aggregates within groups, where one group may be far too large for one task.

Heavy groups, or all rows if there is no grouping, are cut into blocks by ranges of their order.
Each block has a window of its own, and a small table carries in the totals of the other blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DatetimeType,
    NumericType,
    StructType,
)

from tableferry.operators.ranges import with_bucket_index
from tableferry.operators.skew import measure_skew, skew_join
from tableferry.workspace import save

_BLOCK = "_ferry_block"
_PLACE = "_ferry_place"
_CARRIED = "_ferry_carried"

# Each kind of aggregate, and how two of its partial results combine.
_AGGREGATE_FUNCTIONS = {
    "sum": (F.sum, lambda left, right: left + right),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


class RunningAggregate(NamedTuple):
    """An aggregate over the rows on one side of the current row, without that row."""

    kind: str
    value: Column
    looks_back: bool

    def aggregate(self, value: Column) -> Column:
        return _AGGREGATE_FUNCTIONS[self.kind][0](value)

    def over(self, value: Column, by: Sequence[str], order: str) -> Column:
        direction = F.asc(order) if self.looks_back else F.desc(order)
        side = (
            Window.partitionBy(*by)
            .orderBy(direction)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._or_zero(self.aggregate(value).over(side))

    def combine(self, within_block: Column, carried: Column) -> Column:
        return _AGGREGATE_FUNCTIONS[self.kind][1](within_block, self._or_zero(carried))

    def _or_zero(self, result: Column) -> Column:
        return F.coalesce(result, F.lit(0)) if self.kind == "sum" else result


def before(kind: str, value: str) -> RunningAggregate:
    """The ``sum``, ``min`` or ``max`` of a SQL expression over the group's earlier rows."""
    return RunningAggregate(kind, F.expr(value), looks_back=True)


def after(kind: str, value: str) -> RunningAggregate:
    """The ``sum``, ``min`` or ``max`` of a SQL expression over the group's later rows."""
    return RunningAggregate(kind, F.expr(value), looks_back=False)


def compute_running_totals(
    rows: DataFrame,
    *,
    by: Sequence[str],
    order: str,
    measures: Sequence[Column] = (),
    spread_like: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """One row per group and value of the integer column ``order``, with running aggregates.

    Rows that share both are summed up by ``measures``; without any they must be copies, and count
    once. An empty running sum is 0, and an empty minimum or maximum is null. ``spread_like`` is a
    cheaper frame to search for heavy groups, which affects only the balance of the work.
    """
    blocks = _WindowBlocks(rows, by, order, spread_like)
    # Unless ties need summing up ahead of the shuffle, one shuffle serves the window as well.
    placed = (
        blocks.rows if blocks.has_heavy_ties else blocks.rows.repartition(*blocks.key)
    )
    steps = (
        placed.groupBy(*blocks.key, order).agg(*measures)
        if measures
        else placed.distinct()
    )
    within = {
        name: each.over(each.value, blocks.key, order)
        for name, each in aggregates.items()
    }
    return blocks.carry_in(steps.withColumns(within), steps, aggregates)


def rank_within_groups(rows: DataFrame, *, by: Sequence[str], order: str) -> DataFrame:
    """These columns with ``rows_before``, the number of the group's rows that are lower in order.

    Each result row stands for ``n_rows`` rows, as ties are merged if some would overload a task.
    """
    blocks = _WindowBlocks(rows.select(*by, order), by, order)
    single = blocks.rows.withColumn("n_rows", F.expr("1L"))
    rows_before = before("sum", "n_rows")
    if blocks.has_heavy_ties:
        steps = single.groupBy(*blocks.key, order).agg(F.sum("n_rows").alias("n_rows"))
        within = rows_before.over(rows_before.value, blocks.key, order)
    else:
        steps = single
        within = (
            F.rank().over(Window.partitionBy(*blocks.key).orderBy(order)).cast("bigint")
            - 1
        )
    aggregates = {"rows_before": rows_before}
    return blocks.carry_in(steps.withColumn("rows_before", within), single, aggregates)


class _WindowBlocks:
    """``rows`` with a ``key`` under which no window partition is too large for a task."""

    def __init__(
        self,
        rows: DataFrame,
        by: Sequence[str],
        order: str,
        spread_like: DataFrame | None = None,
    ):
        spread = measure_skew(rows if spread_like is None else spread_like, by, order)
        self.rows = rows
        self.key = list(by)
        self._by = list(by)
        self.has_heavy_ties = spread.has_heavy_ties
        if (is_split := spread.is_heavy if by else F.lit(True)) is not None:
            placed = with_bucket_index(rows, _BLOCK, order, spread.cuts)
            self.rows = placed.withColumn(_BLOCK, F.when(is_split, F.col(_BLOCK)))
            self.key.append(_BLOCK)

    def carry_in(
        self,
        within: DataFrame,
        totals_from: DataFrame,
        aggregates: Mapping[str, RunningAggregate],
    ) -> DataFrame:
        """Extend aggregates that have run ``within`` each block to the block's whole group."""
        if _BLOCK not in self.key:
            return within
        totals = (
            each.aggregate(each.value).alias(name) for name, each in aggregates.items()
        )
        carried = (
            each.over(F.col(name), self._by, _BLOCK).alias(name)
            for name, each in aggregates.items()
        )
        # One row per heavy group and block; both numbers are capped whatever the size of the data.
        other_blocks = (
            totals_from.groupBy(*self.key)
            .agg(F.count(_BLOCK).alias("n_in_block"), *totals)
            # Leaving the light groups out only now lets this branch share the window's shuffle.
            .filter("n_in_block > 0")
            .select(
                F.struct(*self.key).alias(_PLACE), F.struct(*carried).alias(_CARRIED)
            )
        )
        placed = within.withColumn(_PLACE, F.struct(*self.key))
        if _has_fixed_size(other_blocks.schema):
            joined = placed.join(F.broadcast(other_blocks), _PLACE, "left")
        else:
            joined = skew_join(placed, save(other_blocks).rows, [_PLACE])
        for name, each in aggregates.items():
            joined = joined.withColumn(
                name, each.combine(F.col(name), F.col(_CARRIED)[name])
            )
        return joined.drop(_BLOCK, _PLACE, _CARRIED)


def _has_fixed_size(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_has_fixed_size(field.dataType) for field in kind)
    return isinstance(kind, (NumericType, BooleanType, DatetimeType))
