"""Window functions over ordered groups of any size.

A plain window sends all rows of a key to one task. Here a hot key is first cut into consecutive
slices. The window runs within each slice, and what a slice needs from its neighbours (their first
values, their sums) arrives by a broadcast of one row per slice. The rows are shuffled once, and the
result equals that of the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from shoptrail.operators.slices import IS_HOT, SLICE, slice_hot_keys

_SUMMARY = "_summary"
_CARRY = "_carry"


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by ``keys`` and sorted by ``order``, ascending.

    Build it with ``of``, add columns with the ``with_*`` methods and read them from ``rows``::

        Sequences.of(actions, ["session_id"], ["action_seq"]).with_next("page_id", "to_page").rows

    The keys must not be null, and ``order`` must tell apart the rows of a key. The input is read
    more than once, so materialize it first if it is costly to compute.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Sequences:
        """With no ``keys``, the whole table is one sequence."""
        return cls(slice_hot_keys(rows, keys, order), tuple(keys), tuple(order))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(IS_HOT, SLICE)

    def with_next(self, column: str, name: str) -> Sequences:
        """Add the next row's ``column``, which must not hold nulls; null on the last row."""
        heads = self._summarize(min_by(column, struct(*self.order)))
        value = coalesce(lead(column).over(self._within_slice), col(_CARRY))
        return self._extend(
            name, value, heads, lead(_SUMMARY).over(self._across_slices)
        )

    def with_previous(self, column: str, name: str) -> Sequences:
        """Add the previous row's ``column``, which must not hold nulls; null on the first row."""
        tails = self._summarize(max_by(column, struct(*self.order)))
        value = coalesce(lag(column).over(self._within_slice), col(_CARRY))
        return self._extend(name, value, tails, lag(_SUMMARY).over(self._across_slices))

    def with_upcoming(self, column: str, count: int, name: str) -> Sequences:
        """Add an array of ``column`` from the next ``count`` rows, or from as many as are left."""
        heads = (
            self._hot_rows.withColumn("_place", row_number().over(self._within_slice))
            .filter(col("_place") <= count)
            .groupBy(*self.keys, SLICE)
            .agg(
                sort_array(collect_list(struct("_place", column)))[column].alias(
                    _SUMMARY
                )
            )
        )
        beyond = flatten(
            collect_list(_SUMMARY).over(self._across_slices.rowsBetween(1, count))
        )
        nearby = collect_list(column).over(self._within_slice.rowsBetween(1, count))
        value = F.slice(concat(nearby, coalesce(col(_CARRY), array())), 1, count)
        return self._extend(name, value, heads, F.slice(beyond, 1, count))

    def with_last_seen(self, column: str, name: str) -> Sequences:
        """Add the last value of ``column`` that is not null on an earlier row."""
        place = when(col(column).isNotNull(), struct(*self.order))
        nearby = last(column, ignorenulls=True).over(
            _preceding_rows_frame(self._within_slice)
        )
        beyond = last(_SUMMARY, ignorenulls=True).over(
            _preceding_rows_frame(self._across_slices)
        )
        latest = self._summarize(max_by(column, place))
        return self._extend(name, coalesce(nearby, col(_CARRY)), latest, beyond)

    def with_running_sum(self, amount: Column, name: str) -> Sequences:
        """Add the sum of ``amount``, which must not hold nulls, up to and including this row."""
        so_far = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        value = F.sum(amount).over(so_far) + coalesce(col(_CARRY), lit(0))
        earlier = F.sum(_SUMMARY).over(_preceding_rows_frame(self._across_slices))
        return self._extend(name, value, self._summarize(F.sum(amount)), earlier)

    def with_running_count(self, condition: Column, name: str) -> Sequences:
        """Add the number of rows, up to and including this one, that meet ``condition``."""
        return self.with_running_sum(when(condition, 1).otherwise(0), name)

    def with_position(self, name: str) -> Sequences:
        """Add the row's place in its sequence, from 1, as a 64-bit number."""
        return self.with_running_count(lit(True), name)

    @property
    def _within_slice(self) -> WindowSpec:
        # With IS_HOT among the keys, a later filter on it is pushed below the window.
        return Window.partitionBy(*self.keys, IS_HOT, SLICE).orderBy(*self.order)

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    @property
    def _hot_rows(self) -> DataFrame:
        return self.sliced.filter(IS_HOT)

    def _summarize(self, aggregate: Column) -> DataFrame:
        return self._hot_rows.groupBy(*self.keys, SLICE).agg(aggregate.alias(_SUMMARY))

    def _extend(
        self, name: str, value: Column, summaries: DataFrame, carry: Column
    ) -> Sequences:
        """Add ``value``, which may use the ``carry`` that each slice takes from the ``summaries``.

        Only slices of hot keys have a summary, and their number has a fixed limit, which is what
        makes the broadcast safe. Without a hot key, the optimizer removes the join.
        """
        carries = summaries.select(*self.keys, SLICE, carry.alias(_CARRY))
        joined = self.sliced.join(broadcast(carries), [*self.keys, SLICE], "left")
        return replace(
            self, sliced=joined.select(*self.sliced.columns, value.alias(name))
        )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
