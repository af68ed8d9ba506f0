"""Window functions over a key's whole history that never put a large history in one task.

A window partitioned by vehicle or organization sends all of its rows to one task. A `Timeline`
spreads each key's rows over time slices instead, and windows over each slice. What a slice needs
from the others comes from a summary with one row per slice, so a key's largest unit of work is
one slice of its rows or the list of its slices. Results are exactly those of the plain window,
which is cheaper and is used where `fitted_to` finds that no key is hot.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from fleetloom.functions.time import HOUR, micros_between, time_bucket
from fleetloom.operators.sizing import repartition_by_key, estimate_num_partitions
from fleetloom.operators.skew import estimate_key_stats
from fleetloom.sources.scratch import materialize

SLICE_COLUMN = "time_slice"

# An aggregate that can be applied again to its own results, such as sum, min or max, and its input.
Measure = tuple[Callable[[Column | str], Column], Column | str]


@dataclass(frozen=True)
class Timeline:
    """Rows of each combination of non-null `keys`, ordered by the timestamp `at` and then by `ties`.

    Operators that return the given rows leave them partitioned and sorted, with the `SLICE` column
    attached, so chaining them on one timeline shuffles the rows once.
    """

    keys: tuple[str, ...]
    at: str
    ties: tuple[str, ...] = ()
    slice_width: int = HOUR
    spread: bool = True
    tasks: int | None = None

    def fitted_to(self, rows: DataFrame) -> "Timeline":
        """This timeline with enough tasks for `rows`, spreading keys only if one is hot. Scans the key columns."""
        is_hot, row_count = estimate_key_stats(rows, self.keys)
        return replace(
            self,
            spread=is_hot,
            tasks=estimate_num_partitions(rows.sparkSession, row_count),
        )

    def split(self, rows: DataFrame) -> DataFrame:
        """Attach the slice and bring the rows of each slice together, unless an earlier operator did."""
        if SLICE_COLUMN in rows.columns:
            return rows
        return repartition_by_key(
            self._with_slice(rows),
            self.tasks,
            *self.keys,
            *([SLICE_COLUMN] if self.spread else []),
        )

    def settle(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Keep the ordering columns and `columns` at a point between two operators of a longer chain.

        A spread operator reads its input twice, so in that case the rows are stored here.
        """
        kept = rows.select(*self.keys, self.at, *self.ties, *columns, SLICE_COLUMN)
        return materialize(kept.drop(SLICE_COLUMN)) if self.spread else kept

    def within_slice(self) -> WindowSpec:
        """The window over one slice of split rows."""
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(self.at, *self.ties)

    def least_per_instant(self, rows: DataFrame, *columns: str) -> DataFrame:
        """One row per key and instant, with the values of the row that is smallest by `columns`.

        When spread, repeats collapse before the shuffle, so a stuck clock or a retry storm makes
        no task large.
        """
        if not self.spread:
            before = F.lag(self.at).over(
                Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN, self.at, *columns)
            )
            ordered = self.split(rows.select(*self.keys, self.at, *columns)).withColumn(
                "before", before
            )
            return ordered.filter(f"NOT before <=> {self.at}").drop("before")
        # The aggregate sorts its input. Times differ in their first bytes and ids don't, so time leads.
        least = rows.groupBy(self.at, *self.keys).agg(
            F.min(struct(*columns)).alias("least")
        )
        return least.select(*self.keys, self.at, "least.*")

    def lag(self, rows: DataFrame, **columns: str) -> DataFrame:
        """Add, under each keyword, that column's value in the key's previous row."""
        return self.around(rows, columns, {})

    def lead(self, rows: DataFrame, **columns: str) -> DataFrame:
        """Add, under each keyword, that column's value in the key's next row."""
        return self.around(rows, {}, columns)

    def around(
        self, rows: DataFrame, previous: Mapping[str, str], following: Mapping[str, str]
    ) -> DataFrame:
        """`lag` and `lead` in one pass. Both mappings give the source column for each new name."""
        wanted = [(name, source, F.lag, max_by) for name, source in previous.items()]
        wanted += [(name, source, F.lead, min_by) for name, source in following.items()]
        rows = self.split(rows)
        within = self.within_slice()
        across = self._across_slices()
        if not self.spread:
            return rows.withColumns(
                {
                    name: step(source).over(self._whole())
                    for name, source, step, _ in wanted
                }
            )

        order = struct(self.at, *self.ties) if self.ties else col(self.at)
        ends = [end(source, order).alias(name) for name, source, _, end in wanted]
        edges = rows.groupBy(*self.keys, SLICE_COLUMN).agg(*ends)
        seams = edges.withColumns(
            {name: step(name).over(across) for name, _, step, _ in wanted}
        )
        neighbours = {
            name: when(step(self.at).over(within).isNull(), col(name)).otherwise(
                step(source).over(within)
            )
            for name, source, step, _ in wanted
        }
        return self._join_slices(rows, seams).withColumns(neighbours)

    def running_sum(self, rows: DataFrame, name: str, value: Column | str) -> DataFrame:
        """Add `name`, the sum of the non-null `value` over this row and all earlier ones."""
        if not self.spread:
            return self.split(rows).withColumn(
                name,
                F.sum(value).over(_cumulative_window(self._whole(), Window.currentRow)),
            )
        carried = self._with_carry(self.split(rows), F.sum, value)
        local = F.sum(value).over(
            _cumulative_window(self.within_slice(), Window.currentRow)
        )
        return carried.withColumn(name, local + coalesce("carry", lit(0))).drop("carry")

    def earlier_max(self, rows: DataFrame, name: str, value: Column | str) -> DataFrame:
        """Add `name`, the greatest `value` in earlier rows; null in a key's first row."""
        if not self.spread:
            return self.split(rows).withColumn(
                name, F.max(value).over(_cumulative_window(self._whole(), -1))
            )
        carried = self._with_carry(self.split(rows), F.max, value)
        local = F.max(value).over(_cumulative_window(self.within_slice(), -1))
        return carried.withColumn(name, greatest(local, "carry")).drop("carry")

    def as_of(self, rows: DataFrame, changes: DataFrame, name: str) -> DataFrame:
        """Give each row the column `name` of its key's latest change at or before it, or null.

        `changes` has at most one row per key and instant, and no null in `name`.
        """
        values = changes.select(*self.keys, self.at, name)
        group = self.keys
        if self.spread:
            rows = self._with_slice(rows)
            values = self._with_slice(values)
            group = (*self.keys, SLICE_COLUMN)
            # An inherited value has no instant, so it sorts before everything else in its slice.
            values = values.unionByName(
                self._inherited(rows, values, name), allowMissingColumns=True
            )
        merged = rows.withColumn("is_row", lit(True)).unionByName(
            values, allowMissingColumns=True
        )
        in_order = _cumulative_window(
            Window.partitionBy(*group).orderBy(self.at, "is_row"), Window.currentRow
        )
        filled = merged.withColumn(name, last(name, ignorenulls=True).over(in_order))
        return filled.filter("is_row").drop("is_row", SLICE_COLUMN)

    def runs(
        self,
        rows: DataFrame,
        starts: Column,
        measures: Mapping[str, Measure],
        keep: Column | None = None,
    ) -> DataFrame:
        """One row per run: a row where `starts` is true, and the rows up to the next such row.

        Returns the keys and the `measures` of the runs for which `keep` holds. Only the first and
        last piece of a slice can belong to a longer run, so only those meet in a per-key window.
        """
        keep = lit(True) if keep is None else keep
        window = self.within_slice()
        started = count_if(starts)
        numbered = self.split(rows).withColumns(
            {
                "piece": started.over(_cumulative_window(window, Window.currentRow)),
                "last_piece": started.over(
                    _cumulative_window(window, Window.unboundedFollowing)
                ),
            }
        )
        pieces = numbered.groupBy(*self.keys, SLICE_COLUMN, "piece", "last_piece").agg(
            *(combine(value).alias(name) for name, (combine, value) in measures.items())
        )
        at_edge = expr("piece IN (0, last_piece)")
        lanes = pieces.filter(at_edge | keep).withColumn(
            "lane", when(~at_edge, col(SLICE_COLUMN))
        )
        in_lane = _cumulative_window(
            Window.partitionBy(*self.keys, "lane").orderBy(SLICE_COLUMN, "piece"),
            Window.currentRow,
        )
        return (
            lanes.withColumn("run", count_if(col("piece") > 0).over(in_lane))
            .groupBy(*self.keys, "lane", "run")
            .agg(
                *(combine(name).alias(name) for name, (combine, _) in measures.items())
            )
            .filter(keep)
            .drop("lane", "run")
        )

    def merge_intervals(
        self, rows: DataFrame, end: str, gap: int, measures: Mapping[str, Measure]
    ) -> DataFrame:
        """Unite the intervals from `at` to `end` that are at most `gap` microseconds apart.

        Intervals that start within one gap are sure to unite, so they do that before the shuffle.
        """
        measures = {self.at: (F.min, self.at), end: (F.max, end), **measures}
        clumps = rows.groupBy(
            *self.keys, time_bucket(self.at, max(gap, 1)).alias("clump")
        ).agg(
            *(combine(value).alias(name) for name, (combine, value) in measures.items())
        )
        starts = coalesce(micros_between("reach", self.at) > gap, lit(True))
        merged = {name: (combine, name) for name, (combine, _) in measures.items()}
        return self.runs(
            self.earlier_max(clumps.drop("clump"), "reach", end), starts, merged
        )

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        # A column that cannot be null attracts no inferred filters, which would stop shuffle reuse.
        return rows.withColumn(
            SLICE_COLUMN, coalesce(time_bucket(self.at, self.slice_width), lit(0))
        )

    def _whole(self) -> WindowSpec:
        # With the slice in its order, this window and the one within a slice share one sort.
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN, self.at, *self.ties)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)

    def _with_carry(
        self, rows: DataFrame, combine: Callable, value: Column | str
    ) -> DataFrame:
        totals = rows.groupBy(*self.keys, SLICE_COLUMN).agg(
            combine(value).alias("carry")
        )
        carries = totals.withColumn(
            "carry",
            combine("carry").over(_cumulative_window(self._across_slices(), -1)),
        )
        return self._join_slices(rows, carries)

    def _inherited(self, rows: DataFrame, changes: DataFrame, name: str) -> DataFrame:
        """Each slice with the value of the latest change in the slices before it."""
        slices = (
            rows.select(*self.keys, SLICE_COLUMN)
            .unionByName(changes, allowMissingColumns=True)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(max_by(name, self.at).alias(name))
        )
        return slices.withColumn(
            name,
            last(name, ignorenulls=True).over(
                _cumulative_window(self._across_slices(), -1)
            ),
        )

    def _join_slices(self, rows: DataFrame, per_slice: DataFrame) -> DataFrame:
        return rows.join(per_slice, [*self.keys, SLICE_COLUMN], "left")


def _cumulative_window(window: WindowSpec, last_row: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, last_row)
