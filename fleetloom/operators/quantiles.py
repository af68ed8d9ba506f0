"""Exact order statistics per group, without sorting a large group in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    expr,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from fleetloom.sources.scratch import materialize

MAX_SORTED_VALUES = 200_000
_NUM_BINS = 1024
_TARGET_KEYS = ("group", "name")


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Callable[[Column], Column]],
    max_sorted: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Return each group's value at each named rank, where a rank is a function of the group size.

    Values in `value_col` must be finite. Ranks are 1-based and ascending, and null keys form groups.
    The search for each rank starts with the group's full value range. While that range holds more
    than `max_sorted` rows, a histogram narrows it to one bin, about 1000x per pass; the remaining
    values are sorted. `df` is read once per pass, so it should be cheap to read.
    """
    values = df.select(
        struct(*keys).alias("group"), col(value_col).cast("double").alias("value")
    )
    rank_structs = [
        struct(lit(name).alias("name"), rank_fn(col("size")).cast("long").alias("rank"))
        for name, rank_fn in ranks.items()
    ]
    targets = materialize(
        values.groupBy("group")
        .agg(*_range_aggregates())
        .select("*", inline(array(*rank_structs)))
    )

    needs_narrowing = (col("size") > max_sorted) & (col("low") < col("high"))
    equal_width_bin = expr(f"floor((value - low) / (high - low) * {_NUM_BINS})")
    while not targets.filter(needs_narrowing).isEmpty():
        narrowed = _narrow_target_ranges(
            values, targets.filter(needs_narrowing), equal_width_bin
        )
        targets = materialize(targets.filter(~needs_narrowing).unionByName(narrowed))

    resolved = _narrow_target_ranges(values, targets, col("value"))
    pivot_cols = [
        F.max(when(col("name") == name, col("low"))).alias(name) for name in ranks
    ]
    return resolved.groupBy("group").agg(*pivot_cols).select("group.*", *ranks)


def percentile_rank(percent: int) -> Callable[[Column], Column]:
    """Return a nearest-rank function that computes `ceil(size * percent / 100)` in integer arithmetic."""
    return lambda size: call_function("div", size * percent + 99, lit(100))


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per group, averaging the two middle values when the count is even."""
    ranks = {
        "lower": percentile_rank(50),
        "upper": lambda size: shiftright(size, 1) + 1,
    }
    return values_at_ranks(df, keys, value_col, ranks).select(
        *keys, expr("(lower + upper) / 2").alias(output_col)
    )


def _range_aggregates() -> list[Column]:
    return [
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _narrow_target_ranges(
    values: DataFrame, targets: DataFrame, bin_expr: Column
) -> DataFrame:
    """Narrow each target's range to the bin that contains its rank."""
    bins = (
        values.join(targets, "group")
        .filter("value BETWEEN low AND high")
        .groupBy(*_TARGET_KEYS, "rank", bin_expr.alias("bin"))
        .agg(*_range_aggregates())
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*_TARGET_KEYS).orderBy("bin")
    ) - col("size")
    return (
        bins.withColumn("rank", col("rank") - preceding_count)
        .filter("rank BETWEEN 1 AND size")
        .drop("bin")
    )
