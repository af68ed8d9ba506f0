"""Single-linkage clustering of geographic points that avoids all-pairs comparisons in dense areas.

Space is partitioned into cubes small enough that all points in a cube are linked. Two nearby cubes
are linked if any pair of their points is within the radius. A small sample from each cube nearly
always decides this; otherwise both cubes are subdivided, and only the child boxes whose bounds
are within the radius are checked again. The clusters are exact.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    row_number,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from fleetloom.functions.geo import chord_km
from fleetloom.functions.vectors import AXES, cube_number, forward_offsets, point_at
from fleetloom.operators.graphs import connected_components
from fleetloom.sources.scratch import materialize

SAMPLES_PER_BOX = 24

# After this many subdivisions, a box is smaller than the precision of its coordinates.
_MAX_DEPTH = 40


def cluster_within_radius(
    points: DataFrame,
    group_col: str,
    radius_km: float,
    sample_size: int = SAMPLES_PER_BOX,
) -> DataFrame:
    """Add a `cluster` ID shared by points in the same group that are connected by hops of at most `radius_km`.

    `points` must have `lat` and `lng` columns, and is read twice.
    """
    max_chord = chord_km(radius_km)
    cube_size = max_chord / math.sqrt(3) * (1 - 1e-6)
    indexed = points.withColumn("point", point_at("lat", "lng")).withColumn(
        "cube", cube_number("point", cube_size)
    )
    distinct_points = materialize(
        indexed.select(col(group_col).alias("graph"), "cube", "point.*").distinct()
    )
    components = connected_components(
        _find_linked_cubes(distinct_points, cube_size, max_chord, sample_size)
    )
    labels = components.selectExpr(f"graph AS {group_col}", "node AS cube", "component")
    return indexed.join(labels, [group_col, "cube"], "left").select(
        *points.columns, coalesce("component", "cube").alias("cluster")
    )


def _find_linked_cubes(
    points: DataFrame, cube_size: float, max_chord: float, sample_size: int
) -> DataFrame:
    boxes = materialize(_summarize_boxes(points, cube_size, sample_size))
    offsets = forward_offsets(math.ceil(max_chord / cube_size))
    # Most neighbouring cubes are empty, so filter to occupied pairs before joining the boxes and their samples.
    pairs = (
        boxes.select(
            "graph", col("cube").alias("src"), explode(offsets).alias("offset")
        )
        .withColumn("dst", col("src") + col("offset"))
        .join(boxes.selectExpr("graph", "cube AS dst"), ["graph", "dst"], "left_semi")
        .join(boxes.selectExpr("graph", "cube AS src", "box AS a"), ["graph", "src"])
        .join(boxes.selectExpr("graph", "cube AS dst", "box AS b"), ["graph", "dst"])
    )

    box_distance_sq = " + ".join(
        f"pow(greatest(a.low_{v} - b.high_{v}, b.low_{v} - a.high_{v}, 0), 2)"
        for v in AXES
    )
    point_distance_sq = " + ".join(f"pow(p.{v} - q.{v}, 2)" for v in AXES)
    is_linked = f"exists(a.witnesses, p -> exists(b.witnesses, q -> {point_distance_sq} <= {max_chord**2}d))"
    edge_cols, links = ["graph", "src", "dst"], []
    for depth in range(1, _MAX_DEPTH):
        evaluated = materialize(
            pairs.filter(f"{box_distance_sq} <= {max_chord**2}d").selectExpr(
                *edge_cols,
                "a.index AS a_parent",
                "b.index AS b_parent",
                f"{is_linked} AS is_linked",
                f"greatest(a.size, b.size) > {sample_size} AS has_more",
            )
        )
        links.append(evaluated.filter("is_linked").select(*edge_cols))
        unresolved = evaluated.filter("has_more AND NOT is_linked").join(
            links[-1], edge_cols, "left_anti"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, links)
        cubes_to_split = unresolved.selectExpr("graph", "stack(2, src, dst) AS cube")
        children = materialize(
            _summarize_boxes(
                points.join(cubes_to_split, ["graph", "cube"], "left_semi"),
                cube_size / 2**depth,
                sample_size,
            )
        )
        pairs = unresolved
        for side in "ab":
            parent = transform("box.index", lambda index: shiftright(index, 1)).alias(
                f"{side}_parent"
            )
            pairs = pairs.join(
                children.select("graph", parent, col("box").alias(side)),
                ["graph", f"{side}_parent"],
            )
    raise RuntimeError(
        "some points lie too close together for their links to be decided"
    )


def _summarize_boxes(
    points: DataFrame, side_length: float, sample_size: int
) -> DataFrame:
    """Return the point count, bounds and sampled points of each occupied box with the given side length."""
    box_keys = ["graph", "cube", "index"]
    indexed = points.withColumn(
        "index", array(*(floor(col(axis) / side_length) for axis in AXES))
    )
    extents = indexed.groupBy(*box_keys).agg(
        count("*").alias("size"),
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
    )
    # Spark applies this limit in each task before the shuffle, so no task receives all points of a dense box.
    rank = row_number().over(Window.partitionBy(*box_keys).orderBy(xxhash64(*AXES)))
    sampled_points = indexed.withColumn("rank", rank).filter(col("rank") <= sample_size)
    samples = sampled_points.groupBy(*box_keys).agg(
        collect_list(struct(*AXES)).alias("witnesses")
    )
    boxes = extents.join(samples, box_keys)
    return boxes.select("graph", "cube", struct(*boxes.columns[2:]).alias("box"))
