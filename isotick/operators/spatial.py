"""Exact neighbour searches on a sphere, implemented as equi-joins on a 3D grid of cubes.

Each point has a unique ``name`` and a ``position``. Multiple points may share a position.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotick.functions.sphere import AXES, EARTH_RADIUS_M, distance_m, vector_length
from isotick.operators.graph import connected_components
from isotick.operators.lookup import Lookup, join_summary
from isotick.session import get_shuffle_partitions
from isotick.sources.workspace import materialize

# Cube side lengths in metres, from 16 m up to more than the Earth's diameter.
CUBE_SIDES = [4**power for power in range(2, 13)]
# Smallest side length at which every cube on Earth can be given a unique id.
FINEST_SIDE = 8

# Padding added to the search radius, because distances are rounded to whole metres.
TOLERANCE_M = 1


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest neighbours of each point at any distance, breaking ties by name.

    The result has ``name``, ``neighbour_no``, ``neighbour`` and ``distance_m``. Each position gets
    a search radius guaranteed to contain its neighbours, then probes a grid with cubes of about
    that size. This keeps the candidate set small in both dense and sparse regions.
    """
    # Only the first k + 1 names at each position can be neighbours of any point.
    rank_in_position = F.row_number().over(
        Window.partitionBy("position").orderBy("name")
    )
    eligible = points.withColumn("place", rank_in_position).filter(
        F.col("place") <= k + 1
    )
    eligible = materialize(
        _with_search_radius(materialize(eligible, "points"), k), "reaches"
    )

    query_points = eligible.filter("place = 1").select("position", "reach", "side")
    sides_in_use = query_points.agg(F.collect_set("side")).first()[0] or CUBE_SIDES[:1]
    # Repartition for full parallelism: the search costs far more than the input size suggests.
    repartitioned = eligible.repartition(
        get_shuffle_partitions(points.sparkSession), "name"
    )
    candidates = repartitioned.select(
        F.col("name").alias("neighbour"),
        F.col("position").alias("there"),
        F.explode(F.lit(sides_in_use)).alias("side"),
    ).withColumn("cube", _cube_id(F.col("there"), F.col("side")))
    sort_cols = ["distance_m", "neighbour"]
    nearest = (
        Lookup(
            _probe_cubes(query_points, F.col("reach"), F.col("side")), ["side", "cube"]
        )
        .join(candidates)
        .withColumn("distance_m", distance_m(F.col("position"), F.col("there")))
        .filter("distance_m <= reach")
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("position").orderBy(sort_cols)),
        )
        .filter(F.col("place") <= k + 1)
        .select("position", *sort_cols)
    )
    neighbour_no = F.row_number().over(Window.partitionBy("name").orderBy(sort_cols))
    return (
        join_summary(points, nearest, ["position"])
        .filter("name != neighbour")
        .select("name", neighbour_no.alias("neighbour_no"), "neighbour", "distance_m")
        .filter(F.col("neighbour_no") <= k)
    )


def _with_search_radius(points: DataFrame, k: int) -> DataFrame:
    """Add a search radius (``reach``) containing at least ``k`` other points, and a cube ``side``.

    Points adjacent on a Z-order curve tend to be close, so the k-th nearest of the k preceding
    and k following points gives a tight upper bound. Any k points would give a valid bound.
    """
    position = F.col("position")
    z_order_window = Window.partitionBy("stretch").orderBy("curve", "position", "name")
    adjacent = [
        F.lag(position, offset).over(z_order_window)
        for offset in range(-k, k + 1)
        if offset
    ]
    distances = F.transform(
        F.array_compact("beside"), lambda other: distance_m(position, other)
    )
    radius = F.least(
        F.get(F.sort_array(distances), k - 1) + TOLERANCE_M, F.lit(4 * EARTH_RADIUS_M)
    )
    side_candidates = [F.when(F.col("reach") <= side, side) for side in CUBE_SIDES[:-1]]
    return (
        points.withColumn("curve", _z_order(position))
        .repartitionByRange("curve")
        .withColumn("stretch", F.spark_partition_id())
        .withColumn("beside", F.array(*adjacent))
        .select(*points.columns, radius.alias("reach"))
        .withColumn("side", F.coalesce(*side_candidates, F.lit(CUBE_SIDES[-1])))
    )


def _z_order(position: Column) -> Column:
    """Return the Morton code at 8 m resolution, interleaving bits by parsing binary as octal."""
    grid_coords = [F.floor((position[axis] + EARTH_RADIUS_M) / 8) for axis in AXES]
    x, y, z = (F.conv(F.bin(coord), 8, 10).cast("bigint") for coord in grid_coords)
    return x * 4 + y * 2 + z


def cluster_by_proximity(points: DataFrame, radius_m: int) -> DataFrame:
    """Cluster points by single linkage with a distance threshold of ``radius_m`` (at least 16).

    Returns the output of ``connected_components``. Graph nodes are cubes small enough that all
    their points are within the radius of each other, which avoids self-joining dense clusters.
    """
    if radius_m < CUBE_SIDES[0]:
        raise ValueError(f"the radius must be at least {CUBE_SIDES[0]} metres")
    side = 2 ** math.floor(math.log2(radius_m / math.sqrt(3)))
    binned = points.withColumn("node", _cube_id(F.col("position"), F.lit(side)))
    binned = materialize(binned, "points")
    edges = _find_edges_within_radius(
        binned.select("node", "position").distinct(), radius_m, side
    )
    return connected_components(
        binned.select(F.col("name").alias("member"), "node"), edges
    )


def _find_edges_within_radius(points: DataFrame, radius_m: int, side: int) -> DataFrame:
    """Return the node pairs (``a``, ``b``) that have positions within the radius of each other.

    Positions are joined to the bounding boxes of nodes in nearby blocks. Most pairs are pruned by
    the box or confirmed by its sample position. The rest are checked against progressively finer
    subdivisions of ``b``, which avoids an all-pairs comparison between two dense nodes.
    """
    position = F.col("position")
    block_side = F.lit(8 * side)
    edge_cols = ["a", "b"]
    box_min, box_max = F.col("low"), F.col("high")
    box_offsets = [
        F.greatest(
            box_min[axis] - position[axis], position[axis] - box_max[axis], F.lit(0)
        )
        for axis in AXES
    ]
    is_within_radius = distance_m(position, F.col("there")) <= radius_m
    probes = _probe_cubes(
        points.withColumnRenamed("node", "a"), F.lit(radius_m + TOLERANCE_M), block_side
    )
    candidates = probes.join(
        _compute_bounding_boxes(points, side, 8 * side), "cube"
    ).filter(F.col("a") < F.col("b"))
    edge_dfs = []
    while True:
        nearby = candidates.filter(
            vector_length(box_offsets) <= radius_m + TOLERANCE_M
        ).select(
            *edge_cols,
            "position",
            F.col("part").alias("cube"),
            is_within_radius.alias("settled"),
        )
        nearby = materialize(nearby, "near-nodes")
        edge_dfs.append(nearby.filter("settled").select(edge_cols).distinct())
        unresolved = join_summary(nearby, edge_dfs[-1], edge_cols, "anti").drop(
            "settled"
        )
        if side == FINEST_SIDE or unresolved.isEmpty():
            break
        side, parent_side = max(side // 8, FINEST_SIDE), side
        candidates = unresolved.join(
            _compute_bounding_boxes(points, side, parent_side), ["b", "cube"]
        )
    target_points = points.toDF("b", "there").withColumn(
        "cube", _cube_id(F.col("there"), F.lit(side))
    )
    pairwise_matches = unresolved.join(target_points, ["b", "cube"]).filter(
        is_within_radius
    )
    return reduce(DataFrame.unionByName, edge_dfs, pairwise_matches.select(edge_cols))


def _compute_bounding_boxes(
    points: DataFrame, side: int, parent_side: int
) -> DataFrame:
    """Return the bounding box, a sample position and the parent ``cube`` per node and ``part``."""
    position = F.col("position")
    return (
        points.groupBy(
            F.col("node").alias("b"), _cube_id(position, F.lit(side)).alias("part")
        )
        .agg(
            F.min(position).alias("there"),
            F.struct(*(F.min(position[axis]).alias(axis) for axis in AXES)).alias(
                "low"
            ),
            F.struct(*(F.max(position[axis]).alias(axis) for axis in AXES)).alias(
                "high"
            ),
        )
        .withColumn("cube", _cube_id(F.col("there"), F.lit(parent_side)))
    )


def _cube_id(position: Column, side: Column) -> Column:
    return _encode_cube_id([F.floor(position[axis] / side) for axis in AXES])


def _encode_cube_id(grid_coords: list[Column]) -> Column:
    x, y, z = grid_coords
    return (x * 2**21 + y) * 2**21 + z


def _probe_cubes(df: DataFrame, radius: Column, side: Column) -> DataFrame:
    """Explode each row into one row per ``cube`` within ``radius`` of its position on each axis."""
    probes = df
    for axis in AXES:
        centre = F.col("position")[axis]
        coord_range = F.sequence(
            F.floor((centre - radius) / side), F.floor((centre + radius) / side)
        )
        probes = probes.withColumn(axis, F.explode(coord_range))
    return probes.select(
        *df.columns, _encode_cube_id([F.col(axis) for axis in AXES]).alias("cube")
    )
