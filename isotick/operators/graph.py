"""Connected components and chain resolution in a logarithmic number of passes.

Each pass is materialized to shared storage, so losing an executor costs at most one pass. All joins
use ``Lookup``, since a high-degree node, large component or common chain end can cause heavy skew.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotick.operators.lookup import Lookup
from isotick.sources.workspace import materialize

JUMPS_PER_PASS = 3


def connected_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``member`` with its component's minimum member (``group``) and its ``size``.

    ``members`` has one row per ``member``, with the ``node`` it belongs to. ``edges`` connects
    nodes ``a`` and ``b``. A component contains all members whose nodes are transitively connected.
    """
    if mappings := _contract_graph(edges):
        members = _remap_nodes(
            members, "node", reduce(_compose_mappings, reversed(mappings))
        )
    labeled = materialize(members, "placed-members")
    groups = labeled.groupBy("node").agg(
        F.min("member").alias("group"), F.count("*").alias("size")
    )
    return (
        Lookup.stored(groups, ["node"], "groups")
        .join(labeled)
        .select("member", "group", "size")
    )


def _contract_graph(edges: DataFrame) -> list[Lookup]:
    """Contract each component to a single node and return the node mapping from each pass.

    Each pass draws a new random ranking, maps every node to the lowest-ranked of itself and its
    neighbours, and drops self-loops. The graph shrinks by a constant factor per pass (based on
    Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). Neighbours of a
    high-degree node are only aggregated, never collected or paired.
    """
    a, b = F.col("a"), F.col("b")

    def normalize_edges(df: DataFrame) -> DataFrame:
        ordered = df.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        return materialize(ordered.filter(a != b).distinct(), "links")

    def rank(node: Column) -> Column:
        return F.xxhash64(F.lit(len(mappings)), node)

    mappings: list[Lookup] = []
    edges = normalize_edges(edges)
    while not edges.isEmpty():
        min_node = F.when(rank(a) <= rank(b), a).otherwise(b)
        candidates = edges.select(
            F.explode(F.array(a, b)).alias("source"), min_node.alias("target")
        )
        min_target = F.min_by("target", rank(F.col("target"))).alias("target")
        parents = _build_node_mapping(candidates.groupBy("source").agg(min_target))
        ancestors = parents.rows.toDF("source", "target")
        for _ in range(JUMPS_PER_PASS - 1):
            ancestors = _remap_nodes(ancestors, "target", parents)
        mappings.append(mapping := _build_node_mapping(ancestors))
        edges = normalize_edges(
            _remap_nodes(_remap_nodes(edges, "a", mapping), "b", mapping)
        )
    return mappings


def _build_node_mapping(pairs: DataFrame) -> Lookup:
    return Lookup.stored(pairs.toDF("_source", "_target"), ["_source"], "moves")


def _compose_mappings(later: Lookup, earlier: Lookup) -> Lookup:
    """Compose two node mappings by applying ``later`` to the targets of ``earlier``."""
    return _build_node_mapping(
        _remap_nodes(earlier.rows.toDF("source", "target"), "target", later)
    )


def _remap_nodes(df: DataFrame, node_col: str, mapping: Lookup) -> DataFrame:
    """Replace each node in ``node_col`` with its target, leaving unmapped nodes unchanged."""
    joined_df = mapping.join(df.withColumn("_source", F.col(node_col)), "left")
    return joined_df.withColumn(node_col, F.coalesce("_target", node_col)).select(
        df.columns
    )


def follow_chains(edges: DataFrame) -> DataFrame:
    """Resolve each ``source`` to its final ``target``, last edge ``label`` and number of ``hops``.

    ``edges`` must be acyclic, with at most one row per ``source``. Pointer jumping multiplies the
    path length in each pass, and finished paths are not rewritten.
    """
    paths = edges.select("source", "target", "label", F.lit(1).alias("hops"))
    paths = materialize(paths.withColumn("finished", F.lit(False)), "paths")
    finished_paths: list[DataFrame] = []
    while True:
        all_paths = reduce(DataFrame.unionByName, finished_paths, paths)
        active_paths = paths.filter(~F.col("finished"))
        if active_paths.isEmpty():
            return all_paths.drop("finished")
        finished_paths.append(paths.filter("finished"))
        suffix = F.struct("target", "label", "hops", "finished").alias("on")
        path_lookup = Lookup(
            all_paths.select(F.col("source").alias("target"), suffix), ["target"]
        )
        for _ in range(JUMPS_PER_PASS):
            active_paths = _extend_paths(active_paths, path_lookup)
        paths = materialize(active_paths, "paths")


def _extend_paths(paths: DataFrame, path_lookup: Lookup) -> DataFrame:
    return path_lookup.join(paths, "left").select(
        "source",
        F.coalesce("on.target", "target").alias("target"),
        F.coalesce("on.label", "label").alias("label"),
        (F.col("hops") + F.coalesce("on.hops", F.lit(0))).alias("hops"),
        F.coalesce("on.finished", F.lit(True)).alias("finished"),
    )
