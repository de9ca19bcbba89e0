"""Cluster near-duplicate documents into connected components without listing all similar pairs.

Any two texts that share a bucket and meet the threshold end up in the same duplicate class, and
every link is verified against the texts themselves. Comparisons run in *tiles*, size-bounded units
of work in which a task compares only texts that are not yet connected:

1. Exact duplicates are collapsed into one text.
2. Texts that share buckets are grouped into neighbourhoods, so each is shuffled about once.
3. The few buckets that still span several classes and tiles are searched exhaustively. Hot buckets
   are first pruned by counting, to skip pairs of texts with too few shared elements to match.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotick.llm.corpus import (
    ROW_KEY,
    text_digest,
    select_keyed_texts,
    null_to_empty,
    materialize_with_shuffle_cleanup,
)
from isotick.llm.workers import map_partitions, make_row_udf
from isotick.operators.graph import connected_components
from isotick.operators.lookup import Lookup

TILE_BYTES = 8 * 2**20
# Fixed overhead added to each text's size, which also bounds the number of texts per tile.
ROW_BYTES = 2**12
# Above this many blocks to pair, counting a bucket's elements is cheaper than processing its tiles.
HOT_BUCKET_BLOCKS = 4

_CLASS_KEY = ["class_id", "class_version"]
_ROUNDING_TOLERANCE = 1e-9


class SimilarityMeasure(Protocol):
    """Texts are similar if the Jaccard similarity of their elements is at least ``threshold``."""

    threshold: float

    def elements(self, text: str) -> np.ndarray:
        """Return the text's elements as a non-empty array of distinct 64-bit hashes."""

    def buckets(self, text: str) -> np.ndarray:
        """Return distinct 64-bit bucket hashes; similar texts share at least one."""


def assign_duplicate_classes(
    documents_df: DataFrame, measure: SimilarityMeasure, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return each row's ``ROW_KEY``, ``class_id`` and ``is_first`` (marks the representative).

    The class id is the smallest ``doc_id`` in the class, and is null only if every ``doc_id`` is.
    Null text is treated as empty. Duplicate input rows produce duplicate output rows.
    """
    buckets_udf = make_row_udf(
        lambda text: measure.buckets(text).view(np.int64), "array<long>"
    )
    sketches_df = select_keyed_texts(documents_df).select(
        *ROW_KEY,
        text_digest("text").alias("digest"),
        (F.octet_length("text").cast("long") + ROW_BYTES).alias("bytes"),
        buckets_udf("text").alias("buckets"),
    )
    sketches_df = materialize_with_shuffle_cleanup(sketches_df, "sketches")
    min_member = F.min(F.struct(F.isnull("doc_id").alias("lacks_id"), *ROW_KEY)).alias(
        "member"
    )
    nodes_df = sketches_df.groupBy("digest", "bytes").agg(
        min_member, F.first("buckets").alias("buckets")
    )
    nodes_df = materialize_with_shuffle_cleanup(
        nodes_df.withColumn("node", F.monotonically_increasing_id()), "texts"
    )

    texts_df = select_keyed_texts(documents_df).groupBy(
        text_digest("text").alias("digest")
    )
    texts_df = texts_df.agg(F.first("text").alias("text"))
    candidates_df = materialize_with_shuffle_cleanup(
        _find_candidates(nodes_df, tile_bytes).join(texts_df, "digest"), "suspects"
    )

    classes_df = nodes_df.join(
        _cluster_candidates(candidates_df, measure, tile_bytes), "digest", "left"
    ).select(
        "digest",
        F.coalesce("class_id", "member.doc_id").alias("class_id"),
        F.coalesce("class_version", "member.version").alias("class_version"),
    )
    is_first = F.equal_null("doc_id", "class_id") & (
        F.col("version") == F.col("class_version")
    )
    return (
        Lookup.stored(classes_df, ["digest"], "leaders")
        .join(sketches_df.select(*ROW_KEY, "digest"))
        .select(*ROW_KEY, "class_id", is_first.alias("is_first"))
    )


def drop_duplicates(documents_df: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per duplicate class, preserving all columns."""
    representatives_df = assign_duplicate_classes(documents_df, measure).filter(
        "is_first"
    )
    join_key = F.struct("doc_id", F.xxhash64(null_to_empty("text")).alias("version"))
    return (
        documents_df.select(join_key.alias("key"), F.struct("*").alias("row"))
        .groupBy("key")
        .agg(F.first("row").alias("row"))
        .join(
            representatives_df.select(F.struct(*ROW_KEY).alias("key")).distinct(), "key"
        )
        .select("row.*")
    )


def _find_candidates(nodes_df: DataFrame, tile_bytes: int) -> DataFrame:
    """Return the texts that share a bucket, with their shared ``buckets`` and initial ``tiles``.

    A text's neighbourhood (``home``) is found in two hops, each to the lowest node sharing a bucket.
    A neighbourhood too large for one tile is hash-partitioned with two seeds, so its tiles overlap.
    """
    entries_df = nodes_df.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets_df = entries_df.groupBy("bucket").agg(
        F.min("node").alias("low"), F.count("*").alias("size")
    )
    shared_buckets_df = materialize_with_shuffle_cleanup(
        shared_buckets_df.filter("size > 1").drop("size"), "shared-buckets"
    )
    candidates_df = (
        Lookup(shared_buckets_df, ["bucket"])
        .join(entries_df)
        .groupBy("node")
        .agg(F.min("low").alias("low"), F.collect_list("bucket").alias("buckets"))
        .join(nodes_df.drop("buckets"), "node")
    )
    candidates_df = materialize_with_shuffle_cleanup(candidates_df, "suspect-buckets")

    next_hop_df = candidates_df.select(
        F.col("node").alias("low"), F.col("low").alias("home")
    )
    neighbourhoods = (
        candidates_df.groupBy("low")
        .agg(F.sum("bytes").alias("bytes"))
        .join(next_hop_df, "low")
    )
    tile_counts_df = neighbourhoods.groupBy("home").agg(
        F.ceil(F.sum("bytes") / tile_bytes).alias("n_tiles")
    )
    neighbourhoods = Lookup.stored(
        neighbourhoods.drop("bytes").join(tile_counts_df, "home"), ["low"], "homes"
    )

    tile_ids = [
        F.xxhash64("home", F.lit(seed), _hash_partition(F.col("n_tiles"), seed))
        for seed in (0, 1)
    ]
    tiles = F.when(F.col("n_tiles") > 1, F.array(tile_ids)).otherwise(
        F.array(tile_ids[0])
    )
    assigned_df = neighbourhoods.join(candidates_df)
    return assigned_df.select(
        "node", "member", "digest", "bytes", "buckets", tiles.alias("tiles")
    )


def _hash_partition(n_partitions: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(seed)), n_partitions)


def _cluster_candidates(
    candidates_df: DataFrame, measure: SimilarityMeasure, tile_bytes: int
) -> DataFrame:
    """Return each candidate's ``digest`` with its group's ``class_id`` and ``class_version``."""
    initial_tiles_df = candidates_df.withColumns(
        {"bucket": F.lit(None).cast("long"), "group": F.col("node")}
    )
    links_df = _find_links_in_tiles(
        initial_tiles_df.withColumn("tile", F.explode("tiles")), measure
    )

    # A tile links each text directly to the lowest node in its group, so a connected components
    # search is only needed where tiles overlap.
    min_group_df = links_df.groupBy(F.col("a").alias("node")).agg(
        F.min("b").alias("group")
    )
    grouped_df = candidates_df.drop("text").join(min_group_df, "node", "left")
    grouped_df = materialize_with_shuffle_cleanup(
        grouped_df.withColumn("group", F.coalesce("group", "node")), "first-groups"
    )
    node_groups_df = grouped_df.select("node", "group")
    group_links_df = links_df.join(node_groups_df.toDF("a", "one"), "a").join(
        node_groups_df.toDF("b", "other"), "b"
    )
    group_links_df = (
        group_links_df.filter("one != other")
        .select("one", "other")
        .distinct()
        .toDF("a", "b")
    )
    grouped_df = _merge_linked_groups(
        grouped_df, materialize_with_shuffle_cleanup(group_links_df, "bridges")
    )

    remaining_tiles_df = _build_remaining_tiles(
        grouped_df, candidates_df.select("node", "text"), measure, tile_bytes
    )
    grouped_df = _merge_linked_groups(
        grouped_df, _find_links_in_tiles(remaining_tiles_df, measure)
    )
    min_member = F.min("member")
    representatives_df = (
        grouped_df.groupBy("group")
        .agg(min_member.doc_id, min_member.version)
        .toDF("group", *_CLASS_KEY)
    )
    return (
        Lookup.stored(representatives_df, ["group"], "firsts")
        .join(grouped_df)
        .select("digest", *_CLASS_KEY)
    )


def _merge_linked_groups(grouped_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Relabel groups connected by ``links_df`` with the lowest group id in their component."""
    if links_df.isEmpty():
        return grouped_df
    nodes_df = links_df.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    components = connected_components(
        nodes_df.withColumn("member", F.col("node")), links_df
    )
    components = Lookup.stored(
        components.drop("size").toDF("group", "united"), ["group"], "united-groups"
    )
    merged_df = components.join(grouped_df, "left").withColumn(
        "group", F.coalesce("united", "group")
    )
    return materialize_with_shuffle_cleanup(merged_df.drop("united"), "groups")


def _build_remaining_tiles(
    grouped_df: DataFrame,
    texts_df: DataFrame,
    measure: SimilarityMeasure,
    tile_bytes: int,
) -> DataFrame:
    """Build tiles covering each bucket's cross-party pairs that have not been compared yet.

    A ``party`` is a set of texts that need not be compared with each other: a single group or, in a
    hot bucket, all groups excluded by ``_find_linkable_groups``, such as pages sharing a template.
    """
    tile = F.col("tiles")[0].alias("tile")
    bucket = F.explode("buckets").alias("bucket")
    entries_df = grouped_df.select("node", "group", "bytes", tile, bucket)
    parties_df = entries_df.withColumn("party", F.col("group"))
    bucket_lookup = _find_unresolved_buckets(parties_df, tile_bytes)
    unresolved_df = bucket_lookup.join(parties_df)
    is_hot = F.col("n_others") > HOT_BUCKET_BLOCKS
    if not bucket_lookup.rows.filter(is_hot).isEmpty():
        hot_entries_df = materialize_with_shuffle_cleanup(
            unresolved_df.filter(is_hot).select(entries_df.columns), "crowd"
        )
        linkable_lookup = _find_linkable_groups(
            hot_entries_df.select("node", "group").distinct().join(texts_df, "node"),
            measure,
        )
        parties_df = linkable_lookup.join(hot_entries_df, "left").fillna(-1, "party")
        pruned_df = _find_unresolved_buckets(parties_df, tile_bytes).join(parties_df)
        unresolved_df = unresolved_df.filter(~is_hot).unionByName(pruned_df)
    return (
        _assign_block_pair_tiles(unresolved_df)
        .join(grouped_df.select("node", "buckets"), "node")
        .join(texts_df, "node")
    )


def _find_linkable_groups(texts_df: DataFrame, measure: SimilarityMeasure) -> Lookup:
    """Return groups covering at least one end of every cross-group link, each as its own ``party``.

    Two sets with Jaccard similarity ``t`` share at least ``2t / (1 + t)`` of the smaller set, so at
    least that fraction of its elements occurs in more than one group.
    """
    elements_udf = make_row_udf(
        lambda text: measure.elements(text).view(np.int64), "array<long>"
    )
    sets_df = materialize_with_shuffle_cleanup(
        texts_df.select("node", "group", elements_udf("text").alias("set")),
        "element-sets",
    )
    size = F.size("set").alias("size")
    element = F.explode("set").alias("element")
    elements_df = sets_df.select("*", size).select("node", "group", "size", element)
    group_ranges_df = elements_df.groupBy("element").agg(
        F.min("group").alias("low"), F.max("group").alias("high")
    )
    min_overlap_ratio = (
        2 * measure.threshold / (1 + measure.threshold) - _ROUNDING_TOLERANCE
    )
    linkable_df = (
        Lookup.stored(
            group_ranges_df.filter("low < high").select("element"),
            ["element"],
            "common-elements",
        )
        .join(elements_df, "semi")
        .groupBy("node", "group", "size")
        .count()
        .filter(F.col("count") >= min_overlap_ratio * F.col("size"))
        .select("group", F.col("group").alias("party"))
    )
    return Lookup.stored(linkable_df.distinct(), ["group"], "linkable-groups")


def _find_unresolved_buckets(entries_df: DataFrame, tile_bytes: int) -> Lookup:
    """Return the buckets that span multiple parties and tiles, with their block counts."""
    is_unresolved = (F.count("*") > 1) & (F.min("low_tile") != F.max("high_tile"))
    bucket_stats_df = (
        entries_df.groupBy("bucket", "party")
        .agg(
            F.sum("bytes").alias("bytes"),
            F.min("tile").alias("low_tile"),
            F.max("tile").alias("high_tile"),
        )
        .groupBy("bucket")
        .agg(
            F.max_by("party", "bytes").alias("largest"),
            F.ceil(F.max("bytes") / tile_bytes).alias("n_largest"),
            F.ceil((F.sum("bytes") - F.max("bytes")) / tile_bytes).alias("n_others"),
            is_unresolved.alias("is_open"),
        )
    )
    return Lookup.stored(bucket_stats_df.filter("is_open"), ["bucket"], "open-buckets")


def _assign_block_pair_tiles(unresolved_df: DataFrame) -> DataFrame:
    """Replicate each entry of an unresolved bucket once per ``tile`` it belongs to.

    A bucket is split into blocks, with its largest party in the last ones, and each tile is a pair
    of blocks. The last blocks are not paired with each other, so work is linear in that party's size.
    """
    n_largest = F.col("n_largest")
    n_others = F.col("n_others")
    block = F.col("block")
    in_largest = F.col("party") == F.col("largest")
    block_id = F.when(in_largest, n_others + _hash_partition(n_largest, 2)).otherwise(
        _hash_partition(n_others, 2)
    )
    max_paired_block = n_others + F.when(in_largest, 0).otherwise(n_largest) - 1
    block_pair = F.least(block, "partner"), F.greatest(block, "partner")
    return (
        unresolved_df.withColumn("block", block_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), max_paired_block)))
        .filter(block != F.col("partner"))
        .select(
            "node", "group", "bucket", F.xxhash64("bucket", *block_pair).alias("tile")
        )
    )


def _find_links_in_tiles(df: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Return links between groups ``a`` and ``b``; a tile emits fewer links than it has texts."""

    def find_links(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        for (_, bucket), tile_rows in groupby(rows, itemgetter(0, 1)):
            _, _, groups, buckets, texts = zip(*tile_rows)
            merged_groups = (
                _Tile(texts, buckets, measure).merge(np.array(groups), bucket).tolist()
            )
            yield from {
                (old, new) for old, new in zip(groups, merged_groups) if old != new
            }

    tiles_df = df.select("tile", "bucket", "group", "buckets", "text").repartition(
        "tile"
    )
    links_df = map_partitions(
        tiles_df.sortWithinPartitions("tile", "bucket"), find_links, "a long, b long"
    )
    return materialize_with_shuffle_cleanup(links_df, "tile-links")


class _Tile:
    """The texts that a task holds in memory at once, with an inverted index of their buckets."""

    def __init__(
        self,
        texts: Sequence[str],
        buckets: Sequence[np.ndarray],
        measure: SimilarityMeasure,
    ):
        self._threshold = measure.threshold
        self._buckets = buckets
        element_sets = [measure.elements(text) for text in texts]
        self._sizes = np.array([len(elements) for elements in element_sets])
        unique_elements, element_ids = np.unique(
            np.concatenate(element_sets), return_inverse=True
        )
        self._sets = np.split(element_ids, np.cumsum(self._sizes)[:-1])
        self._marks = np.zeros(len(unique_elements), bool)
        inverted_index: dict[int, list[int]] = {}
        for text_idx, text_buckets in enumerate(buckets):
            for bucket in text_buckets.tolist():
                inverted_index.setdefault(bucket, []).append(text_idx)
        self._holders = {
            bucket: np.array(postings) for bucket, postings in inverted_index.items()
        }

    def merge(self, groups: np.ndarray, bucket: int | None) -> np.ndarray:
        """Merge the groups of similar texts in place and return each text's group id.

        Candidates are compared in growing batches, since one match skips the rest of its group.
        """
        for text_idx in range(len(groups)):
            candidates = self._partners(text_idx, bucket)
            batch_size = 2
            while len(candidates := candidates[groups[candidates] != groups[text_idx]]):
                matches = self._similar(text_idx, candidates[:batch_size])
                if len(matches):
                    linked_groups = np.append(groups[matches], groups[text_idx])
                    groups[np.isin(groups, linked_groups)] = linked_groups.min()
                candidates = candidates[batch_size:]
                batch_size = 4 * batch_size
        return groups

    def _partners(self, text_idx: int, bucket: int | None) -> np.ndarray:
        """Return indices of earlier texts that share buckets with this one, most shared first.

        If ``bucket`` is given, texts that share a lower bucket are skipped; they are compared there.
        """
        scores = np.zeros(len(self._sets), np.int64)
        text_buckets = self._buckets[text_idx]
        for text_bucket in text_buckets.tolist():
            scores[self._holders[text_bucket]] += (
                1 if bucket is None or text_bucket >= bucket else -len(text_buckets)
            )
        candidates = np.flatnonzero(scores[:text_idx] > 0)
        return candidates[np.argsort(-scores[candidates])]

    def _similar(self, text_idx: int, candidates: np.ndarray) -> np.ndarray:
        size = self._sizes[text_idx]
        sizes = self._sizes[candidates]
        candidates = candidates[
            np.minimum(size, sizes) / np.maximum(size, sizes) >= self._threshold
        ]
        if not len(candidates):
            return candidates
        sizes = self._sizes[candidates]
        self._marks[self._sets[text_idx]] = True
        is_shared = self._marks[
            np.concatenate([self._sets[candidate] for candidate in candidates.tolist()])
        ]
        self._marks[self._sets[text_idx]] = False
        intersection_sizes = np.add.reduceat(
            is_shared, np.cumsum(sizes) - sizes, dtype=np.int32
        )
        return candidates[
            intersection_sizes / (size + sizes - intersection_sizes) >= self._threshold
        ]
