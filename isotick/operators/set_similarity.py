"""Find sets with high Jaccard similarity without comparing all pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotick.operators.lookup import join_summary
from isotick.sources.workspace import materialize

# Bottom-k MinHash LSH: two sets share a bucket if their smallest item hashes in a band are equal.
# At a similarity of 0.8, only about 1 pair in 2,000 fails to collide in at least one band.
BANDS = 24
ITEMS_PER_BAND = 5
HOT_BUCKET_SIZE = 32

ROUNDING_TOLERANCE = 1e-9


def find_similar_sets(
    sets: DataFrame, threshold: float, crowded_bucket: int = HOT_BUCKET_SIZE
) -> DataFrame:
    """Return owner pairs ``a`` < ``b`` whose sets have a ``similarity`` of at least ``threshold``.

    ``sets`` has one row per ``owner``, with its distinct 64-bit ``items`` in ascending order. The
    similarity is exact, and identical sets are always found: they are deduplicated for the search
    and expanded back to their owners in the result. The bands are tuned for thresholds >= 0.8.
    """
    set_id = F.struct(
        *(F.xxhash64(F.lit(half), "items").alias(half) for half in ("high", "low"))
    )
    sets = materialize(sets.withColumn("set_id", set_id), "sets")
    unique_sets = sets.select("set_id", "items").dropDuplicates(["set_id"])
    unique_sets = materialize(
        unique_sets.withColumn("buckets", _buckets()), "unique-sets"
    )

    def select_with_suffix(df: DataFrame, column: str, suffix: str) -> DataFrame:
        return df.select("set_id", column).toDF(f"set_{suffix}", f"{column}_{suffix}")

    intersection_size = F.size(F.array_intersect("items_a", "items_b"))
    similarity = intersection_size / (
        F.size("items_a") + F.size("items_b") - intersection_size
    )
    similar_pairs = (
        _candidates(unique_sets, threshold, crowded_bucket)
        .join(select_with_suffix(unique_sets, "items", "a"), "set_a")
        .join(select_with_suffix(unique_sets, "items", "b"), "set_b")
        .select("set_a", "set_b", similarity.alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )
    duplicates = sets.groupBy("set_id").count().filter("count > 1")
    identical_pairs = duplicates.select("set_id", "set_id", F.lit(1.0)).toDF(
        *similar_pairs.columns
    )
    return (
        similar_pairs.unionByName(identical_pairs)
        .join(select_with_suffix(sets, "owner", "a"), "set_a")
        .join(select_with_suffix(sets, "owner", "b"), "set_b")
        .filter("set_a != set_b OR owner_a < owner_b")
        .select(
            F.least("owner_a", "owner_b").alias("a"),
            F.greatest("owner_a", "owner_b").alias("b"),
            "similarity",
        )
    )


def _buckets() -> Column:
    def hash_band(band: Column) -> Column:
        sorted_hashes = F.sort_array(
            F.transform("items", lambda item: F.xxhash64(band, item))
        )
        return F.xxhash64(F.slice(sorted_hashes, 1, ITEMS_PER_BAND))

    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), hash_band)


def _candidates(
    unique_sets: DataFrame, threshold: float, crowded_bucket: int
) -> DataFrame:
    """Return candidate pairs that share a small bucket or, for sets in hot buckets, a rare item.

    Hot buckets occur when many mostly dissimilar sets share a common subset.
    """
    bucketed = unique_sets.select("set_id", F.explode("buckets").alias("bucket"))
    sizes = materialize(
        bucketed.groupBy("bucket").count().filter("count > 1"), "bucket-sizes"
    )
    collisions = bucketed.join(sizes, "bucket")
    is_hot = F.col("count") > crowded_bucket
    postings = collisions.filter(~is_hot).select(
        "set_id", "bucket", F.lit(True).alias("hosts")
    )
    if not sizes.filter(is_hot).isEmpty():
        hot_sets = unique_sets.join(collisions.filter(is_hot), "set_id", "semi")
        postings = postings.union(
            materialize(_select_prefix_items(hot_sets, threshold), "rare-items")
        )
    return (
        postings.select(F.col("set_id").alias("guest"), "bucket")
        .join(postings.filter("hosts"), "bucket")
        .filter("guest != set_id")
        .select(F.least("guest", "set_id"), F.greatest("guest", "set_id"))
        .toDF("set_a", "set_b")
        .distinct()
    )


def _select_prefix_items(unique_sets: DataFrame, threshold: float) -> DataFrame:
    """Select enough of each set's rarest items that any two similar sets must share one.

    The smaller set of a pair can have fewer unshared items, so a shorter indexing prefix (flagged
    by ``hosts``) is enough. Sets that only share a large common subset never become candidates.
    This is the prefix filter from Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection" (2008); it has no false negatives.
    """

    def is_in_prefix(fraction: float) -> Column:
        return F.col("place") - 1 <= F.col("size") * (fraction + ROUNDING_TOLERANCE)

    items = unique_sets.select(
        "set_id", F.size("items").alias("size"), F.explode("items").alias("item")
    )
    frequency_window = Window.partitionBy("set_id").orderBy("count", "item")
    return (
        join_summary(items, items.groupBy("item").count(), ["item"])
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(is_in_prefix(1 - threshold) & (F.col("count") > 1))
        .select(
            "set_id",
            "item",
            is_in_prefix((1 - threshold) / (1 + threshold)).alias("hosts"),
        )
    )
