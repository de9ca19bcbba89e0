"""Exact similarity join on texts within Levenshtein distance 2, without comparing all pairs.

Each text is split evenly into ``CHUNKS`` chunks. Two edits affect at most two chunks, so a near
duplicate is identical outside some pair of chunks. Each text is therefore assigned one bucket per
pair, using everything outside the pair as the blocking key. Texts become candidates only if they
match on nearly their whole length, so a common suffix such as "holdings ltd" is not enough. The
number of buckets per text does not depend on its length.

Long texts that differ only in a serial number still produce a hot bucket. Hot buckets are searched
recursively on just the two excluded chunks.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotick.session import get_shuffle_partitions
from isotick.sources.workspace import materialize

CHUNKS = 12
MAX_EDITS = 2

# Above roughly this many texts, recursing into a bucket is cheaper than comparing all its pairs.
HOT_BUCKET_SIZE = 1024


def join_within_two_edits(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    crowded_bucket: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Join rows with equal ``keys`` whose ``text`` values are within edit distance 2.

    The right text is returned as ``matched_text`` and the distance as ``edits``. A left text
    generates nine times as many buckets as a right one, so pass the side with fewer distinct texts
    as ``left``.
    """
    probes = _distinct_texts(left, keys)
    targets = _distinct_texts(right, keys)
    sides = (
        df.withColumn("bucket", F.xxhash64(F.lit(0), *keys)) for df in (probes, targets)
    )
    right_aliases = {"text": "matched_text", "text_id": "matched_id"}
    matches = (
        _candidates(*sides, crowded_bucket)
        .distinct()
        .join(probes, "text_id")
        .join(targets.withColumnsRenamed(right_aliases), [*keys, "matched_id"])
        .withColumn("edits", F.levenshtein("text", "matched_text", MAX_EDITS))
        .filter(F.col("edits") >= 0)
        .drop("text_id", "matched_id")
    )
    return left.join(matches, [*keys, "text"]).join(
        right.withColumnsRenamed(right_aliases), [*keys, "matched_text"]
    )


def _distinct_texts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate texts per key and add ``text_id``. On a hash collision, both are compared."""
    texts = df.select(*keys, "text").dropna().distinct()
    return texts.withColumn("text_id", F.xxhash64(*keys, "text"))


def _candidates(
    probes: DataFrame, targets: DataFrame, crowded_bucket: int
) -> DataFrame:
    """Return candidate (``text_id``, ``matched_id``) pairs covering all matches per ``bucket``."""
    probe_df = _generate_probe_buckets(probes, growth=[-1, 0, 1])
    index_df = _generate_probe_buckets(targets, growth=[0])
    sizes = index_df.filter(F.length("text") > MAX_EDITS).groupBy("bucket").count()
    hot_buckets = materialize(
        sizes.filter(F.col("count") > crowded_bucket), "crowded-buckets"
    )

    def join_on_bucket(target_df: DataFrame) -> DataFrame:
        # Force a sort-merge join: Spark would size the exploded rows from their source texts and
        # broadcast them.
        matched = target_df.select(F.col("text_id").alias("matched_id"), "bucket").hint(
            "merge"
        )
        return probe_df.join(matched, "bucket").select("text_id", "matched_id")

    if hot_buckets.isEmpty():
        return join_on_bucket(index_df)
    hot_dfs = (
        materialize(df.join(hot_buckets, "bucket", "semi"), "crowd")
        for df in (probe_df, index_df)
    )
    return join_on_bucket(index_df.join(hot_buckets, "bucket", "anti")).union(
        _candidates(*hot_dfs, crowded_bucket)
    )


def _generate_probe_buckets(texts: DataFrame, growth: list[int]) -> DataFrame:
    """Generate a ``bucket`` per chunk pair and combination of length changes in ``growth``.

    Each bucket is that of an original that would yield this text if the two chunks changed length
    by those amounts. The contents of the two chunks become the new ``text``. One chunk growing by
    two is equivalent to it and its neighbour growing by one each.
    """
    first = F.col("first")
    second = F.col("second")
    text = F.col("text")
    shift = F.col("shift")
    total_shift = F.col("shift") + F.col("second_shift")

    def get_offset(chunk: Column) -> Column:
        return F.floor(chunk.cast("bigint") * F.col("size") / CHUNKS).cast("int")

    bounds = (
        get_offset(first),
        get_offset(first + 1) + shift,
        get_offset(second) + shift,
        get_offset(second + 1) + total_shift,
    )
    chunk_a, middle, chunk_b = (
        text.substr(start + 1, end - start) for start, end in pairwise(bounds)
    )
    prefix = F.left(text, bounds[0])
    suffix = F.substr(text, bounds[-1] + 1)
    bucket = F.xxhash64("bucket", "size", first, second, prefix, middle, suffix)
    return (
        texts.repartition(get_shuffle_partitions(texts.sparkSession), "text_id")
        .withColumn("shift", F.explode(F.lit(growth)))
        .withColumn("second_shift", F.explode(F.lit(growth)))
        .withColumn("size", F.length(text) - total_shift)
        .withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(CHUNKS - 2))))
        .withColumn("second", F.explode(F.sequence(first + 1, F.lit(CHUNKS - 1))))
        .select(
            "text_id", bucket.alias("bucket"), F.concat(chunk_a, chunk_b).alias("text")
        )
    )
