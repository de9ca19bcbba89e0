"""Deduplicate lines shared by many documents, such as menus and licence notices.

Only line hashes are sorted. The result is a small bitmap per document, which can be stored and
applied to the text later. Uses only built-in Spark functions.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotick.llm.arrays import bind_once
from isotick.llm.corpus import (
    ROW_KEY,
    ascii_lower,
    enrich_documents,
    text_digest,
    select_keyed_texts,
    null_to_empty,
)
from isotick.session import get_shuffle_partitions
from isotick.sources.workspace import materialize

MIN_KEY_CHARS = 20
MIN_DOCUMENTS = 3
HOT_LINE_SAMPLE_FRACTION = 0.02


def normalize_line(line: Column) -> Column:
    """Trim leading and trailing ASCII whitespace and lowercase ASCII letters."""
    return bind_once(F.btrim(line, F.lit(string.whitespace)), ascii_lower)


def build_keep_bitmaps(
    documents: DataFrame,
    min_chars: int = MIN_KEY_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return ``ROW_KEY``, ``n_dropped`` and a ``keep`` bitmap for each document with lines to drop.

    A normalized line of at least ``min_chars`` code points that appears in at least
    ``min_documents`` documents is kept only in the one with the largest id, which retains every
    occurrence. The bitmap is run-length encoded: it lists the zero-based line numbers at which it
    switches between keeping and dropping.

    Rows with the same ``doc_id`` count as one document, and a null id counts as the smallest.
    """
    lines = select_keyed_texts(documents).select(
        *ROW_KEY, F.posexplode(_hash_lines(min_chars))
    )
    lines = lines.toDF(*ROW_KEY, "position", "hash").filter(F.col("hash").isNotNull())
    duplicate_lines = _find_duplicate_lines(
        materialize(lines, "line-hashes"), min_documents
    )

    positions = F.col("positions")
    next_positions = F.transform(positions, lambda position: position + 1)
    boundaries = F.concat(
        F.array_except(positions, next_positions),
        F.array_except(next_positions, positions),
    )
    return (
        duplicate_lines.groupBy(*ROW_KEY)
        .agg(F.collect_set("position").alias("positions"))
        .select(
            *ROW_KEY,
            F.size(positions).alias("n_dropped"),
            F.sort_array(boundaries).alias("keep")
        )
    )


def _hash_lines(min_chars: int) -> Column:
    def hash_key(key: Column) -> Column:
        return F.when(F.length(key) >= min_chars, text_digest(key))

    return F.transform(
        F.split("text", "\n"), lambda line: bind_once(normalize_line(line), hash_key)
    )


def _find_duplicate_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Find lines shared by at least ``min_documents`` documents, excluding the owner's copies.

    The owner of a hash is its largest ``doc_id``. To avoid skew, hot hashes are sub-partitioned by
    document so that they spread over many range partitions. Their owner and document count are
    precomputed and broadcast.
    """
    is_hot = F.col("hot_documents").isNotNull()
    hash_window = Window.partitionBy("hash", "slice").orderBy(
        F.desc("doc_id"), "position"
    )
    full_window = hash_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    owner = F.when(is_hot, F.col("hot_owner")).otherwise(
        F.first("doc_id").over(full_window)
    )
    n_documents = F.coalesce("hot_documents", F.max("nth_document").over(full_window))
    return (
        lines.join(F.broadcast(_find_hot_hashes(lines)), "hash", "left")
        .withColumn("slice", F.when(is_hot, F.col("doc_id")))
        .repartitionByRange("hash", "slice")
        .withColumn("nth_document", F.dense_rank().over(hash_window))
        .withColumns({"owner": owner, "n_documents": n_documents})
        .filter(
            (F.col("n_documents") >= min_documents) & ~F.equal_null("doc_id", "owner")
        )
    )


def _find_hot_hashes(lines: DataFrame) -> DataFrame:
    """Return the most frequent hashes with their exact owner and document count.

    At most four hashes per shuffle partition are selected from a sample. Sampling only affects
    partitioning: a hash that it misses is still fully deduplicated.
    """
    sample_counts = (
        lines.sample(HOT_LINE_SAMPLE_FRACTION, seed=0).groupBy("hash").count()
    )
    max_hashes = 4 * get_shuffle_partitions(lines.sparkSession)
    top_hashes = (
        sample_counts.filter("count > 1")
        .orderBy(F.desc("count"), "hash")
        .limit(max_hashes)
    )
    hash_stats = (
        lines.join(F.broadcast(top_hashes), "hash", "semi")
        .groupBy("hash")
        .agg(
            F.max("doc_id").alias("hot_owner"),
            F.count_distinct(F.struct("doc_id")).alias("hot_documents"),
        )
    )
    return materialize(hash_stats, "hot-lines")


def apply_bitmap(text: Column, bitmap: Column) -> Column:
    """Filter the lines of ``text`` by its keep bitmap; a null bitmap leaves the text unchanged."""

    def filter_lines(lines: Column) -> Column:
        def slice_run(index: Column) -> Column:
            start = F.coalesce(F.get(bitmap, index - 1), F.lit(0))
            return F.slice(
                lines,
                start + 1,
                F.coalesce(F.get(bitmap, index), F.size(lines)) - start,
            )

        return F.flatten(
            F.transform(F.sequence(F.lit(0), F.size(bitmap), F.lit(2)), slice_run)
        )

    filtered_text = F.concat_ws(
        "\n", bind_once(F.split(null_to_empty(text), "\n"), filter_lines)
    )
    return F.when(bitmap.isNull(), text).otherwise(filtered_text)


def drop_shared_lines(
    documents: DataFrame,
    min_chars: int = MIN_KEY_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    with_counts: bool = False,
) -> DataFrame:
    """Remove the duplicate lines found by ``build_keep_bitmaps`` from ``text``, keeping every row.

    A null text becomes empty and counts as one empty line. ``with_counts`` adds ``n_lines`` (before
    deduplication) and ``n_dropped``, overwriting any existing columns with those names.
    """

    def build_columns(text: Column) -> dict[str, Column]:
        counts = {
            "n_lines": F.size(F.split(text, "\n")).cast("long"),
            "n_dropped": F.coalesce("n_dropped", F.lit(0)).cast("long"),
        }
        return {"text": apply_bitmap(text, F.col("keep"))} | (
            counts if with_counts else {}
        )

    return enrich_documents(
        documents,
        build_keep_bitmaps(documents, min_chars, min_documents),
        build_columns,
    )
