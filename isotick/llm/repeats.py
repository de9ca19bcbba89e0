"""Exact substring deduplication across a corpus, using a distributed suffix array.

Texts are treated as UTF-8 bytes, and a *window* is any ``min_bytes`` consecutive bytes of one text.
Two suffixes can match only if they begin with the same window, so the suffix array is partitioned
by that window's minimizer key (see ``minimizers``) and each shard is sorted independently:

1. A run of windows whose key occurs nowhere else is unique, so its bytes skip the shuffle by key.
2. The remaining runs are shuffled as text *segments*. Identical segments are deduplicated and
   counted, and segments under a hot key are split again using a more selective key.
3. Each shard is sorted with the difference-cover algorithm, and adjacent suffixes are compared.

Only unique windows are reported. Duplicates are derived as the complement, so the copies of a
substring are counted but never collected or joined back.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotick.llm.arrays import bind_once
from isotick.llm.corpus import (
    ROW_KEY,
    enrich_documents,
    select_keyed_texts,
    materialize_with_shuffle_cleanup,
)
from isotick.llm.hashing import concat_ranges
from isotick.llm.minimizers import segment_by_minimizer
from isotick.llm.suffix_array import find_repeated_windows
from isotick.llm.workers import map_partitions, make_row_udf
from isotick.operators.lookup import Lookup

MIN_BYTES = 200
MAX_SEGMENTS_PER_KEY = 4096
SHARD_BYTES = 2**16

_MINIMIZER_SEGMENTS_SCHEMA = (
    "keys array<long>, starts array<long>, ends array<long>, occurrences array<long>"
)
_RANGES_TYPE = "array<struct<start:int,end:int>>"
_UNIQUE_RANGE_SCHEMA = "doc_id long, version long, start int, end int"
_SEGMENT_SCHEMA = (
    "key long, data binary, doc_id long, version long, start int, copies long"
)


class Segment(NamedTuple):
    """The bytes spanned by consecutive windows, with the location of one of their ``copies``."""

    key: int
    data: bytes
    doc_id: int | None
    version: int
    start: int
    copies: int


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    crowded_pieces: int = MAX_SEGMENTS_PER_KEY,
) -> DataFrame:
    """Add the columns ``removed`` (duplicate byte ranges) and ``kept`` (remaining bytes).

    A byte is removed if any window covering it also occurs elsewhere, in the same text or another.
    All occurrences are removed, including the first. Ranges are maximal and may split a multibyte
    character. Null text is treated as empty, and duplicate rows count as repeats of each other.
    Existing columns with the same names are overwritten.
    """
    texts = select_keyed_texts(documents).withColumn(
        "text", F.col("text").cast("binary")
    )
    texts = texts.filter(F.length("text") >= min_bytes)
    unique_by_key = materialize_with_shuffle_cleanup(
        _merge_ranges_by_row(_find_unique_segments(texts, min_bytes)), "lone-windows"
    )

    candidate_ranges = _complement_ranges(
        F.col("unique"), F.length("text") - min_bytes + 1
    ).alias("doubtful")
    regions = _join_rows(texts, unique_by_key).select(
        *ROW_KEY, "text", candidate_ranges
    )
    segments = _split_hot_keys(
        regions.filter(F.size("doubtful") > 0), min_bytes, crowded_pieces
    )
    shards = segments.repartition("key").sortWithinPartitions("key")
    unique_by_suffix = map_partitions(
        shards, partial(_find_unique_windows, window=min_bytes), _UNIQUE_RANGE_SCHEMA
    )
    unique_ranges = unique_by_suffix.unionByName(
        unique_by_key.select(*ROW_KEY, F.inline("unique"))
    )

    def build_columns(text: Column) -> dict[str, Column]:
        removed = _covered_byte_ranges(
            _complement_ranges(F.col("unique"), F.octet_length(text) - min_bytes + 1),
            min_bytes,
        )
        return {
            "removed": removed,
            "kept": _remove_byte_ranges(text.cast("binary"), removed),
        }

    return enrich_documents(
        documents,
        materialize_with_shuffle_cleanup(
            _merge_ranges_by_row(unique_ranges), "unique-windows"
        ),
        build_columns,
    )


def _join_rows(texts: DataFrame, results: DataFrame) -> DataFrame:
    join_key = F.struct(*ROW_KEY)
    results = results.withColumn("row", join_key).drop(*ROW_KEY)
    return texts.withColumn("row", join_key).join(results, "row", "left")


def _find_unique_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the segments whose minimizer occurs only once, which guarantees their windows are unique."""
    segment_udf = make_row_udf(
        lambda data: segment_by_minimizer(data, window, (window + 1) // 2),
        _MINIMIZER_SEGMENTS_SCHEMA,
    )
    segments = F.arrays_zip(
        "found.keys", "found.starts", "found.ends", "found.occurrences"
    )
    location_aggs = (F.min(name).alias(name) for name in (*ROW_KEY, "start", "end"))
    return (
        texts.withColumn("found", segment_udf("text"))
        .select(
            *ROW_KEY, F.inline(segments).alias("key", "start", "end", "occurrences")
        )
        .groupBy("key")
        .agg(F.sum("occurrences").alias("occurrences"), *location_aggs)
        .filter("occurrences = 1")
    )


def _split_hot_keys(regions: DataFrame, window: int, crowded_pieces: int) -> DataFrame:
    """Split candidate regions into distinct segments, with at most ``crowded_pieces`` per key.

    Each pass increases the n-gram size halfway to the window size, at which each key has one segment.
    """
    gram = (window + 7) // 8
    raw_segments = map_partitions(
        regions, partial(_segment_regions, window=window, gram=gram), _SEGMENT_SCHEMA
    )
    balanced_segments = []
    while True:
        location_aggs = (F.min(name).alias(name) for name in (*ROW_KEY, "start"))
        deduplicated = raw_segments.groupBy("key", "data").agg(
            *location_aggs, F.sum("copies").alias("copies")
        )
        segments = materialize_with_shuffle_cleanup(
            deduplicated.sortWithinPartitions("key"), "pieces"
        )
        hot_keys = (
            segments.groupBy("key").count().filter(F.col("count") > crowded_pieces)
        )
        hot_keys = materialize_with_shuffle_cleanup(
            hot_keys.select("key"), "crowded-keys"
        )
        if gram == window or hot_keys.isEmpty():
            return reduce(DataFrame.unionByName, balanced_segments, segments)
        hot_keys = Lookup(hot_keys, ["key"])
        gram = (gram + window + 1) // 2
        balanced_segments.append(hot_keys.join(segments, "anti"))
        resegment = partial(_split_segments, window=window, gram=gram)
        raw_segments = map_partitions(
            hot_keys.join(segments, "semi"), resegment, _SEGMENT_SCHEMA
        )


def _segment_regions(rows: Iterable[tuple], window: int, gram: int) -> Iterator[tuple]:
    regions = (
        (
            0,
            text[gap["start"] : gap["end"] + window - 1],
            doc_id,
            version,
            gap["start"],
            1,
        )
        for doc_id, version, text, gaps in rows
        for gap in gaps
    )
    return _split_segments(regions, window, gram)


def _split_segments(pieces: Iterable[tuple], window: int, gram: int) -> Iterator[tuple]:
    for _, data, doc_id, version, offset, copies in pieces:
        keys, starts, ends, _ = segment_by_minimizer(data, window, gram)
        for key, start, end in zip(keys.tolist(), starts.tolist(), ends.tolist()):
            yield key, data[
                start : end + window - 1
            ], doc_id, version, offset + start, copies


def _find_unique_windows(rows: Iterable[tuple], window: int) -> Iterator[tuple]:
    """Yield unique window ranges from key-sorted segments, batched into shards that never split a key."""
    shard: list[Segment] = []
    shard_bytes = 0
    for _, group in groupby(map(Segment._make, rows), attrgetter("key")):
        segments = list(group)
        if all(segment.copies > 1 for segment in segments):
            continue
        shard += segments
        shard_bytes += sum(len(segment.data) for segment in segments)
        if shard_bytes >= SHARD_BYTES:
            yield from _find_unique_windows_in_shard(shard, window)
            shard, shard_bytes = [], 0
    if shard:
        yield from _find_unique_windows_in_shard(shard, window)


def _find_unique_windows_in_shard(
    pieces: list[Segment], window: int
) -> Iterator[tuple]:
    data = np.frombuffer(b"".join(segment.data for segment in pieces), np.uint8)
    lengths = np.array([len(segment.data) for segment in pieces])
    offsets = np.cumsum(lengths) - lengths
    is_start = concat_ranges(lengths) <= np.repeat(lengths - window, lengths)
    is_single_copy = np.repeat([segment.copies == 1 for segment in pieces], lengths)
    is_unique = (
        is_start & is_single_copy & ~find_repeated_windows(data, is_start, window)
    )

    # No window starts in a segment's trailing bytes, so runs never cross segment boundaries.
    runs = np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2)
    segment_indices = np.searchsorted(offsets, runs[:, 0], side="right") - 1
    for index, (start, end) in zip(
        segment_indices.tolist(), (runs - offsets[segment_indices, None]).tolist()
    ):
        segment = pieces[index]
        yield segment.doc_id, segment.version, segment.start + start, segment.start + end


def _merge_ranges_by_row(ranges: DataFrame) -> DataFrame:
    """Merge each row's ranges of window start offsets into a sorted ``unique`` array of maximal ranges."""
    sorted_ranges = F.sort_array(F.collect_list(F.struct("start", "end"))).cast(
        _RANGES_TYPE
    )
    return ranges.groupBy(*ROW_KEY).agg(
        _covered_byte_ranges(sorted_ranges, 1).alias("unique")
    )


def _complement_ranges(ranges: Column, limit: Column) -> Column:
    """Return the complement of sorted ``ranges`` within ``[0, limit)``, treating null as empty."""

    def find_gaps(ranges: Column) -> Column:
        starts = F.array_prepend(ranges["end"], 0)
        ends = F.array_append(ranges["start"], limit)
        return F.arrays_zip(starts, ends).cast(_RANGES_TYPE)

    gaps = bind_once(F.coalesce(ranges, F.array().cast(_RANGES_TYPE)), find_gaps)
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])


def _covered_byte_ranges(ranges: Column, window: int) -> Column:
    """Return the maximal byte ranges covered by windows that start in the sorted ``ranges``."""

    def merge_ranges(starts: Column, ends: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            return F.coalesce(
                F.get(starts, index) > F.get(ends, index - 1), F.lit(True)
            )

        merged_starts = F.filter(starts, lambda _, index: has_gap_before(index))
        merged_ends = F.filter(ends, lambda _, index: has_gap_before(index + 1))
        return F.arrays_zip(merged_starts, merged_ends).cast(_RANGES_TYPE)

    def extend_and_merge(ranges: Column) -> Column:
        ends = F.transform(ranges["end"], lambda end: end + window - 1)
        return bind_once(
            ranges["start"],
            lambda starts: bind_once(ends, partial(merge_ranges, starts)),
        )

    return bind_once(ranges, extend_and_merge)


def _remove_byte_ranges(data: Column, ranges: Column) -> Column:
    """Remove ``ranges`` from ``data``. ``concat_ws`` needs strings, but does not decode their bytes."""

    def concat_remaining(data: Column) -> Column:
        def slice_bytes(gap: Column) -> Column:
            return F.substring(data, gap["start"] + 1, gap["end"] - gap["start"]).cast(
                "string"
            )

        return F.concat_ws(
            "", F.transform(_complement_ranges(ranges, F.length(data)), slice_bytes)
        ).cast("binary")

    return bind_once(data, concat_remaining)
