"""Pack documents into training sequences using best-fit decreasing bin packing.

Chunks of equal length are interchangeable, as are sequences with equal remaining capacity. Packing
is therefore planned on the histogram of chunk lengths, whose size is independent of the corpus, and
tasks look up each chunk's placement by its rank. The result matches a single global
best-fit-decreasing pass, without the wasted capacity of packing each partition separately.
"""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotick.llm.arrays import bind_once
from isotick.llm.corpus import null_to_empty, unpack_row
from isotick.llm.vocabulary import ID_TYPE, load_vocabulary
from isotick.llm.workers import make_batch_udf
from isotick.session import get_shuffle_partitions
from isotick.sources.workspace import materialize

SEQUENCE_TOKENS = 2048
END_ID = 0


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents into chunks with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to every document, so a null or empty text has one token. Only documents
    longer than ``capacity`` are split; the first chunk may be short and the rest are full.
    Duplicate rows produce duplicate chunks.
    """
    encode = make_batch_udf(
        lambda texts: load_vocabulary(tokenizer_path).encode_batch(texts), "binary"
    )
    bytes_per_id = ID_TYPE.itemsize

    def split_into_chunks(ids: Column) -> Column:
        def build_chunk(end: Column, index: Column) -> Column:
            start = F.greatest(end - capacity, F.lit(0))
            return F.struct(
                index.alias("piece"),
                start.cast("long").alias("start"),
                (end - start).cast("long").alias("length"),
                F.substring(
                    ids, bytes_per_id * start + 1, bytes_per_id * (end - start)
                ).alias("ids"),
            )

        n_ids = (F.length(ids) / bytes_per_id).cast("int")
        return F.transform(
            F.sequence((n_ids - 1) % capacity + 1, n_ids, F.lit(capacity)), build_chunk
        )

    ids = F.concat(
        encode(null_to_empty("text")), F.lit(np.array(end_id, ID_TYPE).tobytes())
    )
    encoded = documents.select("doc_id", ids.alias("ids"))
    return encoded.select(
        "doc_id", F.inline(bind_once(F.col("ids"), split_into_chunks))
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, zero-based and without gaps.

    Every ``length`` must be between 1 and ``capacity``. Other columns are passed through, and the
    row hash breaks ties between chunks of equal length.
    """
    rows = materialize(chunks.select(F.struct("*").alias("row"), "length"), "pieces")
    histogram = dict(rows.groupBy("length").count().take(capacity + 1))
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    runs = (
        np.array(plan_packing(histogram, capacity), np.int64)
        .reshape(-1, len(PackingRun._fields))
        .T
    )
    locate = make_batch_udf(
        lambda ranks: _locate_ranks(runs, ranks), "sequence_id long, offset long"
    )
    assigned_chunks = _rank_by_length(rows).withColumn("place", locate("rank"))
    return unpack_row(
        assigned_chunks,
        {name: F.col("place")[name] for name in ("sequence_id", "offset")},
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and the chunk start ``offsets`` for each ``sequence_id``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
        )
    )


def _rank_by_length(df: DataFrame) -> DataFrame:
    """Add a unique zero-based ``rank`` by descending length. Lengths are salted to avoid skew."""
    salt = F.pmod("tie", F.lit(get_shuffle_partitions(df.sparkSession)))
    df = df.withColumn("tie", F.xxhash64("row")).withColumn("salt", salt)
    counts = df.groupBy("length", "salt").count()
    length_window = Window.orderBy(F.desc("length"))
    length_offsets = (
        counts.groupBy("length")
        .agg(F.sum("count").alias("count"))
        .select(
            "length",
            (F.sum("count").over(length_window) - F.col("count")).alias("first"),
        )
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    salt_offsets = counts.join(F.broadcast(length_offsets), "length").select(
        "length",
        "salt",
        (F.col("first") + running_count - F.col("count")).alias("start"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("tie")
    )
    return df.join(salt_offsets, ["length", "salt"]).withColumn(
        "rank", F.col("start") + row_number - 1
    )


class CapacityTree:
    """A max segment tree over the remaining capacities of open sequences."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)

    def mark(self, free_space: int, is_open: bool) -> None:
        node = self._first_leaf + free_space
        self._largest[node] = free_space if is_open else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits ``length``, if any, in logarithmic time."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < length)
        return self._largest[node]


class PackingRun(NamedTuple):
    """Consecutively ranked chunks of equal length that fill consecutive sequences identically."""

    first_rank: int
    length: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingRun]:
    """Plan a best-fit-decreasing packing of ``histogram[length]`` chunks of each length.

    The best-fit sequence remains the best fit until it cannot hold another chunk of that length,
    and the next one with the same free space follows, so a whole range of sequences is filled in
    one step. Each length adds at most two ranges, so ``capacity`` alone bounds the plan size.
    """
    tree = CapacityTree(capacity)
    ranges_by_free_space: dict[int, list[range]] = defaultdict(list)
    runs, rank, n_sequences = [], 0, 0

    def add_open_range(sequences: range, free_space: int) -> None:
        if sequences and free_space:
            ranges_by_free_space[free_space].append(sequences)
            tree.mark(free_space, True)

    for length, n_pending in sorted(histogram.items(), reverse=True):
        while n_pending:
            free_space = tree.tightest(length) or capacity
            per_sequence = min(free_space // length, n_pending)
            if free_space == capacity:
                sequences = range(n_sequences, n_sequences + n_pending // per_sequence)
                n_sequences = sequences.stop
            else:
                sequences = ranges_by_free_space[free_space].pop()
                tree.mark(free_space, bool(ranges_by_free_space[free_space]))
            filled = sequences[: n_pending // per_sequence]
            runs.append(
                PackingRun(
                    rank, length, filled.start, per_sequence, capacity - free_space
                )
            )
            add_open_range(sequences[len(filled) :], free_space)
            add_open_range(filled, free_space - per_sequence * length)
            rank += per_sequence * len(filled)
            n_pending -= per_sequence * len(filled)
    return runs


def _locate_ranks(runs: np.ndarray, ranks: pa.Array) -> pa.Array:
    """Look up each rank's sequence id and offset; ``runs`` has one row per ``PackingRun`` field."""
    ranks = ranks.to_numpy()
    run = PackingRun(
        *runs[:, np.searchsorted(PackingRun(*runs).first_rank, ranks, side="right") - 1]
    )
    sequence, slot = np.divmod(ranks - run.first_rank, run.per_sequence)
    placements = run.first_sequence + sequence, run.first_offset + slot * run.length
    return pa.StructArray.from_arrays(placements, ["sequence_id", "offset"])
