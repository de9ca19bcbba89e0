import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from isotick.llm import packing
from isotick.llm.queries import BYTE_TOKENIZER
from isotick.llm.vocabulary import tokenizer_path
from tests.building import make_df
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    make_prose,
)


def reference_best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths produced by best-fit decreasing bin packing."""
    loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads.remove(max(candidates))
        loads.append(max(candidates, default=0) + length)
    return sorted(loads)


def get_contiguous_sequence_lengths(chunks: list) -> list[int]:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    return sorted(sequence_lengths.values())


def test_capacity_tree_finds_best_fit():
    rng, tree, capacities = random.Random(0), packing.CapacityTree(16), set()
    for _ in range(500):
        capacity, length = rng.randint(1, 16), rng.randint(1, 16)
        capacities ^= {capacity}
        tree.mark(capacity, capacity in capacities)
        assert tree.tightest(length) == min(
            (c for c in capacities if c >= length), default=None
        )


def test_packing_plan_matches_best_fit_decreasing():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.randint(1, 40)
        lengths = [rng.randint(1, rng.randint(1, capacity)) for _ in range(80)]
        runs, sequence_lengths = (
            packing.plan_packing(Counter(lengths), capacity),
            Counter(),
        )
        for run, end in zip(
            runs, [*(run.first_rank for run in runs[1:]), len(lengths)]
        ):
            for index in range(end - run.first_rank):
                sequence_lengths[
                    run.first_sequence + index // run.per_sequence
                ] += run.length
        assert sorted(sequence_lengths.values()) == reference_best_fit_decreasing(
            lengths, capacity
        )


def test_chunks_preserve_document_tokens_and_pack_into_sequences(spark):
    path = tokenizer_path(BYTE_TOKENIZER)
    capacity = 128
    rows = (
        EDGE_CASE_ROWS
        + [(n, make_prose(n, n)) for n in range(90)]
        + [(n, " a" * n) for n in (127, 128)]
    )
    chunks_df = packing.chunk_documents(make_documents_df(spark, rows), path, capacity)
    packed_df = packing.pack_chunks(chunks_df, capacity)
    actual = packed_df.collect()
    expected = []
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    assert to_multiset(chunk[:5] for chunk in actual) == to_multiset(expected)
    assert get_contiguous_sequence_lengths(actual) == reference_best_fit_decreasing(
        [chunk.length for chunk in actual], capacity
    )

    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for chunk in actual:
        assert sequences[chunk.sequence_id].ids.startswith(chunk.ids, 4 * chunk.offset)
        assert chunk.offset in sequences[chunk.sequence_id].offsets


@pytest.mark.usefixtures("without_broadcasts")
def test_handles_skewed_lengths_duplicate_rows_and_colliding_columns(spark):
    lengths = [3] * 400 + [n % 10 + 1 for n in range(400)]
    extra_columns = [
        F.lit(name).alias(name)
        for name in [*COLLIDING_COLUMNS, "offset"]
        if name != "length"
    ]
    chunks_df = make_df(spark, zip(lengths), "length bigint").select(
        "*", *extra_columns
    )
    assert get_contiguous_sequence_lengths(
        packing.pack_chunks(chunks_df, 10).collect()
    ) == reference_best_fit_decreasing(lengths, 10)


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        packing.pack_chunks(make_df(spark, [(length,)], "length bigint"), 10)


def test_empty_input_returns_no_rows(spark):
    chunks_df = packing.chunk_documents(
        make_documents_df(spark, []), tokenizer_path(BYTE_TOKENIZER)
    )
    assert packing.pack_chunks(chunks_df).isEmpty()
