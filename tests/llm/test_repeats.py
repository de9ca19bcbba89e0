import random
import re
from collections import Counter

import numpy as np
import pytest

from isotick.llm.minimizers import segment_by_minimizer
from isotick.llm.repeats import remove_repeats
from isotick.llm.suffix_array import build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    preserves_extra_columns,
    make_prose,
    sample_rows,
)


def reference_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(data: bytes) -> list[bytes]:
        return [data[start : start + window] for start in range(len(data) - window + 1)]

    texts = [(text or "").encode() for _, text in rows]
    ngram_counts = Counter(ngram for data in texts for ngram in get_ngrams(data))
    result = []
    for (doc_id, _), data in zip(rows, texts):
        mask = bytearray(len(data))
        for start, ngram in enumerate(get_ngrams(data)):
            if ngram_counts[ngram] > 1:
                mask[start : start + window] = b"x" * window
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(data, mask) if not is_repeated
        )
        result.append(
            (
                doc_id,
                tuple(match.span() for match in re.finditer(b"x+", mask)),
                kept_bytes,
            )
        )
    return result


def collect_results(result_df) -> Counter:
    return to_multiset(
        (row.doc_id, tuple(map(tuple, row.removed)), row.kept)
        for row in result_df.collect()
    )


@pytest.mark.parametrize("alphabet", [[1], [1, 2], [1, 2, 3, 256], [5, 2**22]])
def test_suffixes_are_sorted(alphabet):
    rng = random.Random(0)
    for length in [*range(40), 500, 501, 502] * 3:
        symbols = rng.choices(alphabet, k=length)
        expected = sorted(range(length), key=lambda start: symbols[start:])
        assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize("gram", [1, 5, 12])
def test_segments_cover_each_window_once_and_identical_windows_share_keys(gram):
    data = bytes(random.Random(gram).choices(b"ab", k=70_000)) + b"a" * 100
    keys, starts, ends, _ = segment_by_minimizer(data, 12, gram)
    assert [*starts, len(data) - 11] == [0, *ends]
    key_by_window = {}
    for start, key in enumerate(np.repeat(keys, ends - starts).tolist()):
        assert key_by_window.setdefault(data[start : start + 12], key) == key


def test_matches_reference_on_samples_and_edge_cases(spark, small_archive):
    at_threshold = make_prose(1, 60)[:200]
    below_threshold = make_prose(2, 60)[:199]
    split_text = make_prose(3, 80)[:300]
    rows = [
        (-1, f"<{at_threshold}> <{below_threshold}>"),
        (-2, f"[{at_threshold}] [{below_threshold}]"),
        (-3, f"é{make_prose(4, 50)}é ũ{make_prose(4, 50)}è"),
        (-4, split_text),
        (-5, split_text[:150]),
        (-6, split_text[150:]),
        (-7, "z" * 201),
        (-8, "y" * 200),
        *EDGE_CASE_ROWS,
        *sample_rows(small_archive, "documents", "doc_id", "text"),
    ]
    result_df = remove_repeats(make_documents_df(spark, rows))
    expected = reference_remove_repeats(rows, 200)
    assert [spans for _, spans, _ in expected[:8] if len(spans) < 2] == [
        *[((1, 201),)] * 2,
        *[()] * 3,
        ((0, 201),),
        (),
    ]
    assert collect_results(result_df) == to_multiset(expected)
    assert preserves_extra_columns(result_df)


def test_resegmenting_hot_keys_preserves_results(spark):
    rng = random.Random(5)
    rows = [(n, "".join(rng.choices(["a", "b", "c", "hot"], k=40))) for n in range(150)]
    result_df = remove_repeats(
        make_documents_df(spark, rows), min_bytes=12, crowded_pieces=4
    )
    assert collect_results(result_df) == to_multiset(reference_remove_repeats(rows, 12))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()
