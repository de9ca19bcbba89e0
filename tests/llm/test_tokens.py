import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from isotick.llm import bpe
from isotick.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_round_trips
from isotick.llm.vocabulary import Vocabulary, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    sample_rows,
)

TEXT_FRAGMENTS = [
    *map(chr, range(128)),
    *"        \n\n\xa0\x85\u2003\u0301\u0316\u0323éΣİ東\u1100\u1161\u11a8\U0001f600",
    *"éé²½  ,.\u0338\u037e",
    *"'s 'll 'RE the ing 2024 ... <|endoftext|> <|startoftext|>".split(),
]
UNSPLIT_TEXTS = [
    "a" * 3001,
    "ab" * 1500 + "a",
    "!'s" * 700,
    " " * 2000 + "x" + "\n" * 999,
    "a" + "\u0316" * 900 + "\u0301" + "b" * 900,
    "<|endoftext|>" * 150,
    "".join(random.Random(0).choices("etaoinshr", k=5000)),
]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def path(request) -> str:
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary(path) -> Vocabulary:
    return Vocabulary(path)


def make_random_texts(count: int, max_fragments: int) -> list[str]:
    rng = random.Random(max_fragments)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def round_trip(tokenizer: Tokenizer, text: str | None) -> tuple[bytes, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), tokenizer.decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize(
    "texts", [make_random_texts(6000, 40) + UNSPLIT_TEXTS, ["", ""], []]
)
def test_batch_round_trip_matches_reference_tokenizer(vocabulary, library, texts):
    ids = vocabulary.encode_batch(pa.array(["skipped", *texts])[1:])
    actual = zip(ids.to_pylist(), vocabulary.decode_batch(ids).to_pylist(), strict=True)
    assert list(actual) == [round_trip(library, text) for text in texts]


@pytest.mark.parametrize("leaf_chars", [37, 500])
def test_merged_leaves_match_single_pass_encoding(
    vocabulary, library, monkeypatch, leaf_chars
):
    monkeypatch.setattr(bpe, "FIRST_WINDOW_CHARS", 8)
    for text in make_random_texts(25, 1200) + UNSPLIT_TEXTS:
        parts = bpe.split_into_leaves(text, leaf_chars)
        leaves = [bpe.Encoded(part, vocabulary.encode(part)) for part in parts]
        merged = bpe.merge_encodings(leaves, vocabulary.encode)
        assert (merged.text, merged.ids.tobytes()) == (
            text,
            round_trip(library, text)[0],
        )


def test_merge_reencodes_only_near_leaf_boundary(vocabulary):
    input_lengths = []

    def encode_spy(text: str) -> np.ndarray:
        input_lengths.append(len(text))
        return vocabulary.encode(text)

    leaves = [
        bpe.Encoded(leaf, vocabulary.encode(leaf))
        for leaf in bpe.split_into_leaves(UNSPLIT_TEXTS[-1], 2500)
    ]
    bpe.merge_encodings(leaves, encode_spy)
    assert max(input_lengths) <= 512


def test_handles_edge_cases_and_empty_input(spark, path, library):
    rows = [
        *EDGE_CASE_ROWS,
        (None, EDGE_CASE_ROWS[5][1]),
        (1, "x" * 300),
        (2, "x" * 301),
    ]
    encoded_df = bpe.encode_documents(
        make_documents_df(spark, rows), path, leaf_chars=300
    )
    actual_df = encoded_df.select("doc_id", "ids", bpe.decode(F.col("ids"), path))
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, *round_trip(library, text)) for doc_id, text in rows
    )
    assert bpe.encode_documents(make_documents_df(spark, []), path).isEmpty()


def test_report_matches_reference_tokenizer_on_samples(spark, small_archive):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected = []
    for doc_id, text in sample_rows(small_archive, "documents", "doc_id", "text"):
        ids, decoded = round_trip(tokenizer, text)
        hashes = (hashlib.sha256(data).hexdigest() for data in (ids, decoded.encode()))
        expected.append((doc_id, len(ids) // 4, *hashes))
    assert to_multiset(token_round_trips(spark, small_archive)) == to_multiset(expected)
