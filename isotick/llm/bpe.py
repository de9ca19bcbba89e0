"""Distributed BPE encoding using a tree merge, and BPE decoding.

Long texts are recursively split in half, ignoring word boundaries, and the leaves are encoded in
separate tasks. When merging, a window around each split is re-encoded and expanded until it matches
the tokens on both sides. The resulting ids are identical to encoding the whole text at once.
"""

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotick.llm.corpus import ROW_KEY, select_keyed_texts
from isotick.llm.vocabulary import ID_TYPE, load_vocabulary
from isotick.llm.workers import make_batch_udf, make_row_udf

LEAF_CHARS = 16_384
FIRST_WINDOW_CHARS = 128
# BPE itself needs only one matching token. This many also covers any special token or contraction.
MIN_MATCHING_TOKENS = 24


class Encoded(NamedTuple):
    text: str
    ids: np.ndarray


def encode_documents(
    documents_df: DataFrame, tokenizer_path: str, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Tokenize each row and return ``doc_id`` and ``ids``, without adding special tokens.

    A null text yields empty ids. Texts of up to ``leaf_chars`` code points are encoded without
    splitting or shuffling. Duplicate rows are preserved; all other columns are dropped.
    """
    encode_udf = make_batch_udf(
        lambda texts: load_vocabulary(tokenizer_path).encode_batch(texts), "binary"
    )
    split_udf = make_row_udf(
        lambda text: split_into_leaves(text, leaf_chars), "array<string>"
    )
    merge_udf = make_row_udf(
        lambda texts, ids: _merge_leaf_ids(tokenizer_path, texts, ids), "binary"
    )

    texts_df = select_keyed_texts(documents_df)
    is_leaf = F.length("text") <= leaf_chars
    leaves_df = (
        texts_df.filter(~is_leaf)
        .select(*ROW_KEY, F.posexplode(split_udf("text")).alias("place", "text"))
        .groupBy(*ROW_KEY, "place", "text")
        .agg(F.count("*").cast("int").alias("copies"))
        .withColumn("ids", encode_udf("text"))
    )
    long_docs_df = (
        leaves_df.groupBy(*ROW_KEY, "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "text", "ids"))).alias(
                "leaves"
            )
        )
        .withColumn("ids", merge_udf(F.col("leaves.text"), F.col("leaves.ids")))
        .withColumn("doc_id", F.explode(F.array_repeat("doc_id", F.col("copies"))))
    )
    short_docs_df = texts_df.filter(is_leaf).select(
        "doc_id", encode_udf("text").alias("ids")
    )
    return short_docs_df.unionByName(long_docs_df.select("doc_id", "ids"))


def decode(ids: Column, tokenizer_path: str) -> Column:
    """Decode token ids to text, including special tokens. Null is treated as empty."""
    decode_udf = make_batch_udf(
        lambda values: load_vocabulary(tokenizer_path).decode_batch(values), "string"
    )
    return decode_udf(F.coalesce(ids, F.lit(b"")))


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively split a text in half and return the leaves in order."""
    middle = _find_split_boundary(text, len(text) // 2, 1)
    if len(text) <= leaf_chars or middle == len(text):
        return [text]
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def _find_split_boundary(text: str, position: int, step: int) -> int:
    """Find the nearest position in direction ``step`` that does not precede a combining mark.

    A combining mark can modify a base character many positions earlier.
    """
    while 0 < position < len(text) and unicodedata.category(text[position]).startswith(
        "M"
    ):
        position += step
    return min(max(position, 0), len(text))


def _merge_leaf_ids(
    tokenizer_path: str, texts: Sequence[str], ids: Sequence[bytes]
) -> bytes:
    leaves = [
        Encoded(text, np.frombuffer(id_bytes, ID_TYPE))
        for text, id_bytes in zip(texts, ids)
    ]
    return merge_encodings(leaves, load_vocabulary(tokenizer_path).encode).ids.tobytes()


def merge_encodings(
    leaves: Sequence[Encoded], encode: Callable[[str], np.ndarray]
) -> Encoded:
    """Merge leaf encodings into the encoding of their concatenated text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    return _merge_encoding_pair(
        merge_encodings(leaves[:middle], encode),
        merge_encodings(leaves[middle:], encode),
        encode,
    )


def _merge_encoding_pair(
    left: Encoded, right: Encoded, encode: Callable[[str], np.ndarray]
) -> Encoded:
    """Merge two adjacent encodings, re-encoding the tokens at their boundary.

    The two halves of the window are encoded separately and together to find the tokens invalidated
    by the split. The window doubles until each half, encoded separately, matches its side for
    ``MIN_MATCHING_TOKENS`` beyond the invalid tokens, or covers that entire side.
    """
    window_chars = FIRST_WINDOW_CHARS
    while True:
        tail = left.text[
            _find_split_boundary(left.text, len(left.text) - window_chars, -1) :
        ]
        head = right.text[: _find_split_boundary(right.text, window_chars, 1)]
        tail_ids = encode(tail)
        head_ids = encode(head)
        window_ids = encode(tail + head)
        prefix_len = _common_prefix_length(window_ids, tail_ids)
        suffix_len = _common_prefix_length(
            window_ids[prefix_len:][::-1], head_ids[::-1]
        )
        n_invalid_left = len(tail_ids) - prefix_len
        n_invalid_right = len(head_ids) - suffix_len

        n_matching_left = (
            _common_prefix_length(tail_ids[::-1], left.ids[::-1]) - n_invalid_left
        )
        n_matching_right = _common_prefix_length(head_ids, right.ids) - n_invalid_right
        left_converged = n_matching_left >= MIN_MATCHING_TOKENS or len(tail) == len(
            left.text
        )
        right_converged = n_matching_right >= MIN_MATCHING_TOKENS or len(head) == len(
            right.text
        )
        if left_converged and right_converged:
            parts = (
                left.ids[: len(left.ids) - n_invalid_left],
                window_ids[prefix_len : len(window_ids) - suffix_len],
                right.ids[n_invalid_right:],
            )
            return Encoded(left.text + right.text, np.concatenate(parts))
        window_chars *= 2


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if len(mismatches) else length
