"""The address in these documents is made up for the tests."""

import zlib

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from isotick.llm.corpus import read_documents, materialize_with_shuffle_cleanup
from isotick.llm.queries import BYTE_TOKENIZER
from isotick.llm.vocabulary import tokenizer_path
from tests.building import make_arrow_table
from tests.llm.corpora import to_multiset, replace_random_words, make_prose

SCHEMA = "doc_id bigint, text string, version string, n_chars bigint"
FOOTER = "All rights reserved by nobody at all."


def write_text_archive(archive_dir, texts: list[tuple]) -> str:
    rows = [(doc_id, text, "v", None) for doc_id, text in texts]
    pq.write_table(make_arrow_table(rows, SCHEMA), archive_dir / "documents.parquet")
    return str(archive_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = [
        (1, f"{make_prose(1, 200)}\n{FOOTER}"),
        (2, f"{replace_random_words(make_prose(1, 200), 0, 2)}\n{FOOTER}"),
        (3, f"{make_prose(3, 50)} ann@mail.example\n{FOOTER}"),
        (4, f"{make_prose(4, 50).upper()}\n{FOOTER}"),
        *[(5, make_prose(5, 50))] * 2,
        (None, make_prose(6, 50)),
        (7, None),
        (8, ""),
    ]
    archive_dir = write_text_archive(tmp_path, texts)
    docs_df = read_documents(spark, archive_dir)
    row_counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_with_shuffle_cleanup(
            stage(spark, docs_df, archive_dir), name
        )
        assert docs_df.dtypes == read_documents(spark, archive_dir).dtypes
        row_counts.append(docs_df.count())
    assert row_counts == [6, 6, 4, 4]
    expected_texts = {
        1: make_prose(1, 200),
        3: f"{make_prose(3, 50)} [EMAIL]\n{FOOTER}",
    } | dict(texts[5:7])
    assert to_multiset(docs_df) == to_multiset(
        (doc_id, text, "v", len(text)) for doc_id, text in expected_texts.items()
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in expected_texts.items()
    }
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, archive_dir).select(
        "doc_id", "ids_crc32"
    )
    assert to_multiset(packed_df) == to_multiset(
        (doc_id, zlib.crc32(ids)) for doc_id, ids in token_ids.items()
    )


def test_empty_archive_produces_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_text_archive(tmp_path, [])).isEmpty()
