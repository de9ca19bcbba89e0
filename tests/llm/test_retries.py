"""Test that operators return the same rows when input tasks fail midway and are retried."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotick.llm.bpe import encode_documents
from isotick.llm.duplicates import drop_duplicates
from isotick.llm.line_dedup import drop_shared_lines
from isotick.llm.minhash import DartMinHash
from isotick.llm.quality import keep_quality
from isotick.llm.queries import URL_RULES, WORD_TOKENIZER, packing_manifest
from isotick.llm.repeats import remove_repeats
from isotick.llm.url_filter import apply_url_rules
from isotick.llm.vocabulary import tokenizer_path
from isotick.llm.workers import prepare_workers
from isotick.sources.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    replace_random_words,
    make_prose,
)
from tests.measuring import measure_workloads

ROWS = [
    *(
        (
            n,
            f"{replace_random_words(make_prose(n % 9, 150), n, 1)}\n{make_prose(20, 9)}",
        )
        for n in range(30)
    ),
    *EDGE_CASE_ROWS,
]


def judged_urls(docs: DataFrame) -> DataFrame:
    pages_df = docs.select(
        F.concat(F.lit("https://example.org/en/"), "doc_id").alias("url")
    )
    return apply_url_rules(pages_df, docs.sparkSession.sql(URL_RULES))


# Only the operators that shuffle or materialize data; the rest are row-wise transformations.
OPERATORS = {
    "packing": packing_manifest,
    "quality": keep_quality,
    "lines": drop_shared_lines,
    "urls": judged_urls,
    "duplicates": lambda docs: drop_duplicates(docs, DartMinHash()),
    "tokens": lambda docs: encode_documents(docs, tokenizer_path(WORD_TOKENIZER)),
    "repeats": lambda docs: remove_repeats(docs).select("doc_id", "kept"),
}


def dying_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch[: len(batch) // 2]
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("this failure is made up for the test")
        yield batch[len(batch) // 2 :]


def apply_all(docs: DataFrame) -> dict[str, Counter]:
    return {name: to_multiset(operator(docs)) for name, operator in OPERATORS.items()}


def calm(spark, folder):
    return apply_all(make_documents_df(spark, ROWS, clashing=False))


def disturbed(spark, folder):
    prepare_workers(spark)
    docs = materialize(make_documents_df(spark, ROWS, clashing=False), "documents")
    return apply_all(docs.mapInArrow(dying_once, docs.schema))


@pytest.fixture(scope="module")
def runs(tmp_path_factory):
    spark_conf = {"spark.master": "local[4,2]", "spark.sql.shuffle.partitions": "3"}
    return measure_workloads(
        tmp_path_factory.mktemp("retries"), [calm, disturbed], spark_conf
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retry_does_not_drop_or_duplicate_rows(runs, name):
    assert sum(task.failed for task in runs[disturbed].tasks) >= len(OPERATORS)
    assert runs[disturbed].result[name] == runs[calm].result[name] != Counter()
