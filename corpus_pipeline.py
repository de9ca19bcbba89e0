"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the archive directory.
All stages except the last preserve the input schema.

Run ``corpus_pipeline.py ARCHIVE OUTPUT`` to write the token ids of the sequences as Parquet.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotick.llm.corpus import read_documents, materialize_with_shuffle_cleanup
from isotick.llm.duplicates import drop_duplicates
from isotick.llm.line_dedup import drop_shared_lines
from isotick.llm.minhash import DartMinHash
from isotick.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from isotick.llm.personal_data import find_spans, mask_spans
from isotick.llm.quality import keep_quality
from isotick.llm.queries import BYTE_TOKENIZER, packing_manifest
from isotick.llm.vocabulary import tokenizer_path
from isotick.session import session_builder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including those with null or empty text."""
    return keep_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but one, without dropping rows."""
    return _update_char_count(drop_shared_lines(docs))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return drop_duplicates(docs, DartMinHash())


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a label for its type. No rows are dropped, and null text stays null."""
    text = F.col("text")
    return _update_char_count(
        docs.withColumn("text", mask_spans(text, find_spans(text)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null text becomes one end token."""
    return packing_manifest(docs)


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on an archive, materializing each as Parquet in the shared directory."""
    return _apply_stages(STAGES, spark, sf_dir)


def write_sequences(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Write the packed token sequences; ``run`` returns only the packing manifest."""
    chunks = chunk_documents(
        _apply_stages(STAGES[:-1], spark, sf_dir), tokenizer_path(BYTE_TOKENIZER)
    )
    assemble_sequences(pack_chunks(chunks)).write.parquet(output)


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    for name, stage in stages:
        docs = materialize_with_shuffle_cleanup(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("archive", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder to write to")
    paths = parser.parse_args()
    write_sequences(
        session_builder("corpus pipeline").getOrCreate(), paths.archive, paths.output
    )
