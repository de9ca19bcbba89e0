"""Report queries that run each operator on a full dataset and summarize the results per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotick.llm import bpe, packing, quality
from isotick.llm.corpus import null_to_empty, read_documents, read_pages
from isotick.llm.duplicates import assign_duplicate_classes
from isotick.llm.extraction.main_text import extract_main_text, train_labeller
from isotick.llm.line_dedup import drop_shared_lines
from isotick.llm.minhash import DartMinHash
from isotick.llm.personal_data import BASE_RECOGNIZERS, find_spans, mask_spans
from isotick.llm.repeats import remove_repeats
from isotick.llm.url_filter import apply_url_rules
from isotick.llm.vocabulary import ID_TYPE, tokenizer_path
from isotick.operators.once import with_columns_once

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

URL_RULES = """
    VALUES ('org', '/', 'allow'),
           ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'),
           ('com', '/de/', 'block')
        AS rules (host, path, verdict)
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in the 2,048-token training sequences."""
    return packing_manifest(read_documents(spark, data_dir))


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each chunk's packed position, with its token IDs replaced by their checksum."""
    chunks = packing.chunk_documents(documents, tokenizer_path(BYTE_TOKENIZER))
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, and whether it passes all rules."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    text = F.col("text")
    ordered_rules = quality.order_rules(
        quality.estimate_rules(documents, quality.STYLE_RULES)
    )
    n_words = F.col("counts.n_words")
    n_repeat_words = F.col("counts.n_repeat_words")
    # The report already needs counts for every text, so reuse them to evaluate the base rules.
    base_failed = quality.is_short(n_words) | quality.is_repetitive(
        n_words, n_repeat_words
    )
    passes_rules = (
        ~base_failed & quality.first_failed_rule(text, ordered_rules).isNull()
    )
    return with_columns_once(documents, {"counts": quality.text_counts(text)}).select(
        "doc_id",
        "counts.*",
        base_failed.alias("base_failed"),
        passes_rules.alias("kept"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts by kind, span offsets and a hash of the masked text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.concat_ws(",", entries)

    kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    text = null_to_empty("text")
    return with_columns_once(documents, {"found": find_spans(text)}).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        F.sha2(mask_spans(text, F.col("found")), 256).alias("masked_sha256"),
    )


def shared_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many cross-document duplicate lines each document drops, and a hash of the remaining text."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return drop_shared_lines(documents, with_counts=True).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_pages(spark, data_dir)
    text = extract_main_text(F.col("html"), train_labeller(pages))
    texts = pages.select("page_id", "url", text.alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page is allowed or blocked, and which rule matched."""
    pages = read_pages(spark, data_dir).select("page_id", "url")
    return apply_url_rules(pages, spark.sql(URL_RULES)).drop("url")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest ID in its cluster of exact and near duplicates."""
    classes = assign_duplicate_classes(read_documents(spark, data_dir), DartMinHash())
    return classes.select("doc_id", "class_id")


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and hashes of its token IDs and decoded text."""
    path = tokenizer_path(WORD_TOKENIZER)
    return bpe.encode_documents(read_documents(spark, data_dir), path).select(
        "doc_id",
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), path), 256).alias("decoded_sha256"),
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes removed per document as duplicate substrings (200+ bytes), and a hash of the remainder."""
    n_bytes = F.octet_length(null_to_empty("text")).cast("long")
    return remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
