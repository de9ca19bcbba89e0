import re
from collections import Counter

from pyspark.sql import functions as F

from isotick.llm import quality
from isotick.llm.quality import RuleEstimate, Rule
from isotick.llm.queries import quality_verdicts
from tests.comparing import get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    preserves_extra_columns,
    make_prose,
    sample_rows,
)

CLEAN_TEXT = make_prose(1, 120)
# Deliberately corrupted synthetic texts, keyed by the rule that should reject them.
LOW_QUALITY_TEXTS = {
    "short": make_prose(2, 19),
    "repetitive": " ".join([make_prose(3, 30)] * 3),
    "symbols": CLEAN_TEXT.replace(" ", "### "),
    "repeated_lines": "\n".join([CLEAN_TEXT, *["Buy", "now"] * 3]),
    "stutter": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": " ".join(map(str, range(100, 200))),
    "word_length": " ".join(word * 5 for word in CLEAN_TEXT.split()),
}


def reference_quality_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_counts_match_reference(spark):
    boundary_texts = [
        "w " * 8,
        "w " * 9,
        "1 2 3 4 5 6 7 8 x 1 2 3 4 5 6 7\n8",
        "a\n\na\n a\n \n \na\r",
    ]
    rows = EDGE_CASE_ROWS + list(
        enumerate([*LOW_QUALITY_TEXTS.values(), *boundary_texts])
    )
    counts_df = make_documents_df(spark, rows).select(
        "doc_id", quality.text_counts(F.col("text")).alias("n")
    )
    assert to_multiset(counts_df.select("doc_id", "n.*")) == to_multiset(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in rows
    )


def test_reports_expected_rule_for_each_low_quality_text(spark):
    texts = [*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT, make_prose(2, 20), None]
    failed_rule = quality.first_failed_rule(F.col("text"), quality.RULES)
    actual_df = make_documents_df(spark, enumerate(texts)).select("doc_id", failed_rule)
    assert to_multiset(actual_df) == to_multiset(
        enumerate([*LOW_QUALITY_TEXTS, None, None, "short"])
    )


def test_accepts_exactly_thirty_percent_repetition(spark):
    repeated_text = f"{make_prose(4, 15)} x {make_prose(4, 15)} y"
    rows = [
        (1, f"{repeated_text} {make_prose(5, 68)}"),
        (2, f"{repeated_text} {make_prose(5, 67)}"),
    ]
    assert to_multiset(
        quality.keep_quality(make_documents_df(spark, rows)).select("doc_id")
    ) == to_multiset([(1,)])


def test_rules_short_circuit_on_first_failure(spark):
    rules = [
        quality.RULES[0],
        Rule("boom", lambda text, words: F.raise_error(text).isNull()),
    ]
    failed_rule = quality.first_failed_rule(F.col("text"), rules)
    assert (
        make_documents_df(spark, [(1, "few words")]).select(failed_rule).first()[0]
        == "short"
    )


def test_rules_are_ordered_by_rejections_per_cost():
    a, b, c, d = quality.RULES[:4]
    estimates = [
        RuleEstimate(a, 0.5, 10),
        RuleEstimate(b, 0, 2),
        RuleEstimate(c, 0.1, 1),
        RuleEstimate(d, 0, 1),
    ]
    assert quality.order_rules(estimates) == [c, a, d, b]


def test_estimates_rejection_rate_per_rule(spark):
    rows = enumerate(
        [CLEAN_TEXT, LOW_QUALITY_TEXTS["short"], None, LOW_QUALITY_TEXTS["repetitive"]]
    )
    estimates = quality.estimate_rules(
        make_documents_df(spark, rows), quality.BASE_RULES
    )
    assert [estimate.rejected for estimate in estimates] == [0.5, 0.25]


def test_handles_edge_cases_and_empty_input(spark):
    filtered_df = quality.keep_quality(make_documents_df(spark, EDGE_CASE_ROWS))
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        row for row in EDGE_CASE_ROWS if reference_quality_counts(row[1])[0] >= 20
    )
    assert preserves_extra_columns(filtered_df)
    assert quality.keep_quality(make_documents_df(spark, [])).isEmpty()


def test_report_matches_labels_without_python_udfs_or_shuffles(spark, medium_archive):
    report_df = quality_verdicts(spark, medium_archive)
    assert not re.search("Python|Arrow|Exchange", get_query_plan(report_df))
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    for doc_id, text in sample_rows(medium_archive, "documents", "doc_id", "text"):
        assert rows_by_id[doc_id][1:6] == reference_quality_counts(text)
    labels = sample_rows(medium_archive, "labels", "doc_id", "quality")
    matches = [
        rows_by_id[doc_id].kept == label
        for doc_id, label in labels
        if rows_by_id[doc_id].n_words >= 20
    ]
    assert sum(matches) >= 0.99 * len(matches)
