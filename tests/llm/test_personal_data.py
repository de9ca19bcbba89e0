"""Tests for PII detection and masking. All addresses, numbers and credentials are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from isotick.llm.personal_data import BASE_RECOGNIZERS, find_spans, mask_spans
from isotick.llm.queries import personal_data_spans
from tests.comparing import get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    sample_rows,
)

CARD = "4111 1111 1111 1111"
MASKING_CASES = {
    "write to a.b@mail.example.com.": "write to [EMAIL].",
    "\U0001f600 10.0.0.1\ufeffé 10.0.0.256": "\U0001f600 [IP]\ufeffé 10.0.0.256",
    f"order {CARD} or 4111 1111 1111 1112": "order [CARD] or 4111 1111 1111 1112",
    "+1 (202) 555-0100, +12345": "[PHONE], +12345",
    "GB82 WEST 1234 5698 7654 32 GB83WEST12345698765432": "[IBAN] GB83WEST12345698765432",
    "+1 (202) 555-0100 4111111111111111": "[ADJOINING_PHONE] [ADJOINING_CARD]",
    "4111111111111111 4111111111111112": "[ADJOINING_CARD] 4111111111111112",
    "DE89370400440532013000.": "[IBAN].",
    "SSN: 123-45-6789": "SSN: [SSN]",
    "part 123-45-6789": "part 123-45-6789",
    "SSN: 000-45-6789": "SSN: 000-45-6789",
    "call (202) 555-0100 or 202-555-0199 (fax)": "call [LOCAL_PHONE] or [LOCAL_PHONE] (fax)",
    "call about order 202-555-0100": "call about order 202-555-0100",
    'api_token = "0123456789abcdef0123456789abcdef"': 'api_token = "[SECRET]"',
    "commit 0123456789abcdef0123456789abcdef": "commit 0123456789abcdef0123456789abcdef",
    "x root@10.0.0.1.example y": "x [EMAIL] y",
    "a@b.c_d@e.f": "[EMAIL][EMAIL]",
    "": "",
    None: None,
}


def reference_find_pii_spans(text: str | None) -> list[tuple]:
    def extract_digits(span: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", span)]

    def is_valid_card(span: str) -> bool:
        digits = extract_digits(span)[::-1]
        checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and checksum % 10 == 0

    recognizers = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda span: max(map(int, span.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda span: 9 <= len(extract_digits(span)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in recognizers.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def spans_by_id(spark, texts, *options) -> dict:
    spans_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", find_spans(F.col("text"), *options)
    )
    return dict(spans_df.collect())


def test_base_spans_match_regex_reference(spark):
    rng = random.Random(0)
    fragments = [*"0123456789..  --@@+()_aé\n\U0001f600", "0000255.", "1.2.", "x.y"]
    fragments += [CARD, "+49 30 1234"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    texts += [*MASKING_CASES, *(text for _, text in EDGE_CASE_ROWS[:6])]
    actual = spans_by_id(spark, texts, BASE_RECOGNIZERS)
    assert {span.kind for spans in actual.values() for span in spans} >= {
        "email",
        "ip",
        "card",
    }
    for doc_id, text in enumerate(texts):
        assert [span[:3] for span in actual[doc_id]] == reference_find_pii_spans(
            text
        ), text


def test_masking_respects_checksums_and_context(spark):
    text_col = F.col("text")
    masked_df = make_documents_df(spark, enumerate(MASKING_CASES)).select(
        text_col, mask_spans(text_col, find_spans(text_col))
    )
    assert dict(masked_df.collect()) == MASKING_CASES


def test_context_words_adjust_score(spark):
    actual = spans_by_id(spark, [CARD, f"Visa: {CARD}", f"invoice {CARD}"])
    assert [actual[doc_id][0].score for doc_id in range(3)] == pytest.approx(
        [0.8, 1.0, 0.55]
    )


def test_long_runs_and_many_spans_avoid_stack_overflow_and_quadratic_time(spark):
    size = 200_000
    length_by_text = {
        "1" * size: size,
        "1 " * size: 2 * size,
        "a" * size: size,
        "a@b" + ".c" * size: 7,
    }
    length_by_text["é a@b.c " * 20_000] = len("é [EMAIL] ") * 20_000
    masked_col = mask_spans(F.col("text"), find_spans(F.col("text")))
    lengths_df = make_documents_df(spark, enumerate(length_by_text)).select(
        "doc_id", F.length(masked_col)
    )
    assert to_multiset(lengths_df) == to_multiset(enumerate(length_by_text.values()))


def test_report_matches_reference_without_python_udfs_or_shuffles(
    spark, medium_archive
):
    report_df = personal_data_spans(spark, medium_archive)
    assert not re.search("Python|Arrow|Exchange", get_query_plan(report_df))
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    for doc_id, text in sample_rows(medium_archive, "documents", "doc_id", "text"):
        spans = reference_find_pii_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (
            rows_by_id[doc_id].base_sha256
            == hashlib.sha256(serialized.encode()).hexdigest()
        )
        assert rows_by_id[doc_id].spans.startswith(serialized)
        assert sum(rows_by_id[doc_id][1:5]) == len(spans)
