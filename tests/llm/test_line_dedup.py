import random
import re
import string
from collections import defaultdict

import pytest

from isotick.llm import line_dedup
from isotick.llm.line_dedup import drop_shared_lines, build_keep_bitmaps
from tests.comparing import get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    preserves_extra_columns,
    make_prose,
)

SHARED_LINE = "Twenty characters: é"


def reference_drop_shared_lines(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.strip(string.whitespace).encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add((doc_id is not None, doc_id))

    def should_keep(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20 or len(doc_ids) < 3 or max(doc_ids)[1] == doc_id
        )

    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        result.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return result


def test_keeps_shared_line_only_in_highest_doc_id(spark):
    rows = [
        (
            1,
            f"{SHARED_LINE}\nown\n\t twenty CHARACTERS: é\r\n{SHARED_LINE}\n{SHARED_LINE[1:]}",
        ),
        (2, f"{SHARED_LINE.upper()}\n{SHARED_LINE[1:]}\n{SHARED_LINE}"),
        (3, f"{SHARED_LINE}\n{SHARED_LINE}\n{SHARED_LINE[1:]}"),
        (None, SHARED_LINE),
    ]
    bitmaps_df = build_keep_bitmaps(make_documents_df(spark, rows)).select(
        "doc_id", "keep"
    )
    assert dict(bitmaps_df.collect()) == {1: [0, 1, 2, 4], 2: [2, 3], None: [0, 1]}
    assert dict(
        drop_shared_lines(make_documents_df(spark, rows, clashing=False)).collect()
    ) == {
        1: f"own\n{SHARED_LINE[1:]}",
        2: f"{SHARED_LINE.upper()}\n{SHARED_LINE[1:]}",
        3: rows[2][1],
        None: "",
    }


@pytest.mark.parametrize("hot_sample", [0.0, 1.0])
def test_matches_reference_regardless_of_hot_line_sampling(
    spark, monkeypatch, hot_sample
):
    monkeypatch.setattr(line_dedup, "HOT_LINE_SAMPLE_FRACTION", hot_sample)
    rng = random.Random(1)
    lines = (
        [make_prose(seed, 4) for seed in range(400)] + [SHARED_LINE] * 200 + [""] * 20
    )
    doc_ids = [*range(200), 7, 7, None]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 12))))
        for doc_id in doc_ids
    ] + EDGE_CASE_ROWS
    result_df = drop_shared_lines(make_documents_df(spark, rows), with_counts=True)
    actual_df = result_df.select("doc_id", "text", "n_lines", "n_dropped")
    assert to_multiset(actual_df) == to_multiset(reference_drop_shared_lines(rows))
    assert preserves_extra_columns(result_df)


def test_plan_range_partitions_hashes_without_python_udfs(spark):
    bitmaps_df = build_keep_bitmaps(make_documents_df(spark, [(1, SHARED_LINE)]))
    plan = get_query_plan(bitmaps_df)
    assert "rangepartitioning(hash" in plan
    assert not re.search(r"Python|Arrow|hashpartitioning\(hash", plan)


def test_empty_input_returns_no_rows(spark):
    assert drop_shared_lines(make_documents_df(spark, [])).isEmpty()
