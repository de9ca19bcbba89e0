from itertools import combinations, product
from random import Random

import pytest

from isotick.operators import edit_distance, set_similarity
from isotick.operators.edit_distance import join_within_two_edits
from isotick.operators.set_similarity import find_similar_sets
from tests import brute_force
from tests.building import make_df
from tests.comparing import assert_same_rows

LETTERS = "abé😀"


def count_candidates(monkeypatch, module) -> list[int]:
    """Patch ``module`` and return a list that records each search's candidate pair count."""
    find_candidates, counts = module._candidates, []

    def candidates_spy(*args):
        candidates = find_candidates(*args)
        counts.append(candidates.distinct().count())
        return candidates

    monkeypatch.setattr(module, "_candidates", candidates_spy)
    return counts


def misspell(text: str, rng: Random) -> str:
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index] + rng.choice(["", *LETTERS]) + text[index + rng.randrange(2) :]
        )
    return text


def test_edit_distance_join_matches_brute_force(spark):
    rng = Random(1)
    originals = [
        "".join(rng.choices(LETTERS, k=length)) for length in [*range(1, 28), 60]
    ]
    left = [("x", misspell(text, rng)) for text in originals * 12] + [
        ("x", None),
        (None, "a"),
    ]
    right = [("x", text) for text in originals + originals[:3]] + [("y", originals[5])]
    expected = [
        (left_key, left_text, right_text, edits)
        for (left_key, left_text), (right_key, right_text) in product(left, right)
        if left_key == right_key and left_text is not None
        if (edits := brute_force.edit_distance(left_text, right_text)) <= 2
    ]
    schema = "key string, text string"
    actual = join_within_two_edits(
        make_df(spark, left, schema), make_df(spark, right, schema), ["key"]
    )
    assert_same_rows(actual.select("key", "text", "matched_text", "edits"), expected)


def test_edit_distance_join_prunes_candidates_with_long_common_prefix(
    spark, monkeypatch
):
    rng = Random(1)
    prefix = "structured note programme, series " * 3
    serials = ["".join(rng.choices("bcdfghjklm", k=8)) for _ in range(40)]
    left = [(prefix + misspell(serial, rng),) for serial in serials]
    left += [(misspell(prefix + serial, rng),) for serial in serials[:10]]
    right = [(prefix + serial,) for serial in serials]
    expected = [
        (left_text, right_text, edits)
        for (left_text,), (right_text,) in product(left, right)
        if (edits := brute_force.edit_distance(left_text, right_text)) <= 2
    ]
    candidate_counts = count_candidates(monkeypatch, edit_distance)
    input_dfs = (make_df(spark, rows, "text string") for rows in (left, right))
    actual = join_within_two_edits(*input_dfs, [], crowded_bucket=4)
    assert_same_rows(actual.select("text", "matched_text", "edits"), expected)
    assert 20 < len(expected) and max(candidate_counts) < len(left) * len(right) / 10


def test_long_strings_are_compared_without_truncation(spark):
    base = "holdings" * 500
    left = make_df(spark, [(f"x{base}abc",), (f"{base}xyz",)], "text string")
    actual = join_within_two_edits(
        left, make_df(spark, [(f"{base}ab",)], "text string"), []
    )
    assert_same_rows(actual.select("text", "edits"), [(f"x{base}abc", 2)])


@pytest.mark.parametrize(
    "crowded_bucket", [1, 32], ids=["all buckets crowded", "as usual"]
)
def test_similar_sets_match_brute_force(spark, crowded_bucket):
    rng = Random(1)

    def make_random_set(size: int) -> set[int]:
        return {rng.getrandbits(60) for _ in range(size)}

    shared_items, sets = make_random_set(40), []
    for _ in range(15):
        base = make_random_set(50)
        sets += [
            base,
            base,
            base | make_random_set(5),
            base | make_random_set(13),
            set(sorted(base)[:40]),
        ]
    sets += [
        shared_items | make_random_set(rng.choice([2, 12, 14, 16])) for _ in range(150)
    ]
    expected = [
        (a, b, similarity)
        for a, b in combinations(range(len(sets)), 2)
        if (similarity := brute_force.jaccard(sets[a], sets[b])) >= 0.8
    ]
    sets_df = make_df(
        spark, enumerate(map(sorted, sets)), "owner int, items array<bigint>"
    )
    assert_same_rows(find_similar_sets(sets_df, 0.8, crowded_bucket), expected)


def test_set_similarity_prunes_candidates_sharing_only_frequent_items(
    spark, monkeypatch
):
    candidate_counts = count_candidates(monkeypatch, set_similarity)
    sets_df = spark.range(1, 501).selectExpr(
        "id AS owner",
        "concat(sequence(1L, 85L), sequence(id * 100, id * 100 + 14)) AS items",
    )
    assert find_similar_sets(sets_df, 0.8).collect() == []
    assert candidate_counts == [0]
