"""Tests for ID resolution, using explicit cases and random tables checked against reference SQL."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pytest

from isotick.jobs.price_load import price_load, price_load_latest_expired, price_rejects
from isotick.plans.identifiers.names import resolved_name_mismatches
from isotick.plans.identifiers.resolution import IdResolver
from isotick.plans.identifiers.unmapped import unmapped_name_matches
from isotick.plans.prices.load import load_prices, price_restatement
from isotick.sources.archive import Archive
from isotick.sources.workspace import get_checkpoint_folder
from tests.brute_force import edit_distance
from tests.building import NOON, OPEN_END_DATE, make_quote, read_rows, write_archive
from tests.comparing import (
    assert_matches_statement,
    assert_same_rows,
    get_query_plan,
    run_query,
    get_statement_rows,
)

EXCHANGES = [(1, "N", "US"), (2, "T", "CA")]

TICKER_MAPPINGS = [
    (1, "AAA", "2000-01-01", OPEN_END_DATE),
    (2, "BBB", "2000-01-01", "2005-01-01"),
    (3, "CCC", "2000-01-01", "2005-01-01"),
    (3, "CCX", "2005-01-01", OPEN_END_DATE),
    (4, "DDD", "2000-01-01", "2005-01-01"),
    (5, "DDD", "2005-01-01", "2008-01-01"),
    (6, "EEE", "2000-01-01", "2005-01-01"),
    (6, "EEX", "2005-01-01", OPEN_END_DATE),
    (7, "EEE", "2005-01-01", "2009-01-01"),
    (7, "EEY", "2009-01-01", OPEN_END_DATE),
    (8, "EEE", "2010-01-01", OPEN_END_DATE),
    (9, "FFF", "2000-01-01", None),
    (10, "GGG", "2000-01-01", "2005-01-01"),
    (11, "GGG", "2005-01-01", OPEN_END_DATE),
    (None, "GGG", "2005-01-01", OPEN_END_DATE),
]

# Each case is (external ID, quote date, exchange name, expected security IDs or reject reason).
CASES = {
    "active": ("AAA", "2010-01-01", "US:N", [1]),
    "reopened": ("BBB", "2010-01-01", "US:N", [2]),
    "on its last day": ("CCC", "2004-12-31", "US:N", [3]),
    "on the day of its end": ("CCC", "2005-01-01", "US:N", "superseded"),
    "reopened for two holders": ("DDD", "2010-01-01", "US:N", [4, 5]),
    "between two holders": ("EEE", "2009-06-01", "US:N", "superseded"),
    "taken up again": ("EEE", "2012-01-01", "US:N", [8]),
    "without an end": ("FFF", "2010-01-01", "US:N", "not_covered"),
    "retried for a blank mapping": ("GGG", "2010-01-01", "US:N", [10, 11]),
    "before its start": ("AAA", "1999-12-31", "US:N", "not_covered"),
    "on the open end": ("BBB", OPEN_END_DATE, "US:N", "not_covered"),
    "unknown": ("ZZZ", "2010-01-01", "US:N", "unknown_id"),
    "in another country": ("AAA", "2010-01-01", "CA:T", "unknown_id"),
    "undated": ("AAA", "soon", "US:N", "bad_date"),
    "without a colon": ("AAA", "2010-01-01", "USN", "no_exchange"),
}


def test_quotes_are_loaded_or_rejected_as_expected(spark, tmp_path):
    archive = write_archive(
        tmp_path,
        exchanges=EXCHANGES,
        sec_id_external=[
            (sec_id, ticker, 1, "US", *dates)
            for sec_id, ticker, *dates in TICKER_MAPPINGS
        ],
        price_feed=[
            make_quote(ticker, day, float(case_index), exchange=exchange)
            for case_index, (ticker, day, exchange, _) in enumerate(CASES.values())
        ],
    )
    loaded = price_load(spark, archive).collect()
    reject_reasons = {
        (row.external_id, row.price_date, row.exchange_name): row.reason
        for row in price_rejects(spark, archive).collect()
    }
    for case_index, (name, (*quote_key, expected)) in enumerate(CASES.items()):
        sec_ids = sorted(row.sec_id for row in loaded if row.price == case_index)
        actual = sec_ids, reject_reasons.get(tuple(quote_key))
        assert actual == (
            ([], expected) if isinstance(expected, str) else (expected, None)
        ), name


@pytest.fixture(scope="module")
def crowded_archive(tmp_path_factory) -> str:
    """Build a skewed archive where one ID maps to hundreds of securities, with coverage gaps."""
    rng = Random(1)

    def format_date(day_offset: int) -> str:
        return str(date(2020, 1, 1) + timedelta(day_offset))

    mappings = [
        (500, "CALM", 1, "US", format_date(0), format_date(50)),
        (150, "NEXT", 1, "US", format_date(900), OPEN_END_DATE),
    ]
    for sec_id in range(200):
        start = 4 * sec_id
        mappings.append(
            (
                sec_id,
                "BUSY",
                1,
                "US",
                format_date(start),
                format_date(start + rng.randrange(7)),
            )
        )
    feed = [
        make_quote(rng.choice(["BUSY", "CALM"]), format_date(rng.randrange(900)))
        for _ in range(300)
    ]
    return write_archive(
        tmp_path_factory.mktemp("crowded"),
        exchanges=EXCHANGES,
        sec_id_external=mappings,
        sec_id_updates=[(3, "BUSY", 1, "US", format_date(12), format_date(90), NOON)],
        price_feed=feed,
    )


@pytest.mark.parametrize("query", [price_load, price_load_latest_expired])
def test_skewed_id_resolution_matches_reference_sql(spark, crowded_archive, query):
    assert (
        assert_matches_statement(
            query(spark, crowded_archive), query.__name__, crowded_archive
        )
        > 200
    )


def test_skewed_id_adds_no_write_or_extra_scan_to_later_batches(spark, crowded_archive):
    archive = Archive(spark, crowded_archive)
    scratch_dir = Path(get_checkpoint_folder(spark), "isotick")
    inputs = (
        archive["price_feed"],
        archive["exchanges"],
        IdResolver(archive["sec_id_external"]),
    )
    first_count = load_prices(*inputs).count()
    existing_tables = set(scratch_dir.iterdir())
    second_df = load_prices(*inputs)
    assert get_query_plan(second_df).count("price_feed.parquet") == 1
    assert second_df.count() == first_count
    assert set(scratch_dir.iterdir()) == existing_tables


@pytest.mark.parametrize("tables", ["odd_archive", "medium_archive", "crowded_archive"])
def test_restatement_equals_diff_between_loads(spark, tmp_path, request, tables):
    archive = request.getfixturevalue(tables)
    updated_archive = write_archive(
        tmp_path,
        sec_id_external=[
            row[:-1] for row in get_statement_rows("mapping_upsert", archive)
        ],
        **{table: read_rows(archive, table) for table in ("price_feed", "exchanges")},
    )
    # Compare prices as strings so NaN equals NaN. Adding zero normalizes -0.0 to 0.0.
    before, after = (
        Counter(
            (*key, repr(price + 0.0))
            for *key, price in get_statement_rows("price_load", folder)
        )
        for folder in (archive, updated_archive)
    )
    expected = [
        (*row[:-1], float(row[-1]), before[row], after[row])
        for row in before | after
        if before[row] != after[row]
    ]
    assert expected
    assert_same_rows(price_restatement(spark, archive), expected)


def normalize_name(name: str | None) -> str:
    return (name or "").lower().replace(" ", "")


@pytest.mark.parametrize("tables", ["odd_archive", "small_archive"])
def test_fuzzy_name_matches_agree_with_brute_force(spark, request, tables):
    archive = request.getfixturevalue(tables)
    query = "SELECT DISTINCT external_id, id_type_id, country, sec_name FROM unmapped_quotes"
    securities = read_rows(archive, "securities")
    min_distances = {}
    for *unmapped_key, quoted_name in run_query(query, archive, "unmapped_quotes"):
        for sec_id, listed_name, country in securities:
            names = normalize_name(quoted_name), normalize_name(listed_name)
            if (
                country == unmapped_key[-1]
                and all(names)
                and (distance := edit_distance(*names)) <= 2
            ):
                match = (*unmapped_key, sec_id)
                min_distances[match] = min(distance, min_distances.get(match, distance))
    assert min_distances
    expected = [(*match, distance) for match, distance in min_distances.items()]
    assert_same_rows(unmapped_name_matches(spark, archive), expected)


def test_name_check_tolerates_only_typos_and_missing_suffixes(spark, tmp_path):
    # Each case is (vendor spellings, listed name, whether a mismatch is expected).
    cases = [
        (["Meta"], "General Motors Company", True),
        (["Intel"], "International Business Machines", True),
        (["Nestle"], "Northern Steel Holdings", True),
        (["Nortxyzn Steel Holdings"], "Northern Steel Holdings", True),
        (["AB"], "CD", True),
        (["x" * 50_000], "y" * 50_000, True),
        ([" NORTHRN  STEAL "], "Northern Steel Holdings ", False),
        (["Acme Ltd"], "Acme", False),
        (["Other", "Acme"], "Acme", False),
        ([None, " "], "Acme", False),
    ]
    archive = write_archive(
        tmp_path,
        exchanges=EXCHANGES,
        securities=[(sec_id, name, "US") for sec_id, (_, name, _) in enumerate(cases)],
        sec_id_external=[
            (sec_id, str(sec_id), 1, "US", "2000-01-01", OPEN_END_DATE)
            for sec_id in range(len(cases))
        ],
        price_feed=[
            make_quote(str(sec_id), "2024", name=name)
            for sec_id, case in enumerate(cases)
            for name in case[0]
        ],
    )
    assert_same_rows(
        resolved_name_mismatches(spark, archive).select("quoted_name", "listed_name"),
        [(*spellings, name) for spellings, name, is_mismatch in cases if is_mismatch],
    )
