from datetime import date

from isotick.plans.prices.coverage import feed_completeness
from tests.building import OPEN_END_DATE, make_quote, write_archive
from tests.comparing import assert_same_rows


def january(day: int) -> date:
    return date(2024, 1, day)


def test_classifies_feed_days_and_compares_with_last_full_delivery(spark, tmp_path):
    ids_by_day = {
        "2023-12-29": range(1),
        "2024-01-02": range(100),
        "2024-01-04": range(1, 102),
        "2024-01-05": range(1, 102),
        "2024-01-06": range(1, 2),
        "2024-01-08": range(1, 41),
        "2024-01-09": range(1, 102),
        OPEN_END_DATE: range(3),
    }
    feed = [
        make_quote(str(ext_id), day)
        for day, ids in ids_by_day.items()
        for ext_id in ids
    ] * 2
    feed += [
        make_quote(str(day), f"2024-01-{day}", exchange="us:n") for day in (15, 18)
    ]
    assert_same_rows(
        feed_completeness(spark, write_archive(tmp_path, price_feed=feed)).drop(
            "exchange_name"
        ),
        [
            (date(2023, 12, 29), "stray", 1, None, None, None),
            (january(2), "full", 100, None, None, None),
            (january(3), "missing", 0, january(2), 0, 100),
            (january(4), "full", 101, january(2), 2, 1),
            (january(5), "full", 101, january(4), 0, 0),
            (january(6), "stray", 1, None, None, None),
            (january(8), "cut", 40, january(5), 0, 61),
            (january(9), "full", 101, january(5), 0, 0),
            (january(15), "stray", 1, None, None, None),
            (january(18), "stray", 1, None, None, None),
            (date(2299, 12, 31), "stray", 3, None, None, None),
        ],
    )
