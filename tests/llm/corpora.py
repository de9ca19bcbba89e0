"""Small synthetic corpora, edge-case rows and helpers for testing the LLM operators."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row version key keep hash digest node unique length rank salt found counts _salt _range a.b"
).split()


def make_prose(seed: int, n_words: int) -> str:
    """Generate deterministic text that mixes random words with English stop words."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in", "is"])
        return "".join(rng.choices("aeioubdklmnprst", k=rng.randint(3, 8)))

    return " ".join(random_word() + "." * (rng.random() < 0.1) for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c\n"),
    (903, "one"),
    (
        904,
        "İstanbul ΟΔΟΣ e\u0301\u0323 \U0001f600\ufeff \xa0\u2003\x1c\x00 東京 it's <|endoftext|>!",
    ),
    (905, make_prose(905, 80)),
    (905, make_prose(905, 80)),
    (906, make_prose(906, 60)),
    (906, make_prose(907, 70)),
    (None, make_prose(908, 50)),
    (None, None),
    (-(2**63), make_prose(909, 40)),
    (2**63 - 1, make_prose(910, 30_000)),
    (911, "a" * 40_000),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = True
) -> DataFrame:
    """Build a multi-partition DataFrame, optionally with colliding columns set to their names."""
    extra_columns = [F.lit(name).alias(name) for name in COLLIDING_COLUMNS if clashing]
    return (
        make_df(spark, rows, DOCUMENTS_SCHEMA)
        .repartition(3)
        .select("*", *extra_columns)
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def sample_rows(archive: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{archive}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def preserves_extra_columns(df: DataFrame) -> bool:
    return set(to_multiset(df.select([f"`{name}`" for name in COLLIDING_COLUMNS]))) == {
        tuple(COLLIDING_COLUMNS)
    }
