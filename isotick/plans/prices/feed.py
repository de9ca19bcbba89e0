"""Transform the wide vendor feed: join exchanges, parse dates and unpivot the four price columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotick.functions.dates import parse_loose_date
from isotick.operators.lookup import Lookup
from isotick.operators.once import with_columns_once
from isotick.sources.archive import Archive

# Each price type has a <type>_price column. Vendors use -1 as a sentinel for "no price", so only
# prices above the floor are kept. This includes NaN, which Spark orders above every number.
PRICE_TYPES = ("open", "close", "bid", "offer")
PRICE_FLOOR = -0.1

# Raw vendor columns that identify one series of daily quotes.
SERIES_KEY = ["external_id", "id_type_id", "exchange_name"]

PRICE_COLUMNS = [f"{price_type}_price" for price_type in PRICE_TYPES]
QUOTE_COLUMNS = [
    "external_id",
    "id_type_id",
    "exchange_id",
    "country",
    "price_date",
    *PRICE_COLUMNS,
]


def with_parsed_date(feed: DataFrame) -> DataFrame:
    """Parse ``price_date`` as a date. Unparseable values become null."""
    return with_columns_once(
        feed, {"price_date": parse_loose_date(F.col("price_date"))}
    )


def build_exchange_lookup(exchanges: DataFrame) -> Lookup:
    """Build an exchange lookup keyed by the feed's name format, ``country:code``."""
    keyed = exchanges.withColumn(
        "listed_as", F.concat("country", F.lit(":"), "exchange_code")
    )
    return Lookup(keyed.drop("exchange_code"), ["listed_as"])


def match_exchanges(feed: DataFrame, exchanges: DataFrame | Lookup) -> DataFrame:
    """Parse dates and inner join on exchange name, returning one quote per feed row and match.

    The result of ``build_exchange_lookup`` can be reused across feeds.
    """
    lookup = (
        exchanges if isinstance(exchanges, Lookup) else build_exchange_lookup(exchanges)
    )
    return _join_on_exchange_name(with_parsed_date(feed), lookup, "inner")


def with_exchange_count(feed: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Add ``country`` and the ``exchanges`` match count (null if unmatched) without fan-out."""
    counts = exchanges.groupBy("country", "exchange_code").agg(
        F.count("*").alias("exchanges")
    )
    return _join_on_exchange_name(feed, build_exchange_lookup(counts), "left")


def unpivot_prices(quotes: DataFrame, id_cols: list[str]) -> DataFrame:
    """Unpivot to ``id_cols``, ``price_type`` and ``price`` in one pass, dropping missing prices."""
    prices = [
        F.col(name).alias(price_type)
        for name, price_type in zip(PRICE_COLUMNS, PRICE_TYPES)
    ]
    return quotes.unpivot(id_cols, prices, "price_type", "price").filter(
        F.col("price") > PRICE_FLOOR
    )


def unpivot_latest_prices(
    quotes: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Return the latest ``unpivot_prices`` row per key and type, by ``order_by`` and then price.

    Aggregating before the unpivot shuffles a quarter as many rows.
    """

    def latest_price(price_type: str) -> Column:
        price = F.col(f"{price_type}_price")
        return F.max(
            F.when(price > PRICE_FLOOR, F.struct(*order_by, price.alias("price")))
        )

    return (
        quotes.groupBy(keys)
        .agg(
            *(latest_price(price_type).alias(price_type) for price_type in PRICE_TYPES)
        )
        .unpivot(keys, list(PRICE_TYPES), "price_type", "newest")
        .filter(F.col("newest").isNotNull())
        .select(*keys, "price_type", "newest.*")
    )


def valid_price_count() -> Column:
    """Return the number of rows ``unpivot_prices`` produces for each input row."""
    return sum(
        F.when(F.col(name) > PRICE_FLOOR, 1).otherwise(0) for name in PRICE_COLUMNS
    )


def _join_on_exchange_name(feed: DataFrame, exchanges: Lookup, how: str) -> DataFrame:
    """Join the feed to exchanges by name, ignoring everything from the second colon onward."""
    keyed = feed.withColumn("listed_as", F.substring_index("exchange_name", ":", 2))
    series_cols = [name for name in SERIES_KEY if name in feed.columns]
    return exchanges.join(keyed, how, spread_by=series_cols).drop("listed_as")


def read_archived_quotes(archive: Archive) -> DataFrame:
    """Read an archive's feed, join exchanges and select the columns used by later load steps."""
    return match_exchanges(archive["price_feed"], archive["exchanges"]).select(
        QUOTE_COLUMNS
    )


def price_exchange_enrich(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return feed rows for known exchanges, enriched with exchange ID, country and parsed date."""
    return read_archived_quotes(Archive(spark, archive_dir))


def price_unpivot(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Unpivot the feed to one price per row and drop missing prices, without any lookups."""
    feed = with_parsed_date(Archive(spark, archive_dir)["price_feed"])
    return unpivot_prices(feed, [*SERIES_KEY, "price_date"])
