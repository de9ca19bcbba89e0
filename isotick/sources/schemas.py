"""Explicit schemas for the input tables. Schema inference is never used."""

STATION_LINES = "line string"
OBSERVATION_LINES = "line string, received_at timestamp_ntz"
OBSERVATIONS = (
    "station_name string, obs_year int, obs_month int, obs_day int, temperature double"
)

QUOTES = (
    "external_id string, id_type_id bigint, exchange_name string, price_date string, "
    "sec_name string, open_price double, close_price double, bid_price double, offer_price double"
)
PRICE_FEED = f"{QUOTES}, received_at timestamp_ntz"
# Vendor feed files may use either schema.
FEEDS = (QUOTES, PRICE_FEED)

MAPPINGS = (
    "sec_id bigint, external_id string, id_type_id bigint, country string, "
    "start_date string, end_date string"
)
MAPPING_UPDATES = f"{MAPPINGS}, received_at timestamp_ntz"

SECURITIES = "sec_id bigint, sec_name string, country string"
EXCHANGES = "exchange_id bigint, exchange_code string, country string"
PRICES = "sec_id bigint, exchange_id bigint, price_date date, price_type string, price double"

# Column names used by camelCase source files, keyed by schema.
CAMEL_CASE_NAMES = {
    OBSERVATIONS: "stationName year month day temperature",
    QUOTES: "secIdExternal externalIdTypeId exchangeName date name open close bid offer",
    MAPPINGS: "secId externalId externalIdTypeId country startDate endDate",
    EXCHANGES: "id name country",
    SECURITIES: "id name country",
    PRICES: "secId exchangeId date priceType price",
}
CAMEL_CASE_NAMES[PRICE_FEED] = f"{CAMEL_CASE_NAMES[QUOTES]} receivedAt"
CAMEL_CASE_NAMES[MAPPING_UPDATES] = f"{CAMEL_CASE_NAMES[MAPPINGS]} receivedAt"


def to_camel_case_schema(schema: str) -> str:
    """Return the schema with its columns renamed according to ``CAMEL_CASE_NAMES``."""
    columns = zip(CAMEL_CASE_NAMES[schema].split(), schema.split(", "), strict=True)
    return ", ".join(f"{name} {column.split()[1]}" for name, column in columns)


def column_names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]
