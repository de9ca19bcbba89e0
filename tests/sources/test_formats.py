import math

import pytest

from isotick.sources import schemas
from isotick.sources.formats import FILE_FORMATS, read_records, read_table, write_table
from tests.building import NOON, list_data_files, write_text_file, make_df
from tests.comparing import assert_same_rows
from tests.odd_rows import SPECIAL_CHARACTER_NAMES

NUMBERS = [0.1 + 0.2, -1e308, 5e-324, math.nan, math.inf, -math.inf, None]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_round_trip_preserves_all_values(spark, tmp_path, file_format):
    texts = [
        "\ufeffmarked",
        *SPECIAL_CHARACTER_NAMES,
        "",
        "007",
        "#1",
        "null",
        "\\N",
        "é😀",
        "x" * 30_000,
    ]
    timestamp = NOON.replace(microsecond=123_456)
    rows = [(text, text, number, timestamp) for text in texts for number in NUMBERS]
    df = make_df(
        spark, rows, "first string, second string, number double, moment timestamp_ntz"
    )
    assert_same_rows(write_table(df, f"{tmp_path}/table", file_format), rows)


def test_csv_supports_crlf_line_endings(spark, tmp_path):
    folder = write_text_file(tmp_path, ["1,N,US\r", '2,"Q","CA"\r', "3,X,\r"])
    expected = [(1, "N", "US"), (2, "Q", "CA"), (3, "X", None)]
    assert_same_rows(read_table(spark.read, folder, schemas.EXCHANGES, "csv"), expected)


def test_csv_supports_backslash_escaped_quotes(spark, tmp_path):
    rows = [(1, 'the "big", old one', "US")]
    make_df(spark, rows, schemas.EXCHANGES).write.csv(folder := f"{tmp_path}/table")
    df = read_table(spark.read, folder, schemas.EXCHANGES, "csv", backslash_quotes=True)
    assert_same_rows(df, rows)


def test_large_observations_file_is_split_across_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "4000")
    folder = write_text_file(tmp_path, (f"A,{year},1,2,3.5" for year in range(1000)))
    df = read_table(spark.read, folder, schemas.OBSERVATIONS, "csv")
    assert df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert_same_rows(df, [("A", year, 1, 2, 3.5) for year in range(1000)])


def test_single_line_csv_preserves_all_values(spark, tmp_path):
    texts = [
        "US\r",
        "",
        "\ufeff",
        "é😀",
        *(name for name in SPECIAL_CHARACTER_NAMES if "\n" not in (name or "")),
    ]
    schema = "first string, number double, moment timestamp_ntz, year int, last string"
    rows = [(text, number, NOON, 2024, text) for text in texts for number in NUMBERS]
    write_table(
        make_df(spark, rows, schema), f"{tmp_path}/table", "csv", partition_by=["year"]
    )
    assert_same_rows(read_table(spark.read, f"{tmp_path}/table", schema, "csv"), rows)


# Synthetic test records: one valid line and several deliberately malformed ones.
SOUND = "A,1,US:N,2024-01-05,Acme,1,2,3,4"
MALFORMED_LINES = [
    'A,1,US:N,2024-01-05,"Acme 5 inch,1,2,3,4',
    'A,1,US:N,2024-01-05,"the \\"big\\", old one",1,2,3,4',
    "A,1,US:N,2024-01-05,Acme,1,two,3,4",
    ",,US:N",
]


@pytest.mark.parametrize("one_line_rows", [False, True])
@pytest.mark.parametrize("line", MALFORMED_LINES)
def test_read_fails_on_malformed_csv(spark, tmp_path, line, one_line_rows):
    folder = write_text_file(tmp_path, [line, *[SOUND] * 1000])
    df = read_table(
        spark.read, folder, schemas.QUOTES, "csv", one_line_rows=one_line_rows
    )
    with pytest.raises(Exception, match="malformed record|Unescaped quote"):
        df.filter("external_id = 'A'").select("exchange_name").collect()


def test_malformed_line_does_not_affect_other_records(spark, tmp_path):
    folder = write_text_file(
        tmp_path, (text for line in MALFORMED_LINES for text in (line, SOUND))
    )
    records = read_records(
        spark.read, folder, schemas.QUOTES, "csv", one_line_rows=True
    )
    assert_same_rows(
        records.select("malformed"),
        zip(MALFORMED_LINES + [None] * len(MALFORMED_LINES)),
    )


@pytest.mark.parametrize("one_line_rows", [False, True])
@pytest.mark.parametrize("schema", schemas.FEEDS)
def test_feed_arrival_timestamp_is_optional(spark, tmp_path, schema, one_line_rows):
    lines = [SOUND, "", f"{SOUND},2024-01-10T12:00:00\r", SOUND.replace("3,4", '"",\r')]
    folder = write_text_file(tmp_path, lines)
    df = read_table(spark.read, folder, schema, "csv", one_line_rows=one_line_rows)
    assert_same_rows(df.select("offer_price"), [(4.0,), (4.0,), (None,)])


def test_read_fails_on_malformed_json(spark, tmp_path):
    folder = write_text_file(tmp_path, ['{"exchange_id": 1}', '{"exchange_id": '])
    with pytest.raises(Exception, match="malformed record"):
        read_table(spark.read, folder, schemas.EXCHANGES, "json").count()


@pytest.mark.parametrize("max_files", [2, 6])
def test_max_files_limits_output_file_count(spark, tmp_path, max_files):
    written_df = write_table(
        spark.range(100, numPartitions=20), f"{tmp_path}/out", max_files=max_files
    )
    assert 1 <= len(list_data_files(tmp_path)) <= max_files
    assert written_df.count() == 100


def test_read_fails_on_unknown_format(spark, tmp_path):
    with pytest.raises(Exception, match="Failed to find the data source: xls"):
        read_table(spark.read, str(tmp_path), schemas.EXCHANGES, "xls")
