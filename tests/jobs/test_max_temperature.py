"""End-to-end tests for the yearly maximum temperature jobs. The malformed lines are synthetic."""

import json
import math

import pytest
from pyspark.errors import PySparkException

from isotick.jobs.max_temperature import (
    maxima_from_table,
    maxima_from_text,
    maxima_in_sql,
    maxima_report,
)
from isotick.jobs.weather_tables import convert_observations
from isotick.sources import schemas
from isotick.sources.formats import FILE_FORMATS
from tests.building import (
    HEADER,
    write_parquet_file,
    write_text_file,
    make_observation_line,
    station_key,
    make_station_line,
    read_output_lines,
)
from tests.comparing import assert_same_rows

TEXT_JOBS = [maxima_from_text, maxima_report, maxima_in_sql]
EXPECTED_MAXIMA = ["2000,,1.0", "2000,CA,-10.0", "2000,US,76.1", "2001,U,9999.9"]


@pytest.fixture
def stations(tmp_path) -> str:
    lines = [
        "USAF   WBAN  STATION NAME                  CTRY",
        "",
        make_station_line(station_key(1), "US"),
        make_station_line(station_key(2), "CA"),
        make_station_line(station_key(3), "U "),
        station_key(4),
        make_station_line("A00001 99999", "US"),
    ]
    return write_text_file(tmp_path / "stations", lines)


@pytest.fixture
def observations(tmp_path) -> str:
    lines = [
        HEADER,
        make_observation_line(station_key(1), "20000101", 50.5),
        make_observation_line(station_key(1), "20000702", 76.1),
        make_observation_line(station_key(2), "20000101", -10.0),
        make_observation_line(station_key(3), "20010101", 9999.9),
        make_observation_line(station_key(3), "20010102", 33.0),
        make_observation_line(station_key(4), "2000xxxx", 1.0),
        make_observation_line(station_key(9), "20000101", 99.0),
        make_observation_line("A00001 99999", "20000101", 99.0),
        make_observation_line(station_key(1), "20000101", "9x.0"),
        station_key(1),
    ]
    return write_text_file(tmp_path / "observations", lines)


@pytest.mark.parametrize("job", TEXT_JOBS)
def test_text_jobs_write_one_sorted_file(
    spark, tmp_path, observations, stations, job, caplog
):
    result = job(spark, observations, stations, f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out") == EXPECTED_MAXIMA
    assert result.bad_lines == 2
    assert "2 bad lines" in caplog.text


@pytest.mark.parametrize("job", TEXT_JOBS)
def test_raises_if_output_exists(spark, tmp_path, observations, stations, job):
    with pytest.raises(FileExistsError):
        job(spark, observations, stations, str(tmp_path))


@pytest.mark.parametrize("job", TEXT_JOBS)
def test_strict_mode_fails_on_bad_line(spark, tmp_path, observations, stations, job):
    with pytest.raises(PySparkException, match="bad observation line"):
        job(spark, observations, stations, f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out").exists()


def test_strict_mode_accepts_headers_and_unknown_stations(spark, tmp_path, stations):
    lines = [
        HEADER,
        *(make_observation_line(station_key(key), "20200101", 5) for key in (1, 9)),
    ]
    input_dir = write_text_file(tmp_path / "clean", lines)
    result = maxima_from_text(
        spark, input_dir, stations, f"{tmp_path}/out", strict=True
    )
    assert (result.bad_lines, read_output_lines(tmp_path / "out")) == (
        0,
        ["2020,US,5.0"],
    )


@pytest.mark.parametrize("job", [maxima_from_text, maxima_in_sql])
def test_skip_missing_excludes_sentinel_value(
    spark, tmp_path, observations, stations, job
):
    result = job(spark, observations, stations, f"{tmp_path}/out", skip_missing=True)
    assert read_output_lines(tmp_path / "out") == [*EXPECTED_MAXIMA[:3], "2001,U,33.0"]
    assert result.bad_lines == 2


def test_views_remain_queryable_after_sql_job(spark, tmp_path, observations, stations):
    maxima_in_sql(spark, observations, stations, f"{tmp_path}/out")
    views = ("stations", "station_observations", "country_observations")
    assert [spark.table(view).count() for view in views] == [4, 8, 6]
    coldest_country_query = (
        "SELECT min_by(country, temperature) FROM country_observations"
    )
    assert spark.sql(coldest_country_query).first()[0] == "CA"


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_format_conversion_preserves_maxima(
    spark, tmp_path, observations, stations, file_format
):
    table_dir = tmp_path / "table"
    result = convert_observations(
        spark, observations, str(table_dir), file_format=file_format
    )
    assert result.bad_lines == 2
    assert sorted(path.name for path in table_dir.glob("obs_*")) == [
        "obs_year=2000",
        "obs_year=2001",
    ]
    maxima_from_table(spark, file_format, str(table_dir), stations, f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out") == EXPECTED_MAXIMA


def test_structured_maxima_keep_null_years_and_rank_nan_highest(
    spark, tmp_path, stations
):
    readings = [
        (station_key(1), None, 1, 1, 5.0),
        (station_key(1), 2000, 13, None, math.nan),
        (station_key(1), 2000, 1, 1, 9999.9),
        (station_key(2), 2000, 1, 1, None),
        (None, 2000, 1, 1, 1.0),
    ]
    table_dir = write_parquet_file(tmp_path / "table", readings, schemas.OBSERVATIONS)
    maxima = maxima_from_table(spark, "parquet", table_dir, stations, f"{tmp_path}/out")
    assert_same_rows(
        maxima, [(None, "US", 5.0), (2000, "CA", None), (2000, "US", math.nan)]
    )
    assert read_output_lines(tmp_path / "out") == [",US,5.0", "2000,CA,", "2000,US,NaN"]


def test_supports_camel_case_column_names(spark, tmp_path, stations):
    reading = {"stationName": station_key(2), "year": 1999, "temperature": 3.5}
    table_dir = write_text_file(tmp_path / "table", [json.dumps(reading)])
    maxima_from_table(
        spark, "json", table_dir, stations, f"{tmp_path}/out", camel_case=True
    )
    assert read_output_lines(tmp_path / "out") == ["1999,CA,3.5"]
