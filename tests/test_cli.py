import subprocess
import sys
from pathlib import Path

import pytest

import isotick
from isotick.catalog import QUERIES
from isotick.cli import JOBS, main
from isotick.sources import schemas
from tests.building import (
    NOON,
    write_parquet_file,
    write_text_file,
    make_observation_line,
    station_key,
    make_station_line,
    read_output_lines,
)
from tests.comparing import assert_matches_statement, assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")

SAMPLE_OBSERVATION = make_observation_line(station_key(1), "20200105", 71.5)


@pytest.fixture
def inputs(tmp_path) -> list[str]:
    return [
        write_text_file(
            tmp_path / "observations", [SAMPLE_OBSERVATION, "a made-up bad line"]
        ),
        write_text_file(
            tmp_path / "stations", [make_station_line(station_key(1), "US")]
        ),
    ]


def test_missing_arguments_exit_with_usage_error():
    result = subprocess.run(
        [sys.executable, "-m", "isotick", "load-feed", "csv", "feed"],
        cwd=Path(isotick.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=120,
    )
    assert result.returncode == 2
    assert "required: MAPPINGS, EXCHANGES, OUTPUT" in result.stderr


@pytest.mark.parametrize("job", JOBS)
def test_every_command_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert " ".join(job.__doc__.split()[:3]) in capsys.readouterr().out


def test_readme_lists_every_command_and_query():
    readme = (Path(isotick.__file__).parents[1] / "README.md").read_text(
        encoding="utf-8"
    )
    names = [*QUERIES, *(job.__name__.replace("_", "-") for job in JOBS)]
    assert [name for name in names if name not in readme] == []


def test_job_fails_when_output_already_exists(tmp_path, inputs, capsys):
    command = ["maxima-report", *inputs, f"{tmp_path}/out"]
    assert main(command) == 0
    assert main(command) == 1
    assert "already exists" in capsys.readouterr().err
    assert read_output_lines(tmp_path / "out") == ["2020,US,71.5"]


def test_failed_job_prints_error_to_stderr(tmp_path, inputs, capsys):
    assert main(["convert-observations", inputs[0], f"{tmp_path}/out", "--strict"]) == 1
    assert "bad observation line (short): a made-up bad line" in capsys.readouterr().err


def test_drain_flag_processes_available_input_and_exits(spark, tmp_path, inputs):
    assert main(["stream-maxima", *inputs, f"{tmp_path}/out", "--drain"]) == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/maxima"), [(2020, "US", 71.5, 0)]
    )


def test_upserted_table_can_be_exported(tmp_path):
    input_path = write_parquet_file(
        tmp_path / "delivery", [(SAMPLE_OBSERVATION, NOON)], schemas.OBSERVATION_LINES
    )
    table_path = f"{tmp_path}/table"
    export_dir = tmp_path / "export"
    assert main(["upsert-observations", input_path, table_path]) == 0
    assert (
        main(["export-table", table_path, str(export_dir), "--output-format", "csv"])
        == 0
    )
    (line,) = read_output_lines(export_dir)
    assert line.startswith("000001 99999,2020-01-05,71.5,2024-01-10T12:00:00")


def test_query_command_runs_query_by_name(spark, tmp_path, odd_archive):
    assert main(["query", "mapping_gaps", odd_archive, f"{tmp_path}/out"]) == 0
    assert_matches_statement(
        spark.read.parquet(f"{tmp_path}/out"), "mapping_gaps", odd_archive
    )
