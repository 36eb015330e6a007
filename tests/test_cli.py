"""Test the command-line interface."""

from __future__ import annotations

import inspect
from pathlib import Path

import pytest

from roamlake import cli
from tests.building import PERTH, message, stage_events, write_city_csv
from tests.comparing import collect_sorted


def run(spark, command: str) -> None:
    cli.run(spark, cli.build_parser().parse_args(command.split()))


def test_every_required_parameter_has_cli_option(capsys):
    parser = cli.build_parser()
    injected_params = {
        "spark",
        "feed",
        "events",
        "zones",
        "new_zones",
        "track",
        "lines",
    }
    for function in (*cli.JOBS, *cli.REPORTS):
        with pytest.raises(SystemExit):
            parser.parse_args([function.__name__.replace("_", "-"), "--help"])
        usage = capsys.readouterr().out
        for name, parameter in inspect.signature(function).parameters.items():
            if name not in injected_params and parameter.default is parameter.empty:
                assert f"--{name.replace('_', '-')}" in usage


def test_every_command_is_documented():
    guide = (Path(__file__).parent.parent / "docs" / "commands.md").read_text(
        encoding="utf-8"
    )
    names = [
        function.__name__.replace("_", "-") for function in (*cli.JOBS, *cli.REPORTS)
    ]
    assert [name for name in names if f"`{name}`" not in guide] == []


def test_ingest_mart_report_and_stream_commands_end_to_end(spark, tmp_path, capsys):
    staging = stage_events(
        tmp_path / "staging", [message(1, "05-01"), message(1, "05-03", PERTH)]
    )
    cities_arg = f"--cities-path {write_city_csv(tmp_path / 'cities.csv')}"
    lake = tmp_path / "lake"
    output = f"{tmp_path}/output"

    run(
        spark,
        f"ingest-new-days --staging-path {staging} --lake-path {lake} --end-date 2022-05-21",
    )
    assert capsys.readouterr().out == "Written: 2022-05-01, 2022-05-03\n"

    input_args = f"--events-path {lake} {cities_arg}"
    run(spark, f"publish-user-mart {input_args} --output-path {output} --newest-first")
    assert collect_sorted(spark.read.parquet(output), "travel_array") == [
        (["Perth", "Sydney"],)
    ]

    run(spark, f"city-stays {input_args} --home-after-days 1 --output {output}")
    assert collect_sorted(spark.read.parquet(output), "stay_no", "is_home") == [
        (1, True),
        (2, False),
    ]

    run(
        spark,
        f"city-stays {input_args} --end-date 2022-05-03 --depth 2 --output {output}",
    )
    assert collect_sorted(spark.read.parquet(output), "stay_no", "zone_id") == [(1, 2)]

    stream_args = f"--staging-path {staging} --checkpoint-path {tmp_path}/checkpoint"
    run(
        spark,
        f"stream-current-city {stream_args} {cities_arg} --table-path {tmp_path}/now",
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/now"), "act_city") == [
        ("Perth",)
    ]
