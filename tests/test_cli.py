"""Test the command-line interface and TOML settings parsing."""

import json
from datetime import UTC, datetime

import pytest

from tests.builders import process_id, write_voyage_tables
from wakeledger import Inputs, Settings, cli
from wakeledger.jobs import JOBS


def test_reads_inputs_from_catalog(spark, tmp_path, capsys):
    tables = Inputs.from_folder(spark, write_voyage_tables(tmp_path))
    for name in ("runs", "vessels"):
        tables[name].createOrReplaceGlobalTempView(name)
    cli.main(["fleet_in_use", "catalog:global_temp"])
    assert "Box Ship" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "name", "value"),
    [
        ("slow_steaming_sweep in --speeds-pct 55 65", "speeds_pct", [55, 65]),
        ("intensity_outliers in --times 2.5", "times", 2.5),
        (
            "upsert_new_runs in --since 2025-02-01",
            "since",
            datetime(2025, 2, 1, tzinfo=UTC),
        ),
    ],
)
def test_options_are_parsed_as_job_parameter_types(arguments, name, value):
    assert getattr(cli.build_parser().parse_args(arguments.split()), name) == value


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--result" in capsys.readouterr().out


def test_unknown_setting_raises_type_error():
    with pytest.raises(TypeError, match="apply_low_lode"):
        Settings.from_toml("[corrections]\napply_low_lode = true\n")
