import re
from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.helpers import collect_sorted_rows
from tillcast.catalog import JOBS
from tillcast.cli import build_parser, main
from tillcast.operators.series import Timespan


def parse_cli_args(*arguments):
    return build_parser().parse_args(arguments)


def test_runs_job_with_options_and_writes_result(spark, awkward_dir, tmp_path):
    main(
        [
            "active_customers",
            awkward_dir,
            "--cutoff",
            "2016-03-31",
            "--result-dir",
            f"{tmp_path}/result",
        ]
    )
    expected_df = JOBS["active_customers"](
        spark, awkward_dir, cutoff=datetime(2016, 3, 31)
    )
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result"))
        == collect_sorted_rows(expected_df)
        != []
    )


def test_parses_list_options_into_typed_values():
    options = parse_cli_args(
        "timespan_slice",
        "data",
        "--timespans",
        '[{"name": "a", "days_before": 1, "count": 2}]',
    )
    assert options.timespans == (Timespan("a", 1, 2),)
    assert parse_cli_args(
        "features_lags", "data", "--cutoffs", '["2017-06-01"]'
    ).cutoffs == (
        date(2017, 6, 1),
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ("no_such_job", "data"),
        ("order_labels", "data", "--cutoff", "soon"),
        ("order_labels", "data", "--rules", '{"colour": "red"}'),
        ("order_lines_included", "data", "--included-lines", '"DENTURE"'),
        ("sales_histogram", "data", "--bins", "2.5"),
        ("score_saved_models", "data"),
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        parse_cli_args(*arguments)


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_help_defaults_round_trip_through_parser(capsys, monkeypatch):
    monkeypatch.setenv("COLUMNS", "5000")
    parser = build_parser()
    for name, job in JOBS.items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        help_defaults = re.findall(
            r"(--[a-z-]+) [A-Z_]+\s+default: (?!null)(.*)", capsys.readouterr().out
        )
        job_defaults = {
            key: value
            for key, value in (job.__kwdefaults__ or {}).items()
            if value is not None
        }
        assert len(help_defaults) == len(job_defaults)
        if len(job.__kwdefaults__ or {}) == job.__code__.co_kwonlyargcount:
            options = parser.parse_args(
                [
                    name,
                    "data",
                    *(f"{option}={text.strip('"')}" for option, text in help_defaults),
                ]
            )
            assert job_defaults.items() <= vars(options).items()
