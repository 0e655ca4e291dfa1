"""Tests for the command-line interface."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from tests.shops import order
from tillwise.cli import build_parser
from tillwise.jobs import JOBS
from tillwise.plans.churn.forecast import TUNING_BOOSTING


def test_help_lists_every_job():
    help_entries = {
        line.split()[0]
        for line in build_parser().format_help().splitlines()
        if line.strip()
    }
    assert JOBS.keys() <= help_entries


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_options_are_parsed_by_parameter_type():
    argv = [
        "--data-dir",
        "raw",
        "--as-of",
        "2025-06-01",
        "--depths",
        "3",
        "5",
        "--boosting",
        '{"trees": 7}',
    ]
    args = build_parser().parse_args(
        ["churn_model_tuning", "--warehouse-dir", "shop", *argv]
    )
    assert (args.as_of, args.depths, args.folds) == (datetime(2025, 6, 1), [3, 5], 3)
    assert args.boosting == replace(TUNING_BOOSTING, trees=7)


def test_warehouse_dir_is_optional_for_job_that_only_reads_models():
    assert (
        build_parser()
        .parse_args(["churn_reason_codes", "--data-dir", "raw"])
        .warehouse_dir
        is None
    )
