from datetime import date, datetime
from fractions import Fraction

import pytest

from plumbline import Settings
from plumbline.cli import build_parser, run
from plumbline.plans.insurance.suite import ValidationTest
from plumbline.registry import all_jobs
from tests.support import assert_rows, write_sources


def parse_cli_args(*argv):
    return build_parser().parse_args([*argv, "--source", "somewhere"])


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in all_jobs().items())


def test_options_are_parsed_as_job_parameter_types():
    validation_args = parse_cli_args(
        "validate_schedule_items", "--run-time", "2025-01-02T03:04"
    )
    assert (validation_args.run_time, validation_args.user) == (
        datetime(2025, 1, 2, 3, 4),
        None,
    )
    sample_args = parse_cli_args(
        "delivered_audit_sample", "--share", "0.05", "--start-date", "2024-06-01"
    )
    assert (sample_args.share, sample_args.start_date) == (
        Fraction(1, 20),
        date(2024, 6, 1),
    )
    assert parse_cli_args("snapshot_delivered_items").replace is False
    assert parse_cli_args("snapshot_delivered_items", "--replace").replace is True
    (test,) = parse_cli_args(
        "run_validation_suite", "--tests", '{"name": "plain"}'
    ).tests
    assert test == ValidationTest("plain")
    version_args = parse_cli_args(
        "policy_versions_by_transaction", "--transaction-types", "10", "22"
    )
    assert version_args.transaction_types == ["10", "22"]


def test_run_prints_or_writes_result_without_overwriting_output(
    spark, tmp_path, capsys
):
    posts = [{"username": name, "like_count": 2} for name in ("ann", "ann", "bob")]
    source_dir = write_sources(tmp_path / "source", influencer_instagram=posts)
    argv = ["prefix_like_totals", "--source", source_dir, "--prefix", "a"]
    run(spark, build_parser().parse_args(argv))
    assert "ann" in capsys.readouterr().out

    write_args = build_parser().parse_args(
        [*argv, "--output", str(tmp_path / "result")]
    )
    run(spark, write_args)
    assert_rows(spark.read.parquet(write_args.output), [("ann", 4)])
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run(spark, write_args)


def test_reuse_stored_requires_warehouse():
    with pytest.raises(ValueError):
        Settings(reuse_stored=True)
