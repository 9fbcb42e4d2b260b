"""Tests for the command-line interface."""

import pytest

from onsetflow import cli
from onsetflow.plans.cohort.suspicion import CultureWindow
from onsetflow.sources.store import Store
from tests.support import (
    JOBS,
    assert_tables_equal,
    query,
    collect_sorted_rows,
    get_reference_sql,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.mark.parametrize("arguments", [[], *([job] for job in JOBS)], ids=" ".join)
def test_help(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*arguments, "--help"])
    assert exc_info.value.code == 0
    assert "usage: onsetflow" in capsys.readouterr().out


def test_report_applies_options_and_is_saved_under_job_name(spark, awkward, tmp_path):
    job_name = "culture_match_candidates"
    cli.main(
        [
            job_name,
            f"--input={awkward}",
            f"--output={tmp_path}",
            '--window={"before_hours": 12}',
        ]
    )
    expected_df = JOBS[job_name](spark, awkward, window=CultureWindow(before_hours=12))
    assert collect_sorted_rows(
        Store(spark, tmp_path).table(job_name).read()
    ) == collect_sorted_rows(expected_df)


def test_job_reads_upstream_job_output(spark, awkward, tmp_path):
    common_args = [f"--input={awkward}", f"--output={tmp_path}"]
    cli.main(["onset_cohort_refresh", *common_args])
    cli.main(
        [
            "vital_bin_features",
            *common_args,
            f"--table=cohort={tmp_path / 'onset_cohort'}",
        ]
    )
    actual_df = Store(spark, tmp_path).table("vital_bin_features").read()
    assert_tables_equal(
        actual_df, query(awkward, get_reference_sql("onset_features_end_to_end"))
    )


def test_prints_preview_when_output_is_omitted(awkward, capsys):
    cli.main(["organ_dysfunction", f"--input={awkward}", "--min-score=3"])
    assert "sofa_score" in capsys.readouterr().out


@pytest.mark.parametrize(
    "option", ["--table=unknown=x", "--rule=many", '--rule={"typo": 1}']
)
def test_invalid_options_exit_with_usage_error(option):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["onset_cohort", "--input=unused", option])
    assert exc_info.value.code == 2
