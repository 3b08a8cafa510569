"""Tests for the CLI and its settings overrides."""

import pytest

from tillcast.cli import main
from tillcast.sources.published import VersionedFolder


def test_prints_and_publishes_report(spark, sample, tmp_path, capsys):
    assert (
        main(
            [
                "store_autocorrelation",
                "--data",
                sample,
                "--out",
                str(tmp_path),
                "--set",
                "max_lag=2",
            ]
        )
        == 0
    )
    assert "lag_rows" in capsys.readouterr().out
    assert (
        spark.read.parquet(VersionedFolder(spark, tmp_path).latest())
        .agg({"lag_rows": "max"})
        .first()[0]
        == 2
    )


def test_failed_check_prints_error_and_returns_nonzero_exit_code(
    spark, odd_chain, capsys
):
    assert main(["store_week_rollup", "--data", odd_chain, "--set", "strict=true"]) == 1
    assert "conflicting holiday flags" in capsys.readouterr().err
