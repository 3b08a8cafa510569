"""Tests for the model jobs: deterministic results against SQL, forecasts against held-out weeks, and published outputs.

Ensembles are kept small because the behavior under test does not depend on their size.
"""

import inspect
import json
import math
import shutil
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import copy_with_overrides
from tillcast.errors import DataContractError
from tillcast.models.learners import (
    AdaBoost,
    DecisionTree,
    GradientBoosting,
    Learners,
    RandomForest,
)
from tillcast.plans import baselines, runs
from tillcast.settings import BacktestSettings
from tillcast.sources.runs import REPORTS, RunStore
from tillcast.sources.scratch import get_shared_folder

BOOSTING = GradientBoosting(n_rounds=3, max_depth=3, learning_rate=0.5)
SMALL_LEARNERS = Learners(
    DecisionTree(max_depth=5),
    RandomForest(n_trees=4, max_depth=5),
    AdaBoost(n_rounds=2),
    BOOSTING,
)
SHORT_BACKTEST = BacktestSettings(horizons=2)
LAST_TRAIN_WEEK = "(SELECT max(week_end) FROM prepared WHERE split = 'train')"


def copy_with_tripled_sales(data_dir, target_dir, start_week):
    """Copy the dataset with sales tripled from ``start_week`` onward."""
    scaled_sales_expr = f"if(week_end >= '{start_week}', 3 * weekly_sales, weekly_sales) AS weekly_sales"
    return copy_with_overrides(
        data_dir,
        target_dir,
        dept_sales=f"SELECT * REPLACE ({scaled_sales_expr}) FROM dept_sales",
    )


def get_latest_run_dir(spark, root, area):
    return root / area / "runs" / RunStore(spark, root).latest_run_id(area)


def test_strict_baseline_run_raises_and_records_failed_status(
    spark, odd_chain, tmp_path
):
    with pytest.raises(DataContractError, match="null_weekly_sales.*null_store_size"):
        baselines.baseline_training_run(spark, odd_chain, tmp_path, strict=True)
    assert runs.run_registry_upsert(spark, tmp_path).first().run_status == "failed"
    assert RunStore(spark, tmp_path).latest_run_id(REPORTS) is None


def test_ablation_drops_one_feature_block_at_a_time(spark, odd_chain):
    results = {
        row.omitted_block: row
        for row in baselines.feature_block_ablation(spark, odd_chain).collect()
    }
    expected_feature_counts = {
        "none": 25,
        "lag_rolling": 14,
        "calendar": 21,
        "markdown": 20,
        "macro": 21,
        "encoding": 24,
    }
    assert {
        block: row.n_features for block, row in results.items()
    } == expected_feature_counts
    assert all(
        row.wmae_change == row.wmae - results["none"].wmae for row in results.values()
    )
    assert results["lag_rolling"].wmae_change != pytest.approx(0)


def list_staged_training_sets(spark):
    return set(Path(urlparse(get_shared_folder(spark)).path).glob("*/training_set=*"))
