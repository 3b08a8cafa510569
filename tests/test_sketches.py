"""Tests that approximate reports stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import copy_with_overrides, query_rows, collect_sorted_rows
from tillcast.plans.exploration import approx_sales_quantiles, approx_series_counts
from tillcast.plans.intervals import approx_conformal_quantiles


@pytest.fixture(params=["sample", "odd_chain"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_sales_quantiles_are_within_rank_error(spark, data_dir):
    sales_by_type_sql = """
        SELECT coalesce(store_type, 'unknown'), list_sort(list(weekly_sales))
        FROM sales LEFT JOIN stores USING (store) WHERE weekly_sales IS NOT NULL GROUP BY ALL
    """
    sales_by_type = dict(query_rows(sales_by_type_sql, data_dir))
    estimates = collect_sorted_rows(approx_sales_quantiles(spark, data_dir))
    assert len(estimates) == 6 * len(sales_by_type)
    for store_type, per_mille, n, estimate in estimates:
        min_rank = bisect_left(sales_by_type[store_type], estimate) + 1
        max_rank = bisect_right(sales_by_type[store_type], estimate)
        assert n == len(sales_by_type[store_type]) and min_rank <= max_rank
        assert (
            min_rank - (0.001 * n + 1)
            <= n * per_mille / 1000
            <= max_rank + (0.001 * n + 1)
        )


def test_approx_series_counts_are_within_tolerance_and_ignore_duplicates(
    spark, data_dir, tmp_path
):
    exact_counts_sql = """
        SELECT coalesce(month, 'all'), count(*), count(DISTINCT store), count(DISTINCT dept),
               count(DISTINCT (store, dept))
        FROM (SELECT *, strftime(week_end, '%Y-%m') AS month FROM dept_sales) GROUP BY ROLLUP (month)
    """
    estimates_df = approx_series_counts(spark, data_dir)
    for actual, expected in zip(
        collect_sorted_rows(estimates_df),
        query_rows(exact_counts_sql, data_dir),
        strict=True,
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.03
        )
    duplicated_dir = copy_with_overrides(
        data_dir, tmp_path, dept_sales="FROM dept_sales UNION ALL FROM dept_sales"
    )
    assert collect_sorted_rows(
        approx_series_counts(spark, duplicated_dir).drop("n_rows")
    ) == collect_sorted_rows(estimates_df.drop("n_rows"))


def test_high_cardinality_estimates_are_independent_of_row_order(
    spark, sample, tmp_path
):
    sales_sql = """
        SELECT i % 300 AS store, i AS dept, DATE '2012-01-06' + 28 * (i % 3)::INT AS week_end FROM range(60000) t(i)
    """
    estimates_df = approx_series_counts(
        spark, copy_with_overrides(sample, tmp_path / "a", dept_sales=sales_sql)
    )
    reordered_dir = copy_with_overrides(
        sample,
        tmp_path / "b",
        dept_sales=f"FROM ({sales_sql} UNION ALL {sales_sql}) ORDER BY hash(dept)",
    )
    assert collect_sorted_rows(
        approx_series_counts(spark, reordered_dir).drop("n_rows")
    ) == collect_sorted_rows(estimates_df.drop("n_rows"))
    assert estimates_df.where(
        "year_month = 'all'"
    ).first().approx_series == pytest.approx(60_000, rel=0.03)
