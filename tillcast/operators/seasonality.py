"""Time-series analysis: resampling, autocorrelation and seasonal decomposition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import STORE_WEEK_KEYS
from tillcast.functions.calendar import is_friday
from tillcast.functions.money import rounded_total
from tillcast.functions.series import full_window_mean, series, series_window
from tillcast.functions.statistics import has_variation

WEEKS_PER_YEAR = 52

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.96


def resample_weekly(panel: DataFrame) -> DataFrame:
    """Resample each store weekly between its first and last observed Fridays, interpolating gaps linearly.

    Each observation is exploded into the weeks up to the next one, which avoids building and joining a date spine.
    """
    fridays = panel.where(is_friday("week_end"))
    weeks_to_next = (
        F.datediff(F.lead("week_end").over(series()), "week_end") / 7
    ).cast("int")
    spans = fridays.withColumns(
        {
            "span": F.coalesce(weeks_to_next, F.lit(1)),
            "next_y": F.lead("y").over(series()),
        }
    )
    y, step = F.col("y"), F.col("step")
    return spans.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    ).select(
        "store",
        F.date_add("week_end", 7 * step).alias("week_end"),
        F.when(step == 0, y)
        .otherwise(y + (F.col("next_y") - y) * step / F.col("span"))
        .alias("y"),
        (step > 0).alias("is_interpolated"),
    )


def compute_autocorrelation(panel: DataFrame, max_lag: int = 60) -> DataFrame:
    """Compute each store's autocorrelation at lags of 0..``max_lag`` rows, with a 95% white-noise confidence band."""
    centred = panel.withColumn("c", F.col("y") - F.avg("y").over(series_window()))
    store_series = centred.groupBy("store").agg(
        F.sort_array(F.collect_list(F.struct("week_end", "c")))["c"].alias("values"),
        F.count("*").alias("n"),
        F.when(has_variation("y"), F.sum(F.col("c") * F.col("c"))).alias("energy"),
    )
    lag_product_sums = [
        F.expr(f"sum(c * get(values, place + {lag}))") for lag in range(max_lag + 1)
    ]
    acf = F.when(F.col("lag_rows") == 0, 1.0).otherwise(
        F.try_divide("product", "energy")
    )
    result = (
        store_series.select("*", F.posexplode("values").alias("place", "c"))
        .groupBy("store", "n", "energy")
        .agg(F.posexplode(F.array(*lag_product_sums)).alias("lag_rows", "product"))
        .where(F.col("lag_rows") < F.col("n"))
        .select(
            "store",
            "lag_rows",
            "n",
            acf.alias("acf"),
            (Z_95 / F.sqrt("n")).alias("band"),
        )
    )
    return result.withColumn("is_significant", F.abs("acf") > F.col("band"))


def decompose_store_sales(panel: DataFrame) -> DataFrame:
    """Decompose each store's resampled sales into additive trend, seasonal and residual components.

    The trend is a centred 2x52-week moving average. The seasonal component is the mean detrended value at
    each position in the 52-week cycle, centred on zero. Covering every position requires two years of data.
    """
    half_period = WEEKS_PER_YEAR // 2
    store_window = Window.partitionBy("store")
    detrended = F.col("y") - F.col("trend")
    raw_seasonal = F.col("raw_season")
    cycle_position = F.row_number().over(series()) % WEEKS_PER_YEAR
    has_full_cycle = F.count(raw_seasonal).over(store_window) == F.count("*").over(
        store_window
    )
    return (
        resample_weekly(panel)
        .withColumns(
            {
                "place": cycle_position,
                "yearly": full_window_mean("y", -half_period, half_period - 1),
            }
        )
        .withColumn("trend", (F.col("yearly") + F.lag("yearly").over(series())) / 2)
        .withColumn(
            "raw_season", F.avg(detrended).over(Window.partitionBy("store", "place"))
        )
        .withColumn(
            "seasonal",
            F.when(
                has_full_cycle, raw_seasonal - F.avg(raw_seasonal).over(store_window)
            ),
        )
        .select(
            *STORE_WEEK_KEYS,
            "y",
            "trend",
            "seasonal",
            (detrended - F.col("seasonal")).alias("residual"),
        )
    )


def decompose_chain_sales(panel: DataFrame) -> DataFrame:
    """Decompose chain-wide weekly sales into centred 4- and 12-week trends, ISO-week seasonality and a residual.

    Aggregation leaves one row per week, so the data is small enough for an unpartitioned window.
    """
    global_window = Window.orderBy("week_end")
    detrended = F.col("total") - F.col("trend_4w")
    trends = {
        f"trend_{n}w": F.avg("total").over(
            global_window.rowsBetween(-n // 2, n // 2 - 1)
        )
        for n in (4, 12)
    }
    return (
        panel.groupBy("week_end")
        .agg(rounded_total(F.col("y")).alias("total"))
        .withColumns(trends)
        .withColumn(
            "seasonal",
            F.avg(detrended).over(Window.partitionBy(F.weekofyear("week_end"))),
        )
        .withColumn("residual", detrended - F.col("seasonal"))
    )
