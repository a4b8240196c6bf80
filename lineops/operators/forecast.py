"""Forecasts with 80% prediction intervals, fitted from aggregates.

Model: least squares with one linear trend per series and one intercept per
weekday. With ``t`` the day number and ``g`` the weekday (``G`` weekdays seen,
``n`` points), per series::

    slope    = sum_g Sxy_g / sum_g Sxx_g
    s2       = max(0, sum_g Syy_g - slope * sum_g Sxy_g) / (n - G - 1)
    forecast = ybar_g + slope * (t - tbar_g)
    se       = sqrt(s2 * (1 + 1/n_g + (t - tbar_g)^2 / sum_g Sxx_g))
    bounds   = forecast -/+ z * se,  z = 1.2816 for an 80% interval

Everything the fit needs is a grouped aggregate (``regr_sxx``, ``regr_sxy``,
``regr_syy``, ``avg``, ``count``) per series and weekday, summed per series by
a window over those rows. The fit therefore reads the history once and
shuffles a few rows per series, however long the history is. A series that
is an exact line plus a fixed weekday effect has zero residual and is
continued exactly with zero-width bounds. Future weekdays never seen in a
series fall back to the series' pooled intercept.
"""

from __future__ import annotations

from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineops.operators import series as S

EPOCH = "2000-01-03"
MIN_POINTS = 8
# Residual sums below this share of the total variation are rounding noise of an exact fit.
EXACT_FIT_TOLERANCE = 1e-12

FORECAST_COLUMNS = ["series_id", "ts", "forecast", "lower_bound", "upper_bound"]


def _z(interval: float) -> float:
    return NormalDist().inv_cdf(0.5 + interval / 2.0)


def _prepare(df: DataFrame, series_col: str | None) -> DataFrame:
    sid = F.col(series_col).cast("string") if series_col else F.lit(None).cast("string")
    return df.where(F.col("y").isNotNull()).select(
        sid.alias("series_id"),
        F.col("ds").cast("date").alias("ds"),
        F.col("y").cast("double").alias("y"),
    ).select(
        "series_id", "ds", "y",
        F.datediff("ds", F.lit(EPOCH).cast("date")).cast("double").alias("t"),
        F.weekday("ds").alias("g"),
    )


def fit_forecast(df: DataFrame, series_col: str | None = None) -> DataFrame:
    """Fit one model per series of ``(ds, [series], y)``; returns one row per series and weekday.

    Columns: ``series_id, g, n_g, tbar_g, ybar_g, slope, s2, sxx, n, weekdays,
    last_ds, tbar, ybar``. Rows with a NULL ``y`` are ignored. Series with
    fewer than 8 points, no spread in time or no residual degrees of freedom
    are left out.
    """
    per_g = _prepare(df, series_col).groupBy("series_id", "g").agg(
        F.count(F.lit(1)).alias("n_g"),
        F.avg("t").alias("tbar_g"),
        F.avg("y").alias("ybar_g"),
        F.regr_sxx("y", "t").alias("sxx_g"),
        F.regr_sxy("y", "t").alias("sxy_g"),
        F.regr_syy("y", "t").alias("syy_g"),
        F.max("ds").alias("last_g"),
    )
    series = Window.partitionBy("series_id")

    def total(value: str | Column) -> Column:
        return F.sum(value).over(series)

    sums = per_g.select(
        "series_id", "g", "n_g", "tbar_g", "ybar_g",
        total("n_g").alias("n"),
        F.count(F.lit(1)).over(series).alias("weekdays"),
        total("sxx_g").alias("sxx"),
        total("sxy_g").alias("sxy"),
        total("syy_g").alias("syy"),
        F.max("last_g").over(series).alias("last_ds"),
        (total(F.col("n_g") * F.col("tbar_g")) / total("n_g")).alias("tbar"),
        (total(F.col("n_g") * F.col("ybar_g")) / total("n_g")).alias("ybar"),
    ).where((F.col("n") >= MIN_POINTS) & (F.col("sxx") > 0) & (F.col("n") - F.col("weekdays") - 1 >= 1))
    slope = F.col("sxy") / F.col("sxx")
    resid = F.col("syy") - slope * F.col("sxy")
    resid = F.when(resid <= F.lit(EXACT_FIT_TOLERANCE) * F.greatest(F.col("syy"), F.lit(1.0)), F.lit(0.0)).otherwise(resid)
    return sums.select(
        "series_id", "g", "n_g", "tbar_g", "ybar_g", slope.alias("slope"),
        (resid / (F.col("n") - F.col("weekdays") - 1)).alias("s2"), "sxx", "n", "weekdays", "last_ds", "tbar", "ybar",
    )


def future_dates(last: str, periods: int, cadence: str = "business_day") -> Column:
    """Array of the next ``periods`` Monday-to-Friday dates (or Mondays, for ``cadence='week'``) after a date column."""
    if cadence == "week":
        first = F.next_day(last, "Mon")
        return F.sequence(first, F.date_add(first, 7 * (periods - 1)), F.expr("INTERVAL 7 DAYS"))
    days = F.sequence(F.date_add(last, 1), F.date_add(last, 2 * periods + 7))
    return F.slice(F.filter(days, lambda day: F.weekday(day) < 5), 1, periods)


def predict_forecast(model: DataFrame, periods: int, interval: float = 0.8, cadence: str = "business_day",
                     lower: float | None = 0.0, upper: float | None = None) -> DataFrame:
    """Forecast rows ``series_id, ts, forecast, lower_bound, upper_bound`` from a fitted model.

    Values are clamped to ``[lower, upper]`` (either may be None for no bound).
    Each series is one row that holds its weekdays' figures, so the model, and
    with it the history, is computed once.
    """
    z = _z(interval)
    weekdays = F.map_from_entries(F.collect_list(F.struct("g", F.struct("n_g", "tbar_g", "ybar_g"))))
    per_series = ["slope", "s2", "sxx", "n", "tbar", "ybar", "last_ds"]
    rows = (
        model.groupBy("series_id").agg(weekdays.alias("_weekdays"), *[F.max(c).alias(c) for c in per_series])
        .select("*", F.explode(future_dates("last_ds", periods, cadence)).alias("ts"))
        .select("*", F.try_element_at("_weekdays", F.weekday("ts")).alias("_g")).select("*", "_g.*")
    )
    t = F.datediff("ts", F.lit(EPOCH).cast("date")).cast("double")
    tb = F.coalesce(F.col("tbar_g"), F.col("tbar"))
    yb = F.coalesce(F.col("ybar_g"), F.col("ybar"))
    ng = F.coalesce(F.col("n_g"), F.col("n")).cast("double")
    point = yb + F.col("slope") * (t - tb)
    se = F.sqrt(F.col("s2") * (F.lit(1.0) + F.lit(1.0) / ng + (t - tb) * (t - tb) / F.col("sxx")))

    def clamp(c: Column) -> Column:
        if lower is not None:
            c = F.greatest(c, F.lit(float(lower)))
        if upper is not None:
            c = F.least(c, F.lit(float(upper)))
        return c

    return rows.select(
        "series_id", "ts",
        clamp(point).alias("forecast"),
        clamp(point - F.lit(z) * se).alias("lower_bound"),
        clamp(point + F.lit(z) * se).alias("upper_bound"),
    )


def forecast_bike_output(log: DataFrame, periods: int = 30, interval: float = 0.8) -> DataFrame:
    """Daily completed bikes for the next ``periods`` working days."""
    model = fit_forecast(S.v_daily_bike_output(log))
    return predict_forecast(model, periods, interval).select("ts", "forecast", "lower_bound", "upper_bound")


def forecast_on_time_rate(log: DataFrame, periods: int = 12, interval: float = 0.8) -> DataFrame:
    """Weekly on-time percent for the next ``periods`` Mondays, clamped to 0..100."""
    model = fit_forecast(S.v_weekly_on_time_rate(log))
    return predict_forecast(model, periods, interval, cadence="week", lower=0.0, upper=100.0).select(
        "ts", "forecast", "lower_bound", "upper_bound"
    )


def forecast_task_duration(log: DataFrame, task_type: DataFrame, periods: int = 30, task_id: str | None = None,
                           interval: float = 0.8) -> DataFrame:
    """Daily mean duration in minutes per known task (or one task) for the next ``periods`` working days."""
    rows = log if task_id is None else log.where(F.col("task_id") == task_id)
    s = S.v_task_duration_daily(rows).join(
        task_type.select(F.col("task_id").alias("series_id")), "series_id", "left_semi"
    )
    return predict_forecast(fit_forecast(s, "series_id"), periods, interval).select(*FORECAST_COLUMNS)


def forecast_dept_throughput(log: DataFrame, employee: DataFrame, department: DataFrame, periods: int = 30,
                             dept_id: str | None = None, interval: float = 0.8) -> DataFrame:
    """Daily rows per department (or one department) for the next ``periods`` working days."""
    s = S.v_dept_daily_throughput(log, employee, department)
    if dept_id is not None:
        s = s.where(F.col("series_id") == dept_id)
    return predict_forecast(fit_forecast(s, "series_id"), periods, interval).select(*FORECAST_COLUMNS)


def fit_all_models(log: DataFrame, employee: DataFrame, department: DataFrame, task_type: DataFrame) -> DataFrame:
    """The fitted models of the four forecasts in one table, keyed by ``forecast_name``."""
    dur = S.v_task_duration_daily(log).join(task_type.select(F.col("task_id").alias("series_id")), "series_id", "left_semi")
    parts = [
        fit_forecast(S.v_daily_bike_output(log)).withColumn("forecast_name", F.lit("bike_output")),
        fit_forecast(S.v_weekly_on_time_rate(log)).withColumn("forecast_name", F.lit("on_time_rate")),
        fit_forecast(dur, "series_id").withColumn("forecast_name", F.lit("task_duration")),
        fit_forecast(S.v_dept_daily_throughput(log, employee, department), "series_id")
        .withColumn("forecast_name", F.lit("dept_throughput")),
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("forecast_name", *[c for c in out.columns if c != "forecast_name"])


def all_forecasts(log: DataFrame, employee: DataFrame, department: DataFrame, task_type: DataFrame) -> DataFrame:
    """``forecast_name, series_id, ts, forecast, lower_bound, upper_bound`` for the four forecasts on defaults."""
    null = F.lit(None).cast("string")
    parts = [
        forecast_bike_output(log).select(F.lit("bike_output").alias("forecast_name"), null.alias("series_id"), "*"),
        forecast_on_time_rate(log).select(F.lit("on_time_rate").alias("forecast_name"), null.alias("series_id"), "*"),
        forecast_task_duration(log, task_type).select(F.lit("task_duration").alias("forecast_name"), "*"),
        forecast_dept_throughput(log, employee, department).select(F.lit("dept_throughput").alias("forecast_name"), "*"),
    ]
    return reduce(DataFrame.unionByName, parts)


# --- stored runs --------------------------------------------------------------

RUN_COLUMNS = ["run_timestamp", "forecast_name", "series_id", "ts", "forecast", "lower_bound", "upper_bound"]


def latest_forecast_run(runs: DataFrame) -> DataFrame:
    """Per forecast name, the distinct rows of its newest run (older runs never fill gaps)."""
    newest = runs.groupBy("forecast_name").agg(F.max("run_timestamp").alias("run_timestamp"))
    return runs.join(newest, ["forecast_name", "run_timestamp"], "left_semi").select(*RUN_COLUMNS).distinct()


def forecast_summary(runs: DataFrame) -> DataFrame:
    """Per series of the newest runs: points, horizon total, mean point and bounds, slope per day and trend."""
    latest = latest_forecast_run(runs)
    day = F.datediff("ts", F.lit(EPOCH).cast("date")).cast("double")
    agg = latest.groupBy("forecast_name", "series_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("forecast").alias("total"),
        F.avg("forecast").alias("mean_forecast"),
        F.avg("lower_bound").alias("mean_lower"),
        F.avg("upper_bound").alias("mean_upper"),
        F.regr_slope("forecast", day).alias("slope"),
        F.datediff(F.max("ts"), F.min("ts")).alias("span_days"),
    )
    slope = F.when(F.col("points") > 1, F.col("slope"))
    flat = (F.col("points") == 1) | (F.abs(F.coalesce(slope, F.lit(0.0)) * F.col("span_days")) <= F.lit(0.01) * F.abs(F.col("mean_forecast")))
    trend = F.when(flat, "flat").when(slope > 0, "upward").when(slope < 0, "downward").otherwise("flat")
    return agg.select(
        "forecast_name", "series_id", "points", "total", "mean_forecast", "mean_lower", "mean_upper",
        slope.alias("slope"), F.col("span_days").cast("int").alias("span_days"), trend.alias("trend"),
    )


SINGLE_SERIES = ("bike_output", "on_time_rate")


def actuals(log: DataFrame, employee: DataFrame, department: DataFrame) -> DataFrame:
    """The four input series as ``forecast_name, series_key, ds, actual`` ('' keys single series)."""
    parts = [
        S.v_daily_bike_output(log).select(F.lit("bike_output").alias("forecast_name"), F.lit("").alias("series_key"), "ds", "y"),
        S.v_weekly_on_time_rate(log).select(F.lit("on_time_rate").alias("forecast_name"), F.lit("").alias("series_key"), "ds", "y"),
        S.v_task_duration_daily(log).select(F.lit("task_duration").alias("forecast_name"), F.col("series_id").alias("series_key"), "ds", "y"),
        S.v_dept_daily_throughput(log, employee, department).select(
            F.lit("dept_throughput").alias("forecast_name"), F.col("series_id").alias("series_key"), "ds", "y"),
    ]
    return reduce(DataFrame.unionByName, [p.select("forecast_name", "series_key", "ds", F.col("y").cast("double").alias("actual")) for p in parts])


def forecast_backtest(runs: DataFrame, log: DataFrame, employee: DataFrame, department: DataFrame) -> DataFrame:
    """Per stored run and series: matched points, mean absolute error, bias and interval coverage."""
    stored = runs.select(*RUN_COLUMNS).distinct().withColumn(
        "series_key", F.when(F.col("forecast_name").isin(*SINGLE_SERIES), F.lit("")).otherwise(F.col("series_id"))
    )
    act = actuals(log, employee, department).where(F.col("actual").isNotNull())
    m = stored.join(act.withColumnRenamed("ds", "ts"), ["forecast_name", "series_key", "ts"], "inner")
    inside = (F.col("lower_bound") <= F.col("actual")) & (F.col("actual") <= F.col("upper_bound"))
    return m.groupBy("run_timestamp", "forecast_name", "series_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
        F.avg(F.col("forecast") - F.col("actual")).alias("bias"),
        F.avg(F.when(inside, 1.0).otherwise(0.0)).alias("coverage"),
    )


def forecast_run_audit(runs: DataFrame) -> DataFrame:
    """Every (run, forecast name) pair: rows, distinct rows, repeats, series, date span and completeness.

    The pairs are each distinct run crossed with the set of forecast names,
    taken as one scalar subquery (an array as long as the number of forecast
    names), so no join of two tables is needed to list pairs with no rows.
    """
    names = runs.agg(F.sort_array(F.collect_set("forecast_name"))).scalar()
    pairs = runs.select("run_timestamp").distinct().select("run_timestamp", F.explode(names).alias("forecast_name"))
    per = runs.groupBy("run_timestamp", "forecast_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(*[F.col(c) for c in RUN_COLUMNS])).alias("distinct_rows"),
        F.count_distinct(F.coalesce(F.col("series_id"), F.lit("\u0000"))).alias("series"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )
    out = pairs.join(per, ["run_timestamp", "forecast_name"], "left").select(
        "run_timestamp", "forecast_name",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("distinct_rows", F.lit(0)).cast("long").alias("distinct_rows"),
        F.coalesce("series", F.lit(0)).cast("long").alias("series"),
        "min_ts", "max_ts",
    )
    w = Window.partitionBy("forecast_name")
    return out.select(
        "run_timestamp", "forecast_name", "row_count", "distinct_rows",
        (F.col("row_count") > F.col("distinct_rows")).alias("duplicated"),
        "series", "min_ts", "max_ts",
        ((F.col("row_count") == 0) | (F.col("series") < F.max("series").over(w))).alias("partial"),
    )
