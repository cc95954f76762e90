"""Analyses of the daily temperature readings.

A city is keyed by country, state and city name. Readings are aggregated to one row per city and
day, or a coarser grain, before any window runs. Dates lie between 1900 and 2100, so a city's window
partition holds at most about 73,000 rows, regardless of its number of input lines.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from isotherm.operators.clipping import sigma_clip
from isotherm.operators.rows import get_shuffle_partitions
from isotherm.schemas import CITY_KEY
from isotherm.tables import Source, open_tables

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The quantile sketch has a rank error of at most 0.1%.
QUANTILE_ACCURACY = 1000
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14
DAYS_OF_MONTH = range(1, 32)


def _daily(
    spark: SparkSession,
    source: Source,
    *aggregates: Column,
    row_per: Column | str = "reading_date"
) -> DataFrame:
    return (
        open_tables(spark, source).readings.groupBy(*CITY_KEY, row_per).agg(*aggregates)
    )


def _aggregate_daily_by_city(
    spark: SparkSession,
    source: Source,
    agg_func: Callable[[Column], Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Aggregate a non-null `value` per city and day, partitioned by city for window functions.

    Daily values are packed into one row per month for both shuffles, as the city key is larger than
    a value. Repartitioning raw readings by city would send all duplicates of a hot key to one task.
    """
    day_of_month = F.dayofmonth("reading_date")
    daily_values = F.array(
        *(agg_func(F.when(day_of_month == day, value)) for day in DAYS_OF_MONTH)
    )
    month_start = F.trunc("reading_date", "month").alias("first_day")
    monthly = _daily(spark, source, daily_values.alias("days"), row_per=month_start)
    # Set the partition count, or Spark would size the window tasks by monthly rows, not daily ones.
    return (
        monthly.repartition(get_shuffle_partitions(monthly), *CITY_KEY)
        .select(
            *CITY_KEY, "first_day", F.posexplode("days").alias("offset", output_col)
        )
        .filter(F.col(output_col).isNotNull())
        .select(
            *CITY_KEY,
            F.date_add("first_day", "offset").alias("reading_date"),
            output_col,
        )
    )


def _daily_city_window() -> WindowSpec:
    return Window.partitionBy(*CITY_KEY).orderBy(F.unix_date("reading_date"))


def _year() -> Column:
    return F.year("reading_date").alias("year")


def _month() -> Column:
    return F.month("reading_date").alias("month")


def temperature_daily_dedup(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate readings by city and day, keeping the latest, which may correct earlier ones."""
    return _daily(
        spark,
        source,
        F.max("line_id").alias("line_id"),
        F.max_by("temperature", "line_id").alias("temperature"),
        F.count("*").alias("version_count"),
        (F.min("temperature") < F.max("temperature")).alias("has_conflict"),
    )


def temperature_reporting_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find the ranges of missing dates between consecutive readings of each city."""
    return (
        _aggregate_daily_by_city(spark, source, F.bool_or, F.lit(True), "reported")
        .select(
            *CITY_KEY,
            F.date_add(F.lag("reading_date").over(_daily_city_window()), 1).alias(
                "gap_start"
            ),
            F.date_sub("reading_date", 1).alias("gap_end"),
        )
        .withColumn("missing_days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("missing_days") > 0)
    )


def temperature_rolling_mean(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a 30-calendar-day rolling mean of each city's daily means, ignoring missing days."""
    last_30_days = _daily_city_window().rangeBetween(-29, 0)
    return _aggregate_daily_by_city(
        spark, source, F.avg, F.col("temperature"), "day_mean"
    ).withColumns(
        {
            "day_count": F.count("*").over(last_30_days).cast("int"),
            "mean_30d": F.avg("day_mean").over(last_30_days),
        }
    )


def temperature_heat_waves(
    spark: SparkSession, source: Source, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days whose maximum reading exceeds the city's 90th percentile."""
    peak_window = Window.partitionBy(*CITY_KEY).orderBy("peak")
    unbounded_window = peak_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    p90_rank = F.ceil(F.count("*").over(unbounded_window) * 9 / 10)
    # Gaps and islands: the date minus the row number is constant across consecutive hot days.
    run_id = F.unix_date("reading_date") - F.row_number().over(_daily_city_window())
    return (
        _aggregate_daily_by_city(spark, source, F.max, F.col("temperature"), "peak")
        .withColumn(
            "threshold",
            F.when(F.row_number().over(peak_window) == p90_rank, F.col("peak")),
        )
        .withColumn("threshold", F.max("threshold").over(unbounded_window))
        .filter(F.col("peak") > F.col("threshold"))
        .withColumn("run", run_id)
        .groupBy(*CITY_KEY, "run")
        .agg(
            F.min("reading_date").alias("start_date"),
            F.max("reading_date").alias("end_date"),
            F.count("*").cast("int").alias("day_count"),
            F.max("threshold").alias("threshold"),
            F.max("peak").alias("peak_temperature"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("run")
    )


def temperature_monthly_anomaly(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each monthly mean's deviation from the city's normal for that calendar month."""
    return (
        open_tables(spark, source)
        .readings.groupBy(*CITY_KEY, _year(), _month())
        .agg(
            F.count("*").alias("reading_count"),
            F.avg("temperature").alias("month_mean"),
        )
        .withColumn(
            "normal", F.avg("month_mean").over(Window.partitionBy(*CITY_KEY, "month"))
        )
        .withColumn("anomaly", F.col("month_mean") - F.col("normal"))
    )


def temperature_record_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per country and year, the new highs and lows in a city's mean for a calendar month.

    In a stationary climate the n-th January sets each kind of record with probability 1/n, which
    sums to `expected_records`. Warming shows as more warm records than that, and fewer cold ones.
    """
    month_window = Window.partitionBy(*CITY_KEY, "month").orderBy("year")
    prior_years = month_window.rowsBetween(Window.unboundedPreceding, -1)
    mean = F.col("mean")
    return (
        open_tables(spark, source)
        .readings.groupBy(*CITY_KEY, _year(), _month())
        .agg(F.round(F.avg("temperature"), 9).alias("mean"))
        .select(
            "country",
            "year",
            F.row_number().over(month_window).alias("nth"),
            (mean > F.max(mean).over(prior_years)).alias("is_warmest"),
            (mean < F.min(mean).over(prior_years)).alias("is_coldest"),
        )
        .filter(F.col("nth") > 1)
        .groupBy("country", "year")
        .agg(
            F.count("*").alias("month_count"),
            F.count_if("is_warmest").alias("warm_records"),
            F.count_if("is_coldest").alias("cold_records"),
            F.sum(1 / F.col("nth")).alias("expected_records"),
        )
    )


def city_degree_days(
    spark: SparkSession, source: Source, base: float = 65.0
) -> DataFrame:
    """Compute heating and cooling degree days per city and year, a proxy for energy demand.

    Each day contributes the degrees by which its mean is below or above `base`. Days without a
    reading contribute nothing, so years are comparable only if their `day_count` is.
    """
    deviation = F.col("day_mean") - base
    return (
        _daily(spark, source, F.avg("temperature").alias("day_mean"))
        .groupBy(*CITY_KEY, _year())
        .agg(
            F.count("*").alias("day_count"),
            F.sum(F.greatest(-deviation, F.lit(0.0))).alias("heating_degree_days"),
            F.sum(F.greatest(deviation, F.lit(0.0))).alias("cooling_degree_days"),
        )
    )


def temperature_outlier_clipping(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each city's normal per calendar month after clipping sensor spikes at three sigma."""
    readings = open_tables(spark, source).readings.select(
        *CITY_KEY, _month(), "temperature"
    )
    return sigma_clip(readings, [*CITY_KEY, "month"], "temperature")


def temperature_quantiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of daily temperature per country and year."""
    sketch = F.percentile_approx(
        "temperature", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = [F.get("quantiles", i).alias(name) for i, name in enumerate(QUANTILES)]
    return (
        open_tables(spark, source)
        .readings.groupBy("country", _year())
        .agg(F.count("*").alias("reading_count"), sketch.alias("quantiles"))
        .select("country", "year", "reading_count", *quantiles)
    )


def temperature_coverage_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct cities and city-days per region and year; a null year means all years.

    The yearly sketches are merged for the all-years row, so the readings are scanned once.
    """
    distinct_keys = {
        "city_count": CITY_KEY,
        "city_day_count": [*CITY_KEY, "reading_date"],
    }
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS).alias(name)
        for name, columns in distinct_keys.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in distinct_keys
    ]
    return (
        open_tables(spark, source)
        .readings.groupBy("region", _year())
        .agg(F.count("*").alias("reading_count"), *sketches)
        .groupingSets([["region", "year"], ["region"]], "region", "year")
        .agg(F.sum("reading_count").alias("reading_count"), *estimates)
    )
