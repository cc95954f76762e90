"""Temperature trend estimation and forecasting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions.numeric import weighted_mean
from isotherm.schemas import CITY_KEY
from isotherm.tables import Source, open_tables

# Ridge penalty: the squared ratio of noise in monthly means (about 4 degrees) to a typical climate
# trend (about 0.05 a year). The slope is halved when the years' sum of squares equals this value.
TREND_REGULARIZATION = (4 / 0.05) ** 2
# Cap on the trend, in degrees per year. Anything steeper indicates a faulty sensor.
MAX_TREND = 0.1


def _with_year_and_month(readings: DataFrame) -> DataFrame:
    return readings.withColumns(
        {"year": F.year("reading_date"), "month": F.month("reading_date")}
    )


def warming_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each country's warming per decade by least squares.

    Each combination of city and calendar month has its own intercept, so the slope is not biased
    by seasonality or by cities that start and stop reporting.
    """
    has_multiple_years = F.min("year") < F.max("year")
    slope = F.try_divide(F.sum("covariation"), F.sum("variation"))
    return (
        _with_year_and_month(open_tables(spark, source).readings)
        .groupBy(*CITY_KEY, "month")
        .agg(
            F.count("*").alias("readings"),
            F.when(has_multiple_years, F.regr_sxy("temperature", "year")).alias(
                "covariation"
            ),
            F.when(has_multiple_years, F.regr_sxx("temperature", "year")).alias(
                "variation"
            ),
        )
        .groupBy("country")
        .agg(
            F.count_distinct("state", "city").alias("city_count"),
            F.sum("readings").alias("reading_count"),
            (10 * slope).alias("trend_per_decade"),
        )
    )


def temperature_monthly_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Return actual and forecast monthly mean temperatures for each city's latest year.

    The forecast uses earlier years only: it extrapolates the calendar month's historical mean along
    the city's trend. A trend fitted on few years is mostly noise, so it is shrunk toward zero.
    """
    city_window = Window.partitionBy(*CITY_KEY)
    year, mean = F.col("year"), F.col("mean")
    is_historical = year < F.col("last_year")
    historical_mean = F.when(is_historical, mean)
    weight = F.when(is_historical, F.col("readings"))
    slope = F.sum("covariation").over(city_window) / (
        F.sum("variation").over(city_window) + TREND_REGULARIZATION
    )
    clamped_slope = F.greatest(F.least(slope, F.lit(MAX_TREND)), F.lit(-MAX_TREND))
    drift = clamped_slope * (F.col("last_year") - F.col("usual_year"))
    return (
        _with_year_and_month(open_tables(spark, source).readings)
        .groupBy(*CITY_KEY, "year", "month")
        .agg(F.avg("temperature").alias("mean"), F.count("*").alias("readings"))
        .withColumn("last_year", F.max(year).over(city_window))
        .groupBy(*CITY_KEY, "last_year", "month")
        .agg(
            F.max(F.when(~is_historical, mean)).alias("actual_mean"),
            weighted_mean(mean, weight).alias("usual_mean"),
            weighted_mean(year, weight).alias("usual_year"),
            F.regr_sxy(historical_mean, year).alias("covariation"),
            F.regr_sxx(historical_mean, year).alias("variation"),
        )
        .withColumn("drift", drift)
        .select(
            *CITY_KEY,
            F.col("last_year").alias("year"),
            "month",
            "actual_mean",
            (F.col("usual_mean") + F.col("drift")).alias("predicted_mean"),
        )
        .filter(F.isnotnull("actual_mean") & F.isnotnull("predicted_mean"))
    )
