"""Load jobs for the raw daily temperature data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.cleaning import temperature
from isotherm.filesystem import AnyPath
from isotherm.functions.text import INTEGER, whole
from isotherm.lake import MEAN_FILES, READINGS, YEARLY_MEANS, Lake, scratch_lake
from isotherm.sources.text_files import read_lines
from isotherm.tables import Source, open_tables

# Header of the yearly mean files. As in the daily files, fields are not quoted.
MEAN_FILE_HEADER = ["Region", "Country", "Year", "AverageTemperature"]
MEAN_FILE_OPTIONS = {"header": "true", "quote": "", "lineSep": "\n"}


def write_mean_files(means: DataFrame, folder: AnyPath, legacy: bool = False) -> None:
    """Write yearly means as CSV files with headers, failing if the folder already exists.

    The `legacy` format prefixes the mean with a tab.
    """
    mean = F.concat(
        F.lit("\t" if legacy else ""), F.col("avgtemperature").cast("string")
    )
    means.select("region", "country", "year", mean).toDF(
        *MEAN_FILE_HEADER
    ).write.options(
        **MEAN_FILE_OPTIONS,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        # The writer would quote a row that starts with its comment character, by default "#".
        comment="\x01",
    ).csv(
        str(folder), mode="errorifexists"
    )


def read_mean_files(spark: SparkSession, folder: AnyPath) -> DataFrame:
    """Read a folder of yearly means in either format, keeping the year as a string."""
    reader = spark.read.schema(schemas.YEARLY_MEAN_FILES).options(**MEAN_FILE_OPTIONS)
    return reader.csv(str(folder)).fillna("", ["region", "country", "year"])


def average_by_year(
    spark: SparkSession, input_path: AnyPath, output_path: AnyPath
) -> None:
    """Aggregate daily temperature text files into a new CSV folder of yearly means."""
    write_mean_files(
        temperature.yearly_means(read_lines(spark, input_path)), output_path
    )


def register_mean_files(lake: Lake, folder: AnyPath) -> DataFrame:
    """Register a folder of yearly means as an external table for the lake's analyses.

    The year is parsed as an integer, or null if invalid. The CSV reader would also accept non-ASCII
    digits, so a folder that contains any is exposed through a view that sets those years to null.
    """
    if (
        read_mean_files(lake.spark, folder)
        .filter(F.col("year").rlike(r"[\p{Nd}&&\D]"))
        .isEmpty()
    ):
        lake.register(
            MEAN_FILES, folder, schemas.YEARLY_MEANS, "csv", MEAN_FILE_OPTIONS
        )
    else:
        text_table = f"{MEAN_FILES}_as_text"
        lake.register(
            text_table, folder, schemas.YEARLY_MEAN_FILES, "csv", MEAN_FILE_OPTIONS
        )
        year_expr = (
            f"if(year RLIKE r'{whole(INTEGER)}', try_cast(year AS int), NULL) AS year"
        )
        columns = f"region, country, {year_expr}, avgtemperature"
        lake.undeclare(MEAN_FILES)
        lake.store_view(
            MEAN_FILES, f"SELECT {columns} FROM {lake.full_name(text_table)}"
        )
    lake.means_table = MEAN_FILES
    return lake.yearly_means


def load_yearly_means(lake: Lake, lines: DataFrame) -> None:
    """Refresh the lake's yearly means table from raw lines."""
    lake.replace(
        YEARLY_MEANS, temperature.with_integer_year(temperature.yearly_means(lines))
    )
    lake.means_table = YEARLY_MEANS


def load_readings(lake: Lake, lines: DataFrame) -> None:
    """Refresh the lake's readings table so that the daily analyses do not have to parse text."""
    lake.replace(READINGS, temperature.readings(lines))


def temperature_result_table(spark: SparkSession, source: Source) -> DataFrame:
    """Write yearly means in the legacy format and return the table registered over the files."""
    lake = scratch_lake(spark)
    lines = open_tables(spark, source).read("temperature_lines")
    write_mean_files(
        temperature.yearly_means(lines), lake.folder(MEAN_FILES), legacy=True
    )
    return register_mean_files(lake, lake.folder(MEAN_FILES))


def temperature_readings_clean(spark: SparkSession, source: Source) -> DataFrame:
    """Run `load_readings` on a scratch lake and return the dated city readings."""
    lake = scratch_lake(spark)
    load_readings(lake, open_tables(spark, source).read("temperature_lines"))
    return lake.readings
