"""Factor queries over the `factor_files` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import numbers
from tickloom.functions.dates import month_start
from tickloom.operators.tables import collect_distinct_dates
from tickloom.sources.tables import load_file_table
from tickloom.storage import make_scratch_path


def load_factor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the factor release files with their full text content."""
    return load_file_table(spark, data_dir, "factor_files")
