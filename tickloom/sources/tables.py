"""Input table schemas and loaders. Each table is a `NAME.parquet` file or folder in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "price_history": """
        row_id bigint, date string, ticker string, country string, close double, volume bigint""",
    "daily_prices": """
        row_id bigint, file_date date, date string, ticker string, open double, close double,
        volume bigint, dividends double, stock_splits double, brand_name string,
        industry_tag string, country string""",
    "snapshot_runs": """
        run_id bigint, file_date string, tickers array<string>, output_directory string""",
    "zero_curves": "curve_id string, curve_date date, days int, rate double",
    "rate_requests": """
        request_id bigint, book_id bigint, curve_id string, curve_date date, maturity int,
        amount double""",
    "factor_files": "file_id bigint, market string, released date, body string",
    "exchange_lists": """
        list_id bigint, publisher string, published date, exchange_group array<string>,
        exchange_codes array<bigint>""",
    "inbox_files": "path string, content binary",
    "file_listing": "path string, size_bytes bigint, modified_at timestamp",
    "range_requests": """
        range_id bigint, path_template string, start_date string, end_date string,
        on_out_of_bounds string""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_file_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table in which each row holds a whole file.

    These rows cost far more to process than their size suggests, so the table is repartitioned,
    but only if it has fewer input splits than there are cores.
    """
    df = load_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    has_enough_splits = df.rdd.getNumPartitions() >= num_cores
    return df if has_enough_splits else df.repartition(num_cores, df.columns[0])
