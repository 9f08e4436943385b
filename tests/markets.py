"""Generate test tables of any size with synthetic tickers and prices."""

from pyspark.sql import DataFrame, SparkSession


def history(spark: SparkSession, num_tickers: int, num_days: int) -> DataFrame:
    """Generate one `price_history` row per ticker and calendar day."""
    return spark.range(0, num_tickers * num_days, 1, 2).selectExpr(
        "id AS row_id",
        f"string(date_add(DATE '2001-01-01', int(id DIV {num_tickers}))) AS date",
        f"concat('T', id % {num_tickers}) AS ticker",
        "'usa' AS country",
        "100D + pmod(hash(id), 10000) / 100 AS close",
        "1L + pmod(hash(id, 1), 1000) AS volume",
    )


def generate_daily_prices(
    spark: SparkSession, num_tickers: int, num_days: int
) -> DataFrame:
    """Generate `daily_prices` rows from `history`, with `file_date` set to each row's date."""
    return history(spark, num_tickers, num_days).selectExpr(
        "*",
        "date(date) AS file_date",
        "close - 1 AS open",
        "0D AS dividends",
        "0D AS stock_splits",
        "'brand' AS brand_name",
        "'software' AS industry_tag",
    )
