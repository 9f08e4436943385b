"""Aggregate or sample a feature table of any size into datasets small enough to plot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.dates import to_utc_date
from tickloom.plans.history.features import (
    FEATURES,
    filter_complete_rows,
    build_target_pairs,
)


def compute_scatter_density(
    features: DataFrame, x_bins: int = 200, y_bins: int = 10
) -> DataFrame:
    """Compute a 2D histogram of log return against `ln(1 + feature)`; bins are given per unit."""
    x_bin = F.expr(f"int(floor({x_bins} * log_returns)) AS x_bin")
    y_bin = F.expr(f"int(floor({y_bins} * ln(1 + value))) AS y_bin")
    points = build_target_pairs(features).filter("value > -1")
    return points.groupBy("feature", x_bin, y_bin).agg(F.count("*").alias("points"))


def compute_monthly_summary(features: DataFrame) -> DataFrame:
    """Compute the min, mean and max of each feature per ticker and UTC month."""
    summary_structs = ", ".join(
        f"""struct(
            '{name}' AS feature, count({name}) AS present, count(*) - count({name}) AS missing,
            double(min({name})) AS low, avg({name}) AS mean, double(max({name})) AS high)"""
        for name in FEATURES
    )
    monthly = features.groupBy(
        "ticker", F.trunc(to_utc_date("ts"), "month").alias("month")
    )
    monthly = monthly.agg(F.expr(f"array({summary_structs}) AS envelopes"))
    return monthly.select("ticker", "month", F.inline("envelopes"))


def compute_yearly_quantiles(
    features: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate feature percentiles per UTC year, with relative rank error up to ~`1 / accuracy`."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantile_structs = ", ".join(
        f"""struct(
            '{name}' AS feature, count({name}) AS n,
            percentile_approx(double({name}), array({probabilities}), {accuracy}) AS estimates)"""
        for name in FEATURES
    )
    return (
        features.groupBy(F.year(to_utc_date("ts")).alias("year"))
        .agg(F.expr(f"array({quantile_structs}) AS sketches"))
        .select("year", F.inline("sketches"))
        .select(
            "year", "feature", "n", F.posexplode("estimates").alias("place", "estimate")
        )
        .withColumn("percentile", F.get(F.lit(list(percentiles)), "place"))
        .select("year", "feature", "percentile", "n", "estimate")
    )


def sample_points(
    features: DataFrame, sample_size: int = 200, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `sample_size` complete rows per ticker, adding its `population` size.

    Rows with the smallest `row_id` hashes are selected, so the sample is independent of
    partitioning. Each task shuffles at most `sample_size` candidates per ticker.
    """
    rows = filter_complete_rows(features)
    window = Window.partitionBy("ticker").orderBy(
        F.xxhash64("row_id", F.lit(seed)), "row_id"
    )
    sampled = rows.withColumn("draw", F.row_number().over(window)).filter(
        f"draw <= {sample_size}"
    )
    population_sizes = rows.groupBy("ticker").agg(F.count("*").alias("population"))
    return sampled.join(population_sizes, "ticker").select(
        *features.columns, "population"
    )
