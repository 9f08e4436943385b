"""Risk profiles: tickers clustered by their four snapshot volatilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import has_multiple_values
from tickloom.operators.clustering import kmeans, nearest_centre
from tickloom.operators.ordered import with_ranks
from tickloom.operators.skew import find_hot_keys
from tickloom.plans.prices.bars import VOLATILITY_SPECS
from tickloom.plans.prices.risk import ZERO_TOLERANCE
from tickloom.storage import materialize


def cluster_risk_profiles(snapshot: DataFrame, num_profiles: int = 5) -> DataFrame:
    """Assign each ticker a `cluster` by k-means on standardised log volatilities.

    Clusters are numbered by ascending mean `volatility_p21`. They are initialised from quantile
    buckets of that column, so the result is deterministic and no worse than that baseline. Tickers
    with a null or zero volatility are excluded.
    """
    volatilities = snapshot.filter(
        " AND ".join(f"{name} > {ZERO_TOLERANCE}" for name in VOLATILITY_SPECS)
    )
    volatilities = materialize(
        volatilities.select("ticker", *VOLATILITY_SPECS), "volatilities"
    )
    points = _standardise_features(volatilities)
    feature_columns = [f"z_{name}" for name in VOLATILITY_SPECS]
    num_clusters = (
        points.select(*feature_columns).distinct().limit(num_profiles).count()
    )
    if num_clusters <= 1:
        return volatilities.select(
            "ticker", "volatility_p21", F.lit(1).alias("cluster")
        )

    points = points.selectExpr(
        "*", "0 AS market", "struct(volatility_p21, ticker) AS place"
    )
    ranked = with_ranks(points, find_hot_keys(points, ["market"]), ["place"], "ticker")
    initial_cluster = f"{num_clusters} * place_below DIV group_rows AS start"
    points = materialize(
        ranked.selectExpr(
            "ticker", "volatility_p21", *feature_columns, initial_cluster
        ),
        "points",
    )

    centres = kmeans(points, feature_columns, "start", num_clusters)
    assigned = points.withColumn("found", nearest_centre(feature_columns, centres))
    cluster_means = assigned.groupBy("found").agg(F.avg("volatility_p21")).collect()
    labels_by_volatility = [
        label for _, label in sorted((mean, label) for label, mean in cluster_means)
    ]
    cluster = F.array_position(F.lit(labels_by_volatility), F.col("found")).cast("int")
    return assigned.select("ticker", "volatility_p21", cluster.alias("cluster"))


def _standardise_features(volatilities: DataFrame) -> DataFrame:
    log_columns = {name: F.ln(name) for name in VOLATILITY_SPECS}
    stats = volatilities.agg(
        *[
            F.struct(F.avg(col), F.when(has_multiple_values(col), F.stddev_pop(col)))
            for col in log_columns.values()
        ]
    ).first()
    return volatilities.withColumns(
        {
            f"z_{name}": (log_columns[name] - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(log_columns, stats, strict=True)
        }
    )
