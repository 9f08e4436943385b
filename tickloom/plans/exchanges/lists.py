"""Zip, group and validate the parallel arrays `exchange_group` and `exchange_codes`.

Each collected array comes from a single list, so it is never larger than one input row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.tables import get_latest_by_key

_GROUP_COUNT = "coalesce(array_size(exchange_group), 0)"
_CODE_COUNT = "coalesce(array_size(exchange_codes), 0)"


def explode_pairs(lists: DataFrame) -> DataFrame:
    """Return one row per `list_id` and zero-based `position`, truncated to the shorter array."""
    pairs = lists.select(
        "list_id", F.posexplode(_zip_pairs()).alias("position", "pair")
    )
    return pairs.select("list_id", "position", "pair.*")


def collect_codes_by_group(lists: DataFrame) -> DataFrame:
    """Collect each group's `codes` in input order, keeping duplicates and nulls.

    `group_order` ranks a list's groups by first occurrence. Null is treated as its own group.
    """
    group_order_window = Window.partitionBy("list_id").orderBy("first_position")
    return (
        explode_pairs(lists.repartition("list_id"))
        .groupBy("list_id", "exchange_group")
        .agg(
            F.expr("min(position) AS first_position"),
            F.expr(
                "sort_array(collect_list(struct(position, exchange_code))) AS entries"
            ),
        )
        .select(
            "list_id",
            F.row_number().over(group_order_window).alias("group_order"),
            "exchange_group",
            F.col("entries.exchange_code").alias("codes"),
        )
    )


def code_maps(lists: DataFrame) -> DataFrame:
    """Return one row per list with a `groups` map from each non-null group to its codes."""
    entries = "sort_array(collect_list(struct(group_order, exchange_group, codes)))"
    maps = (
        collect_codes_by_group(lists)
        .filter("exchange_group IS NOT NULL")
        .groupBy("list_id")
        .agg(
            F.expr(
                f"map_from_arrays({entries}.exchange_group, {entries}.codes) AS groups"
            )
        )
    )
    lists_with_maps = lists.select("list_id").join(maps, "list_id", "left")
    return lists_with_maps.withColumn("groups", F.expr("coalesce(groups, map())"))


def publish_code_groups(lists: DataFrame, maps_path: str) -> DataFrame:
    """Write `code_maps` to a new table and return the groups with comma-separated codes."""
    code_maps(lists).write.parquet(maps_path)
    return collect_codes_by_group(lists).selectExpr(
        "list_id",
        "group_order",
        "exchange_group",
        "array_join(CAST(codes AS array<string>), ',', 'null') AS codes",
        "size(codes) AS code_count",
    )


def validate_lists(lists: DataFrame) -> DataFrame:
    """Check each list for unpaired entries, null or duplicate pairs, and conflicting codes."""
    # Pairs are deduplicated and codes sorted, so equal adjacent codes belong to different groups.
    conflicting_codes = "filter(codes, (code, i) -> code = get(codes, i - 1))"
    return (
        lists.withColumn("all_pairs", _zip_pairs())
        .withColumn("whole", _drop_null_pairs(F.col("all_pairs")))
        .withColumn(
            "codes", F.sort_array(_deduplicate_sorted_pairs("whole")["exchange_code"])
        )
        .selectExpr(
            "list_id",
            "size(all_pairs) AS pairs",
            f"abs({_GROUP_COUNT} - {_CODE_COUNT}) AS unpaired",
            "size(all_pairs) - size(whole) AS null_pairs",
            "size(whole) - size(codes) AS repeated_pairs",
            f"size(array_distinct({conflicting_codes})) AS conflicting_codes",
        )
        .withColumn(
            "valid",
            F.expr(
                "pairs > 0 AND unpaired + null_pairs + repeated_pairs + conflicting_codes = 0"
            ),
        )
    )


def build_membership_periods(lists: DataFrame) -> DataFrame:
    """Build SCD Type 2 group membership history per publisher; `valid_to` is null if current.

    Each list supersedes the publisher's previous one, and only the latest list per day is used.
    Having at most one list per publisher and calendar day bounds the size of both windows.
    """
    membership_key = ["publisher", "exchange_group", "exchange_code"]
    next_published = F.lead("published").over(
        Window.partitionBy("publisher").orderBy("published")
    )
    memberships = (
        get_latest_by_key(lists, ["publisher", "published"], "list_id")
        .withColumn("replaced", next_published)
        .select(
            "publisher",
            "published",
            "replaced",
            _drop_null_pairs(_zip_pairs()).alias("whole"),
        )
        .select(
            "publisher",
            "published",
            "replaced",
            F.inline(_deduplicate_sorted_pairs("whole")),
        )
    )
    window = Window.partitionBy(*membership_key).orderBy("published")
    is_contiguous = F.lag("replaced").over(window).eqNullSafe(F.col("published"))
    return (
        memberships.withColumn("starts", ~is_contiguous)
        .withColumn(
            "valid_from", F.expr("max(if(starts, published, NULL))").over(window)
        )
        .groupBy(*membership_key, "valid_from")
        .agg(F.max_by("replaced", "published").alias("valid_to"))
    )


def _zip_pairs() -> Column:
    min_length = f"least({_GROUP_COUNT}, {_CODE_COUNT})"
    zipped = f"slice(arrays_zip(exchange_group, exchange_codes), 1, {min_length})"
    pairs = F.expr(zipped).cast(
        "array<struct<exchange_group string, exchange_code bigint>>"
    )
    return F.coalesce(pairs, F.array())


def _drop_null_pairs(pairs: Column) -> Column:
    """Drop pairs with a null group or code and sort the rest."""

    def is_complete(pair: Column) -> Column:
        return F.isnotnull(pair.exchange_group) & F.isnotnull(pair.exchange_code)

    return F.sort_array(F.filter(pairs, is_complete))


def _deduplicate_sorted_pairs(sorted_pairs: str) -> Column:
    """Deduplicate sorted pairs in one pass; `array_distinct` would compare all structs pairwise."""
    return F.expr(
        f"filter({sorted_pairs}, (pair, i) -> NOT pair <=> get({sorted_pairs}, i - 1))"
    )
