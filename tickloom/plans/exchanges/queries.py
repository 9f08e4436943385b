"""Exchange list queries over the `exchange_lists` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.exchanges import lists
from tickloom.sources.tables import load_table
from tickloom.storage import make_scratch_path


def load_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published lists, each with parallel arrays of groups and codes."""
    return load_table(spark, data_dir, "exchange_lists")


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each list's groups and codes by position."""
    return lists.explode_pairs(load_lists(spark, data_dir))


def group_collect_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each list as a JSON object mapping groups to codes, both in input order."""
    return lists.code_maps(load_lists(spark, data_dir)).selectExpr(
        "list_id", "to_json(groups) AS groups"
    )


def exchange_group_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered codes per list and group, and also write them as a table of maps."""
    return lists.publish_code_groups(
        load_lists(spark, data_dir), make_scratch_path(spark, "code-maps")
    )


def exchange_list_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unpaired, null, duplicate and conflicting entries in each list."""
    return lists.validate_lists(load_lists(spark, data_dir))


def exchange_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the membership validity periods for each publisher, group and code."""
    return lists.build_membership_periods(load_lists(spark, data_dir))
