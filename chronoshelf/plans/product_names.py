"""Entity resolution jobs that match different names for the same product."""

from pyspark.sql import DataFrame, SparkSession

from chronoshelf.analytics import names
from chronoshelf.prices import format_price_bounds
from chronoshelf.sources import tables
from chronoshelf.sources.inputs import load
from chronoshelf.workspace import Workspace


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case, whitespace and Unicode variants of a name that fragment a product's history."""
    return names.find_spelling_variants(load(spark, data_dir, "price_changes"))


def unknown_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List repriced names missing from the catalog, with a suggested title at edit distance 1."""
    changes_df = load(spark, data_dir, "price_changes")
    products_df = load(spark, data_dir, "products")
    return names.suggest_titles(changes_df, products_df)


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles that are transitively linked to one product by renames and relistings."""
    return names.group_titles_by_shared_id(load(spark, data_dir, "products"))


def price_history_join_split_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each product's histories across typos, spelling variants and renames."""
    merged_df = names.merge_product_histories(
        load(spark, data_dir, "price_history"),
        load(spark, data_dir, "price_changes"),
        load(spark, data_dir, "products"),
    )
    return format_price_bounds(
        tables.replace(Workspace(spark).table("product_price_history"), merged_df)
    )
