"""Entity resolution for product names: spelling variants, typos, renames and relistings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from chronoshelf.functions.instants import (
    OPEN_END_TIMESTAMP,
    timestamp_lit,
    seconds_interval,
)
from chronoshelf.functions.text import normalize_text
from chronoshelf.operators.components import components
from chronoshelf.operators.skew import lookup_join
from chronoshelf.operators.timeline import Timeline, following, last_before, rows_before
from chronoshelf.operators.typos import find_one_edit_matches
from chronoshelf.workspace import materialize

PLACEHOLDER_ID = 0

_JOINED_VERSION = (
    "STRUCT<version_no BIGINT, name STRING, price INT, start_dt TIMESTAMP_NTZ, "
    "end_dt TIMESTAMP_NTZ>"
)


def find_spelling_variants(changes: DataFrame) -> DataFrame:
    """Find names that share a normalized form and map each to the most frequent spelling."""
    spellings = materialize(
        changes.where("name IS NOT NULL")
        .groupBy("name")
        .agg(count_distinct("seq").alias("changes"))
        .withColumn("normal_name", normalize_text(col("name")))
    )
    most_frequent = F.min(struct(-col("changes"), "name"))["name"]
    groups = (
        spellings.groupBy("normal_name")
        .agg(most_frequent.alias("main_name"), count("*").alias("spellings"))
        .where("spellings > 1")
    )
    joined = lookup_join(spellings, groups, ["normal_name"], "inner")
    return joined.select("name", "normal_name", "changes", "main_name")


def _distinct_titles(products: DataFrame) -> DataFrame:
    return (
        products.where("title IS NOT NULL")
        .select(col("title").alias("name"))
        .distinct()
    )


def _find_unmatched_names(names: DataFrame, titles: DataFrame) -> DataFrame:
    return (
        names.where("name <> ''")
        .select("name")
        .distinct()
        .join(titles, "name", "left_anti")
    )


def suggest_titles(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Return names missing from the catalog, with title suggestions at edit distance 1."""
    titles = _distinct_titles(products)
    unmatched = materialize(_find_unmatched_names(changes, titles))
    matches = find_one_edit_matches(unmatched, titles).toDF(
        "name", "candidates", "suggested_title"
    )
    return unmatched.join(matches, "name", "left").fillna(0, ["candidates"])


def _link_names_by(names: DataFrame, join_key: str) -> DataFrame:
    """Build edges from each name to the minimum name per `join_key`, avoiding all-pairs edges."""
    hubs = names.groupBy(join_key).agg(
        F.min("name").alias("hub"), F.max("name").alias("last")
    )
    joined = lookup_join(
        names, hubs.where("hub <> last").drop("last"), [join_key], "inner"
    )
    return joined.select("name", "hub")


def _build_rename_links(products: DataFrame) -> DataFrame:
    valid_products = products.where(
        (col("title") != "") & (col("id") != PLACEHOLDER_ID)
    )
    return _link_names_by(valid_products.select("id", col("title").alias("name")), "id")


def group_titles_by_shared_id(products: DataFrame) -> DataFrame:
    """Link titles by shared id and return each with its connected component's min title and size."""
    groups = components(_build_rename_links(products)).withColumnRenamed("node", "name")
    return (
        _distinct_titles(products)
        .where("name <> ''")
        .join(groups, "name", "left")
        .select(
            col("name").alias("title"),
            coalesce("least", "name").alias("group_title"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def _extract_digits(name: str) -> Column:
    return regexp_replace(name, r"\P{Nd}", "")


def map_names_to_products(records: DataFrame, products: DataFrame) -> DataFrame:
    """Map each `name` of a product that has multiple names to its canonical `product` name.

    Names match if they have the same normalized form, if they share a catalog id, or if one is not
    in the catalog and is a single edit away from exactly one normalized catalog title.
    Model codes often differ by one character, so fuzzy matching never links two catalog titles or
    two names with different digits.
    The canonical name is the most frequent catalog title, falling back to the most frequent name.
    """
    mentions = records.select(
        "name", lit(1).alias("uses"), lit(False).alias("listed")
    ).union(products.select("title", lit(0), lit(True)))
    names = materialize(
        mentions.where("name IS NOT NULL")
        .groupBy("name")
        .agg(F.sum("uses").alias("uses"), F.max("listed").alias("listed"))
        .withColumn("form", normalize_text(col("name")))
    ).where("form <> ''")
    forms = materialize(
        names.groupBy("form").agg(
            F.min("name").alias("hub"), F.max("listed").alias("listed")
        )
    )
    listed, unlisted = (
        forms.where(cond).select("form") for cond in ("listed", "NOT listed")
    )
    typo_edges = (
        find_one_edit_matches(unlisted, listed)
        .where(
            (col("matches") == 1)
            & (_extract_digits("text") == _extract_digits("first"))
        )
        .join(forms.selectExpr("form AS text", "hub AS name"), "text")
        .join(forms.selectExpr("form AS first", "hub"), "first")
        .select("name", "hub")
    )
    edges = (
        _link_names_by(names.select("name", "form"), "form")
        .union(typo_edges)
        .union(_build_rename_links(products))
    )
    members = materialize(
        components(edges).withColumnRenamed("node", "name").join(names, "name")
    )
    preferred_name = F.min(struct(~col("listed"), -col("uses"), "name"))["name"]
    canonical_names = members.groupBy("least").agg(preferred_name.alias("product"))
    return lookup_join(members, canonical_names, ["least"], "inner").select(
        "name", "product"
    )


def merge_product_histories(
    history: DataFrame, changes: DataFrame, products: DataFrame
) -> DataFrame:
    """Merge the stored versions and changes for all of a product's names into one SCD2 history.

    Each version keeps its original `name` and ends one second before the product's next version
    starts, so a product has at most one price at any time. The last version keeps its end time.
    If it is closed but an earlier version was left open, the latest open version resumes after it.
    Duplicates are removed, as are rows with a null name or start time.
    """
    start_dt = (col("changed_at") + seconds_interval(1)).alias("start_dt")
    versions = history.unionByName(
        changes.select("seq", "name", "price", start_dt), allowMissingColumns=True
    ).dropna(subset=["name", "start_dt"])
    mapped = lookup_join(
        versions, map_names_to_products(versions, products), ["name"], "left"
    )
    resolved = materialize(mapped.withColumn("product", coalesce("product", "name")))
    end_dt = coalesce(
        col("next.start_dt") - seconds_interval(1),
        "end_dt",
        timestamp_lit(OPEN_END_TIMESTAMP),
    )
    sort_keys = [
        "start_dt",
        col("seq").isNotNull(),
        "seq",
        "end_dt",
        "price",
        xxhash64("name"),
    ]
    is_open = col("seq").isNotNull() | (
        col("end_dt") == timestamp_lit(OPEN_END_TIMESTAMP)
    )
    open_version = when(is_open, struct("name", "price"))
    version = struct(col("earlier") + 1, "name", "price", "start_dt", end_dt)
    resumed = struct(
        col("earlier") + 2,
        "open.name",
        "open.price",
        greatest(end_dt + seconds_interval(1), "start_dt"),
        timestamp_lit(OPEN_END_TIMESTAMP),
    )
    should_resume = (
        col("next").isNull()
        & (end_dt < timestamp_lit(OPEN_END_TIMESTAMP))
        & col("open").isNotNull()
    )
    output_versions = array(
        version.cast(_JOINED_VERSION),
        when(should_resume, resumed.cast(_JOINED_VERSION)),
    )
    return (
        Timeline.of(
            resolved, ["product"], sort_keys, drop_copies=True, count=resolved.count()
        )
        .annotate(
            next=following("start_dt"),
            earlier=rows_before(),
            open=last_before(open_version),
        )
        .rows()
        .select("product", inline(array_compact(output_versions)))
    )
