"""Rule-based matching on exact birth date and fuzzy name, or on exact customer number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, trim, when

from cupel import schemas
from cupel.functions.codes import UNKNOWN
from cupel.functions.dates import EARLIEST_BIRTHDATE
from cupel.layer import Layer
from cupel.operators.columns import union_all
from cupel.operators.graph import connected_components, build_group_edges
from cupel.operators.joins import join
from cupel.operators.similar_text import find_one_edit_pairs
from cupel.storage.scratch import materialize

_MATCH_COLUMNS = ["bdate", "first", "last"]


def normalize_customers(silver: Layer) -> DataFrame:
    """Return customers that have a first and last name, lowercased, with one row per valid birth date."""
    names = silver.customers.where(
        "cst_firstname != '' AND cst_lastname != ''"
    ).selectExpr(
        "cst_id",
        "cst_key",
        "lower(cst_firstname) AS first",
        "lower(cst_lastname) AS last",
    )
    valid_details = silver.customer_details.where(col("bdate") >= EARLIEST_BIRTHDATE)
    birthdates = valid_details.selectExpr("cid AS cst_key", "bdate").distinct()
    return join(names, birthdates, ["cst_key"], "inner").select(
        "cst_id", *_MATCH_COLUMNS
    )


def find_similar_names(
    distinct_names: DataFrame, block_cols: Sequence[str]
) -> DataFrame:
    """Find pairs of distinct ``(first, last)`` names within a block whose total edit distance is 1.

    Only one of the two names can contain the edit, so the other serves as an additional blocking key.
    """
    stacked = distinct_names.selectExpr(
        "*", "stack(2, 1, last, first, 2, first, last) AS (side, equal, edited)"
    )
    return find_one_edit_pairs(stacked, [*block_cols, "side", "equal"], "edited").drop(
        "side", "equal", "edited_a", "edited_b"
    )


def find_duplicate_pairs(silver: Layer) -> DataFrame:
    """Find all customer pairs with the same birth date and a name edit distance of at most 1.

    Matching runs on distinct names, and only the matches are joined back to customer ids.
    """
    normalized = materialize(normalize_customers(silver))
    name_counts = normalized.groupBy(*_MATCH_COLUMNS).count()
    exact_matches = name_counts.where("count > 1").selectExpr(
        "bdate",
        "first AS first_a",
        "last AS last_a",
        "first AS first_b",
        "last AS last_b",
        "0 AS name_distance",
    )
    fuzzy_matches = find_similar_names(name_counts.drop("count"), ["bdate"]).withColumn(
        "name_distance", lit(1)
    )
    pairs = exact_matches.unionByName(fuzzy_matches)
    for side in "ab":
        side_customers = normalized.toDF(
            f"id_{side}", "bdate", f"first_{side}", f"last_{side}"
        )
        pairs = join(pairs, side_customers, side_customers.columns[1:], "inner")
    return (
        pairs.where("name_distance = 1 OR id_a < id_b")
        .selectExpr(
            "least(id_a, id_b) AS cst_id_a",
            "greatest(id_a, id_b) AS cst_id_b",
            "name_distance",
        )
        .distinct()
    )


def cluster_duplicates(silver: Layer) -> DataFrame:
    """Cluster customers that are transitively linked by duplicate matches or shared customer numbers.

    The group id is the cluster's lowest customer id. The survivor is its most recently created record.
    """
    customers = materialize(silver.customers)
    normalized = materialize(
        normalize_customers(silver.with_table(schemas.CUSTOMERS, customers))
    )
    distinct_names = normalized.groupBy(*_MATCH_COLUMNS).agg(
        F.min("cst_id").alias("hub")
    )
    edges = union_all(
        [
            build_group_edges(
                customers.where("trim(cst_key) != ''").select("cst_id", "cst_key"),
                ["cst_key"],
                "cst_id",
            ),
            build_group_edges(normalized, _MATCH_COLUMNS, "cst_id"),
            find_similar_names(distinct_names, ["bdate"]).selectExpr(
                "hub_a AS a", "hub_b AS b"
            ),
        ]
    )
    roots = connected_components(edges).toDF("cst_id", "root")
    members = join(customers.select("cst_id", "cst_create_date"), roots, ["cst_id"])
    members = members.withColumn("group_id", coalesce("root", "cst_id"))
    clusters = members.groupBy("group_id").agg(
        count("*").alias("size"),
        F.max(struct("cst_create_date", "cst_id"))["cst_id"].alias("survivor"),
    )
    return join(
        members, clusters.where("size > 1"), ["group_id"], reduced=True
    ).selectExpr(
        "cst_id",
        "group_id",
        "coalesce(size, 1) AS group_size",
        "coalesce(survivor, cst_id) AS survivor_id",
    )


def build_golden_records(customers: DataFrame, clusters: DataFrame) -> DataFrame:
    """Merge each cluster from ``cluster_duplicates`` into one golden record, keyed by its survivor id.

    Each field takes the latest known value in the cluster, which fills in the survivor's missing values.
    """

    def get_latest_known_value(name: str) -> Column:
        is_known = ~trim(name).isin("", UNKNOWN)
        return F.max(when(is_known, struct("cst_create_date", "cst_id", name)))[
            name
        ].alias(name)

    fields = (
        "cst_key",
        "cst_firstname",
        "cst_lastname",
        "cst_marital_status",
        "cst_gndr",
    )
    grouped = customers.join(clusters, "cst_id").groupBy("survivor_id", "group_size")
    return grouped.agg(*map(get_latest_known_value, fields))
