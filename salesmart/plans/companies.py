"""Customer accounts that belong to one company, found by how their names are typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.numbers import MONEY
from salesmart.operators.components import components
from salesmart.plans.analyses import completed
from salesmart.plans.star import Star

# A name must be this long for one wrong character to be a typing error.
SHORTEST_NAME = 8


def folded(text: str) -> Column:
    """Lower case without accents, blanks and signs; null if nothing is left."""
    plain = F.regexp_replace(F.translate(F.lower(text), "áéíóúüñ", "aeiouun"), r"[^\p{L}\p{N}]", "")
    return F.when(plain != "", plain)


def one_character_apart(names: DataFrame, within: list[str]) -> DataFrame:
    """Links (a, b) between rows whose ``name`` differs by one character inserted, deleted or replaced.

    Names are equal ``within`` the given columns. Every name is listed with each of its
    characters left out. Two that agree after leaving out the same place differ
    there only; one that equals another's shortened name lacks a character.
    Each such group is linked to one of its own, so no pairs are compared. Its
    names are distinct, so it has at most one for each letter and digit there is.
    """
    size = F.length("name")
    left_out = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(
        i.alias("place"), F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, size)).alias("rest")))
    # Two hashes tell the texts apart and are far shorter than long names.
    def marks(*columns: str) -> list[Column]:
        return [F.xxhash64(F.lit(i), *within, *columns).alias(f"mark_{i}") for i in (0, 1)]

    long_names = names.where(size >= SHORTEST_NAME)
    shorter = long_names.select("node", *within, size.alias("size"), F.inline(left_out))
    same_place = shorter.select(F.col("node").alias("a"), *marks("place", "rest")).select(
        "a", F.min("a").over(Window.partitionBy("mark_0", "mark_1")).alias("b"))
    # Spark's size estimate leaves out how often a name is listed; the hint keeps either side from being broadcast.
    whole = long_names.select(F.col("node").alias("b"), *marks("name")).hint("merge")
    lacking = shorter.where(F.col("size") > SHORTEST_NAME).select(F.col("node").alias("a"), *marks("rest")).join(
        whole, ["mark_0", "mark_1"]).select("a", "b")
    return same_place.unionByName(lacking).where("a != b").distinct()


def company_accounts(star: Star) -> DataFrame:
    """Every customer account with its company, the company's accounts and their completed revenue.

    Accounts in the same region and city with equal or nearly equal names are
    one company, also through others; a company is named by its smallest account.
    """
    place = ["folded_region", "folded_city"]
    accounts = star.customers.select("customer_id", folded("customer_name").alias("name"),
                                     F.coalesce(folded("region"), F.lit("")).alias(place[0]), folded("city").alias(place[1]))
    names = accounts.where(F.col("name").isNotNull() & F.col(place[1]).isNotNull()).groupBy(*place, "name").agg(
        F.min("customer_id").alias("node"))
    roots = components(one_character_apart(names, place))
    named = names.join(roots, "node", "left").select(*place, "name", F.coalesce("root", "node").alias("company"))
    members = accounts.join(named, [*place, "name"], "left").select(
        "customer_id", F.coalesce("company", "customer_id").alias("company_id"))
    revenue = completed(star).groupBy("customer_id").agg(F.sum("amount").alias("revenue"))
    companies = members.join(revenue, "customer_id", "left").groupBy("company_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("company_revenue"))
    return members.join(companies, "company_id").select("customer_id", "company_id", "accounts", "company_revenue")
