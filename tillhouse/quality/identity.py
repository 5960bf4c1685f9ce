"""Identity resolution: find customer accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import normalize_text
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup, splittable_join


def resolve_identities(accounts: DataFrame) -> DataFrame:
    """Group ``customer_id`` values that are transitively linked by shared ``email`` addresses.

    Addresses are trimmed and lowercased (ASCII only) before matching; values without an ``@`` never match.
    Each account is linked to the smallest ID sharing its address, so the edge count is linear rather than
    quadratic in the number of accounts per address. A group's ID is its smallest ``customer_id``.
    """
    accounts = accounts.select("customer_id", "email").dropna()
    address = normalize_text("email").alias("address")
    account_emails = (
        accounts.filter(F.col("email").contains("@"))
        .select("customer_id", address)
        .distinct()
    )
    shared_emails = (
        account_emails.groupBy("address")
        .agg(F.min("customer_id").alias("first_id"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
    )
    edges = splittable_join(account_emails, shared_emails, "address", "inner").select(
        "customer_id", "first_id"
    )
    members = connected_components(edges).withColumnRenamed("node", "customer_id")
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        accounts.select("customer_id")
        .distinct()
        .join(lookup(members, groups, "component"), "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            "group_size",
        )
        .fillna({"group_size": 1})
    )
