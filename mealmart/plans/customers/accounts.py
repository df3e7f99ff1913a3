"""Resolve duplicate accounts to one person to avoid double-counting customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions.contacts import normalize_email, normalize_phone
from mealmart.operators.frames import filter_not_null
from mealmart.operators.graphs import connected_components
from mealmart.operators.joins import join_lookup
from mealmart.sources.inputs import Inputs
from mealmart.sources.versioned_table import publish
from mealmart.sources.workspace import new_output_path


def account_owners(customers: DataFrame) -> DataFrame:
    """Assign each account a ``person_id``: the minimum customer id in its connected component.

    Accounts that share an email or phone number are linked only to the minimum id among them, so
    even a widely shared contact adds just one edge per account.
    """
    accounts = filter_not_null(customers, "customer_id")
    contact_array = F.array(
        normalize_email(F.col("customer_email")),
        normalize_phone(F.col("customer_phone")),
    )
    contacts = accounts.select("customer_id", F.explode(contact_array).alias("contact"))
    contacts = filter_not_null(contacts, "contact")
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(
            F.min("customer_id").alias("target"), F.max("customer_id").alias("largest")
        )
        .where("target < largest")
    )
    edges = join_lookup(contacts, shared_contacts, "contact").where(
        "customer_id != target"
    )
    components = connected_components(edges.withColumnRenamed("customer_id", "source"))
    people = components.groupBy("component").agg(
        F.min("node").alias("person_id"), F.count("*").alias("account_count")
    )
    linked_accounts = join_lookup(components, people, "component").withColumnRenamed(
        "node", "customer_id"
    )
    return (
        accounts.select("customer_id")
        .distinct()
        .join(linked_accounts, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("person_id", "customer_id").alias("person_id"),
            F.coalesce("account_count", F.lit(1)).alias("account_count"),
        )
    )


def run_duplicate_customer_accounts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the account-to-person mapping, based on shared emails and phone numbers."""
    owners = account_owners(Inputs(spark, data_dir).customers)
    return publish(owners, target or new_output_path(spark, "account-owners"))
