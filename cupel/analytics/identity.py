"""Identity resolution: find customer accounts that likely belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    map_entries,
    regexp_replace,
)

from cupel.operators.components import connected_components
from cupel.operators.skew import skew_aware_lookup


def duplicate_customer_groups(customers: DataFrame) -> DataFrame:
    """Group silver customers linked directly or transitively by an email or phone number.

    Return one row per customer ID, with its group's minimum ID and size. Accounts that share a
    contact are linked to the minimum ID among them rather than pairwise, so a placeholder value
    shared by millions of accounts produces only one edge per account.
    """
    contact_map = create_map(
        lit("email"), "email", lit("phone"), regexp_replace("phone", "[^0-9]", "")
    )
    exploded_df = customers.select(
        "customer_id", explode(map_entries(contact_map)).alias("contact")
    )
    contacts_df = exploded_df.filter(col("contact.value") != "")
    shared_contacts_df = (
        contacts_df.groupBy("contact")
        .agg(
            F.min("customer_id").alias("first_holder"),
            F.max("customer_id").alias("last_holder"),
        )
        .filter(col("first_holder") < col("last_holder"))
    )
    edges_df = skew_aware_lookup(
        contacts_df, "contact", shared_contacts_df, how="inner"
    )
    components_df = connected_components(edges_df.select("customer_id", "first_holder"))

    groups_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    members_df = skew_aware_lookup(
        components_df, "component", groups_df
    ).withColumnRenamed("node", "customer_id")
    customer_ids_df = customers.select("customer_id").distinct()
    return customer_ids_df.join(members_df, "customer_id", "left").select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
