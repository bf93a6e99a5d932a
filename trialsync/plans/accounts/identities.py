"""Identity resolution for accounts linked by logins and email addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync.functions.text import normalise_lowercase, empty_to_null
from trialsync.operators.components import connected_components
from trialsync.operators.joins import join_lookup
from trialsync.sources.tables import read_table
from trialsync.storage.workspace import materialize


def _link_accounts(accounts: DataFrame) -> DataFrame:
    """Return each account's normalised ``login`` and ``address``, and its shared ``identity``.

    Logins and addresses are graph nodes, and each account is an edge between its login and address.
    A mailbox shared by many accounts therefore produces one edge per account rather than one per
    pair. Accounts with neither identifier have a null identity.
    """
    identifiers = accounts.select(
        "account_id",
        "source_system",
        empty_to_null(normalise_lowercase("user_name__v")).alias("login"),
        empty_to_null(normalise_lowercase("user_email__v")).alias("address"),
    )
    components = connected_components(identifiers.select("login", "address"))
    linked = join_lookup(
        identifiers.withColumn("node", F.coalesce("login", "address")),
        components,
        ["node"],
    )
    identity = F.coalesce("component", "node").alias("identity")
    return linked.select(*identifiers.columns, identity)


def account_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster linked accounts across both systems to detect renamed users and shared mailboxes.

    The cluster id is the minimum account id in the cluster.
    """
    accounts = materialize(_link_accounts(read_table(spark, source, "user_accounts")))
    clusters = accounts.groupBy("identity").agg(
        F.min("account_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.count_distinct("source_system").alias("system_count"),
    )
    cluster_id = F.coalesce("cluster_id", "account_id").alias("cluster_id")
    return (
        join_lookup(accounts, clusters, ["identity"])
        .select("account_id", cluster_id, "cluster_size", "system_count")
        .fillna({"cluster_size": 1, "system_count": 1})
    )
