"""Cluster email addresses that share IPs, such as households, offices and secondary mailboxes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, zeroifnull

from postledger.functions.addresses import address
from postledger.functions.events import ENGAGEMENTS, is_event
from postledger.operators.components import connected_components
from postledger.operators.joins import lookup_join
from postledger.operators.payloads import event_copies
from postledger.sources import inputs
from postledger.sources.workspace import materialize


def cluster_addresses_by_ip(
    batches: DataFrame, max_addresses_per_ip: int = 20
) -> DataFrame:
    """Cluster engaged email addresses into connected components linked by shared IPs.

    IPs with more than ``max_addresses_per_ip`` addresses are treated as gateways and add no edges.
    """
    ip_email_pairs = materialize(
        event_copies(batches, ["event", "email", "ip"])
        .filter(is_event(*ENGAGEMENTS) & (col("ip") != ""))
        .select("ip", address().alias("address"))
        .dropna()
        .distinct()
    )
    # Link each IP's email addresses to their minimum, so only one edge per address is needed.
    anchors = (
        ip_email_pairs.groupBy("ip")
        .agg(F.min("address").alias("anchor"), count("*").alias("addresses"))
        .filter(col("addresses").between(2, max_addresses_per_ip))
    )
    components = connected_components(
        lookup_join(ip_email_pairs, anchors, ["ip"]).select("address", "anchor")
    )
    sizes = components.groupBy("component").agg(count("*").alias("others"))
    members = (
        ip_email_pairs.select(col("address").alias("node"))
        .distinct()
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    return lookup_join(members, sizes, ["component"], "left").select(
        col("node").alias("address"),
        col("component").alias("cluster_id"),
        (zeroifnull("others") + 1).alias("cluster_size"),
    )


def recipient_ip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of recipients that share IP addresses."""
    return cluster_addresses_by_ip(inputs.load_batches_for_parsing(spark, data_dir))
