"""Detect rings of users linked through shared devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.components import find_connected_components
from tillwatch.operators.joins import salted_lookup_join
from tillwatch.sources.workspace import checkpoint_rows


def find_device_rings(payments: DataFrame) -> DataFrame:
    """Return the ring of each non-null user id, with the ring's user, device, payment and known fraud counts.

    A ring is a connected component of users who share devices, identified by its smallest user id.
    Null and empty device ids are not treated as devices.
    """
    device_id = F.nullif(F.col("device_id"), F.lit("")).alias("device_id")
    usage = checkpoint_rows(
        payments.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", device_id)
        .agg(F.count("*").alias("transactions"), F.count_if("is_fraud").alias("frauds"))
    )
    # Link each user of a device to its smallest user id (the owner) to avoid generating all pairwise edges.
    device_usage = usage.filter(F.col("device_id").isNotNull())
    devices = device_usage.groupBy("device_id").agg(
        F.min("user_id").alias("owner"), F.count("*").alias("users")
    )
    shared_usage = salted_lookup_join(
        device_usage,
        devices.filter(F.col("users") > 1),
        "device_id",
        size="users",
        salt_by="user_id",
    )
    edges = shared_usage.filter(F.col("user_id") != F.col("owner")).select(
        "user_id", "owner"
    )
    components = find_connected_components(edges).withColumnRenamed("node", "user_id")

    owned_devices = devices.select(
        F.col("owner").alias("user_id"), F.lit(1).alias("devices")
    )
    measures = ("devices", "transactions", "frauds")
    users = checkpoint_rows(
        usage.unionByName(owned_devices, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures])
        .join(components, "user_id", "left")
        .withColumn("ring_id", F.coalesce("root", "user_id"))
    )
    rings = users.groupBy("ring_id").agg(
        F.count("*").alias("ring_users"),
        *[F.sum(name).alias(f"ring_{name}") for name in measures],
    )
    return salted_lookup_join(
        users.select("user_id", "ring_id"),
        rings,
        "ring_id",
        size="ring_users",
        salt_by="user_id",
    )
