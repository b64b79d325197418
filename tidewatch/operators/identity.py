"""Identity resolution: cluster user accounts that share session ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tidewatch.functions.values import is_non_empty
from tidewatch.operators.components import connected_components
from tidewatch.operators.lookups import look_up
from tidewatch.storage import materialize


def build_identity_clusters(events: DataFrame) -> DataFrame:
    """Return each user's cluster, identified by its lowest user id, with user and session counts."""
    session_id = when(is_non_empty("session_id"), col("session_id")).alias("session_id")
    user_sessions = materialize(
        events.filter(is_non_empty("user_id")).select("user_id", session_id).distinct()
    )
    # Link each session's users to a single owner to connect them without generating all pairs.
    owners = (
        user_sessions.dropna()
        .groupBy("session_id")
        .agg(F.min("user_id").alias("owner"))
    )
    edges = look_up(user_sessions.dropna(), owners, ["session_id"]).select(
        col("user_id").alias("node"), col("owner").alias("other")
    )
    # Attribute each session to its owner so that it is counted only once in its cluster.
    users = (
        user_sessions.select(col("user_id").alias("node"), lit(0).alias("sessions"))
        .unionByName(
            owners.select(col("owner").alias("node"), lit(1).alias("sessions"))
        )
        .groupBy("node")
        .agg(F.sum("sessions").alias("sessions"))
    )
    members = materialize(
        users.join(connected_components(edges), "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        count("*").alias("cluster_users"),
        F.sum("sessions").alias("cluster_sessions"),
    )
    return look_up(members, clusters, ["component"]).select(
        col("node").alias("user_id"), "cluster_id", "cluster_users", "cluster_sessions"
    )
