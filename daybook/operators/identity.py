"""Identity resolution: group user ids that are linked directly or transitively by shared events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.times import has_valid_timestamp
from daybook.operators.components import connected_components
from daybook.operators.skew import HotKeys
from daybook.sources.scratch import materialize

_SHARED_EVENT_KEY = ["dt", "event_id", "event_ts"]


def find_aliases(valid: DataFrame) -> DataFrame:
    """Map each ``user_id`` linked to a lower id to its ``identity_id``, the lowest linked id."""
    return connected_components(build_sender_edges(valid)).toDF(
        "user_id", "identity_id"
    )


def build_sender_edges(valid: DataFrame) -> DataFrame:
    """Build edges from the senders of a shared event (``node``) to its lowest sender (``parent``).

    This avoids generating every pair of senders. Records with hot event keys are distributed
    across tasks to limit join skew.
    """
    records = valid.filter(has_valid_timestamp()).select(
        *_SHARED_EVENT_KEY, F.col("user_id").alias("node")
    )
    per_event = records.groupBy(*_SHARED_EVENT_KEY).agg(
        F.min("node").alias("parent"),
        F.max("node").alias("highest"),
        F.count("*").alias("count"),
    )
    shared = materialize(
        per_event.filter(F.col("parent") < F.col("highest")), "shared-events"
    )
    edges = HotKeys.of(shared, _SHARED_EVENT_KEY).join(records, shared, by="node")
    return edges.filter(F.col("node") > F.col("parent"))


def label_users(valid: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return every user id with its identity and the number of user ids in that identity."""
    sizes = aliases.groupBy("identity_id").agg(
        (F.count("*") + 1).alias("identity_size")
    )
    # Materialize first: Spark can split a skewed join against a stored table but not an aggregate.
    sizes = materialize(sizes, "identity-sizes")
    return (
        _with_identity(valid.select("user_id").distinct(), aliases)
        .join(sizes, "identity_id", "left")
        .select("user_id", "identity_id", "identity_size")
        .fillna({"identity_size": 1})
    )


def daily_identities(valid: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count active user ids, active identities and new identities per day."""
    active_users = _with_identity(valid.select("dt", "user_id").distinct(), aliases)
    first_day = F.min("dt").over(Window.partitionBy("identity_id"))
    return (
        active_users.groupBy("dt", "identity_id")
        .count()
        .withColumn("is_new", F.col("dt") == first_day)
        .groupBy("dt")
        .agg(
            F.sum("count").alias("user_ids"),
            F.count("*").alias("identities"),
            F.count_if("is_new").alias("new_identities"),
        )
    )


def _with_identity(df: DataFrame, aliases: DataFrame) -> DataFrame:
    joined = df.join(aliases, "user_id", "left")
    return joined.withColumn("identity_id", F.coalesce("identity_id", "user_id"))
