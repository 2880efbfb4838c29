"""Graph analysis of interactions between actors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
)

from tremorline.functions.text import clean_code, null_if_empty
from tremorline.operators.graphs import connected_components, page_rank
from tremorline.operators.skew import SaltedRows
from tremorline.reports import facts
from tremorline.storage.workspace import materialize


def compute_influence_rank(events: DataFrame) -> DataFrame:
    """Compute each actor's PageRank, with edges from source actor to target actor weighted by event count."""
    source = clean_code("actor1name")
    target = clean_code("actor2name")
    directed_events = events.filter(
        (source != "") & (target != "") & (source != target)
    )
    edges = (
        facts.deduplicate_feed_events(
            directed_events, source.alias("source"), target.alias("target")
        )
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges).withColumnsRenamed(
        {"node": "actor", "weight_out": "events_out", "weight_in": "events_in"}
    )


def find_conflict_networks(raw_df: DataFrame) -> DataFrame:
    """Return each actor's event count and network (its connected component in the event graph)."""
    endpoints = [
        null_if_empty(clean_code("actor1_name")).alias("source"),
        null_if_empty(clean_code("actor2_name")).alias("target"),
    ]
    edges = materialize(
        facts.conflict_events(raw_df, *endpoints).groupBy("source", "target").count()
    )
    actor_name = explode(array_compact(array_distinct(array("source", "target"))))
    actors = materialize(
        edges.select(actor_name.alias("node"), "count")
        .groupBy("node")
        .agg(F.sum("count").alias("events"))
        .join(connected_components(edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    networks = actors.groupBy("component").agg(
        F.min("node").alias("network_id"), count("*").alias("network_size")
    )
    members = SaltedRows(actors, ["component"], "node").join(networks)
    return members.select(
        col("node").alias("actor"), "network_id", "network_size", "events"
    )
