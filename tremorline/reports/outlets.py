"""Profiles of the news outlets in the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    ifnull,
    lit,
    lower,
    regexp_extract,
    try_divide,
    when,
)

from tremorline.functions.grades import is_conflict
from tremorline.functions.numbers import total
from tremorline.reports import facts
from tremorline.storage.workspace import materialize

_HOST_PATTERN = r"(?i)\Ahttps?://(?:www\.)?([^/?#:\s]+)"


def build_outlet_profiles(events: DataFrame) -> DataFrame:
    """Compute the event count, conflict share, mean tone and ``tone_bias`` per news outlet.

    The bias is the outlet's mean tone minus that of all outlets for the same event types. It distinguishes negative
    reporting from coverage of negative events. Events without a source URL are excluded.
    """
    outlet = lower(regexp_extract("sourceurl", _HOST_PATTERN, 1)).alias("outlet")
    outlet_type_stats = materialize(
        facts.deduplicate_feed_events(
            events, outlet, ifnull("eventrootcode", lit("")).alias("kind"), "avgtone"
        )
        .groupBy("outlet", "kind")
        .agg(
            count("*").alias("events"),
            count("avgtone").alias("toned"),
            F.sum("avgtone").alias("tone"),
        )
    ).filter(col("outlet") != "")
    mean_tone = try_divide(F.sum("tone"), F.sum("toned"))
    baseline_tones = materialize(
        outlet_type_stats.groupBy("kind").agg(mean_tone.alias("usual_tone"))
    )
    return (
        outlet_type_stats.join(baseline_tones, "kind")
        .groupBy("outlet")
        .agg(
            F.sum("events").alias("events"),
            (total(when(is_conflict("kind"), col("events"))) / F.sum("events")).alias(
                "conflict_share"
            ),
            mean_tone.alias("avg_tone"),
            (
                mean_tone
                - try_divide(F.sum(col("usual_tone") * col("toned")), F.sum("toned"))
            ).alias("tone_bias"),
        )
    )
