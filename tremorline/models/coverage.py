"""Predict which newly reported events will receive wide media coverage."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    exp,
    isnotnull,
    isnull,
    lit,
    rint,
    zeroifnull,
)

from tremorline.functions.numbers import clamp
from tremorline.functions.text import clean_code, null_if_empty, fill_null, trimmed
from tremorline.reports import facts
from tremorline.sources.events import ROOT_CODES
from tremorline.storage.workspace import materialize

WIDE_COVERAGE_MENTIONS = 10
REGULARIZATION = 1e-3


def _bucketed_attributes() -> dict[str, Column]:
    """Return the attributes known when an event is first reported, bucketed to low cardinality for grouping."""
    actor1_country = null_if_empty(clean_code("actor1countrycode"))
    actor2_country = null_if_empty(clean_code("actor2countrycode"))
    return {
        "root": zeroifnull(array_position(lit(ROOT_CODES), col("eventrootcode"))),
        "impact": rint(clamp("goldsteinscale", -10, 10) * 2) / 2,
        "tone": rint(clamp("avgtone", -20, 20)),
        "has_actor": fill_null(trimmed("actor1name") != "", False),
        "has_counterpart": fill_null(trimmed("actor2name") != "", False),
        "across_borders": actor1_country != actor2_country,
    }


def _feature_columns() -> list[Column]:
    numeric_features = [
        col("impact"),
        F.abs("impact"),
        col("tone"),
        isnull("impact"),
        isnull("tone"),
    ]
    actor_flags = [
        col("has_actor"),
        col("has_counterpart"),
        col("across_borders"),
        ~col("across_borders"),
    ]
    root_one_hot = [col("root") == root for root in range(1, len(ROOT_CODES) + 1)]
    return [
        zeroifnull(feature.cast("double"))
        for feature in numeric_features + actor_flags + root_one_hot
    ]


def score_coverage(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability of wide coverage for each event added on or after ``cutoff``.

    Fits a logistic regression on the earlier events. Training rows are pre-aggregated by their bucketed attributes,
    so the feed is scanned once and the solver iterates over a table whose size is independent of the feed's.
    """
    attributes = _bucketed_attributes()
    columns = [(col("nummentions") >= WIDE_COVERAGE_MENTIONS).alias("widely_covered")]
    columns += [attribute.alias(name) for name, attribute in attributes.items()]
    is_training = col("dateadded") < cutoff
    labelled_events = facts.deduplicate_feed_events(
        events.filter(is_training & isnotnull("nummentions")), *columns
    )
    weighted_examples = materialize(
        labelled_events.groupBy("widely_covered", *attributes).count()
    )
    events_to_score = facts.deduplicate_feed_events(
        events.filter(~is_training), *columns
    )

    class_counts = dict(
        weighted_examples.groupBy("widely_covered").sum("count").collect()
    )
    if len(class_counts) < 2:
        smoothed_prior = (class_counts.get(True, 0) + 1) / (
            sum(class_counts.values()) + 2
        )
        return events_to_score.select(
            "globaleventid", "widely_covered", lit(smoothed_prior).alias("probability")
        )

    features = _feature_columns()
    feature_vector = array_to_vector(array(*features))
    label = col("widely_covered").cast("double")
    training_data = weighted_examples.withColumns(
        {"features": feature_vector, "label": label}
    )
    model = LogisticRegression(
        weightCol="count", regParam=REGULARIZATION, tol=1e-5
    ).fit(training_data)
    # Send only the coefficients to the executors. The fitted model references its SparkSession, which cannot be
    # serialized once it has observed a write.
    margin = sum(
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    probability = 1 / (1 + exp(-(margin + model.intercept)))
    return events_to_score.select(
        "globaleventid", "widely_covered", probability.alias("probability")
    )
