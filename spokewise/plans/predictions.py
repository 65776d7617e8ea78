"""Predictive models that are trained on earlier rides and applied to later ones.

Each is fitted on aggregated counts and sums, so training never shuffles individual rides.
"""

import math
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    least,
    lit,
    log,
    log2,
    sequence,
    struct,
    when,
    zeroifnull,
)

from spokewise.functions import utc
from spokewise.functions.text import normalise_bike_model
from spokewise.operators.distances import pair_distances
from spokewise.operators.effects import fit_effects
from spokewise.operators.rides import count_by_pair, moving_rides
from spokewise.schemas import END, PAIR, START
from spokewise.sources import tables
from spokewise.workspace import materialise

TRAIN_BEFORE = datetime(2024, 3, 1, tzinfo=UTC)
ORDINARY_SECONDS = (60, 7_200)

_DURATION_BANDS_PER_DOUBLING = 3
_VOTE_RADIUS_BANDS = 2
_BASE_VOTE_WEIGHT = 0.5
_VALIDATION_PERIOD = timedelta(weeks=3)


def ride_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a ride's duration from its stations, start time and bike model."""
    return predict_durations(
        tables.read_rides(spark, data_dir), tables.read_stations(spark, data_dir)
    )


def predict_durations(
    rides: DataFrame, stations: DataFrame, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return ``predicted_seconds`` for the rides that start at or after ``train_before``.

    Only rides between different stations with known locations and a duration within
    ``ORDINARY_SECONDS`` are used. Log duration is modelled as a sum of effects: distance band,
    bike model by weekend flag and hour, start station by distance band, and station pair. The last
    two compensate for incorrect coordinates. Without training rides there are no predictions.
    """
    eligible_rides = moving_rides(rides).filter(
        col("duration").between(*ORDINARY_SECONDS)
    )
    # Bin on a log scale: four bands per doubling of distance, and fewer for the shortest trips.
    length_band = floor(4 * log2(col("distance_km") + 0.25)).alias("length_band")
    pair_bands = materialise(
        pair_distances(eligible_rides, stations).select(*PAIR, length_band)
    )
    features = eligible_rides.withColumns(
        {
            "model": normalise_bike_model("bike_model"),
            "weekend": utc.is_weekend("start_date"),
            "hour": utc.hour_of_day("start_date"),
        }
    )
    is_training = col("start_date") < train_before
    training_stats = (
        features.filter(is_training)
        .groupBy(*PAIR, "model", "weekend", "hour")
        .agg(count("*").alias("count"), avg(log("duration")).alias("mean"))
        .join(pair_bands, list(PAIR))
    )
    groupings = (
        ["length_band"],
        ["model", "weekend", "hour"],
        [START, "length_band"],
        PAIR,
    )
    model = fit_effects(training_stats, groupings, source=START)
    rides_to_score = features.filter(~is_training).join(pair_bands, list(PAIR))
    return model.predict(rides_to_score, "log_seconds").select(
        "rental_id", *PAIR, "duration", exp("log_seconds").alias("predicted_seconds")
    )


def destination_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ride destinations, to impute missing end stations."""
    return predict_destinations(tables.read_rides(spark, data_dir))


def predict_destinations(
    rides: DataFrame, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return ``predicted_end_id`` for rides with no end station and all rides from the cut-off on.

    The baseline predicts the start station's most common destination, falling back to the most
    common overall for an unseen start station. Duration is a proxy for distance, so a
    duration-based model is used instead if it clearly outperforms the baseline when validated on
    the last weeks of the training data.
    """
    band = floor(_DURATION_BANDS_PER_DOUBLING * log2("duration"))
    eligible_rides = rides.dropna(subset=[START, "start_date"]).withColumn("band", band)
    is_training = col(END).isNotNull() & (col("start_date") < train_before)
    is_recent = (col("start_date") >= train_before - _VALIDATION_PERIOD).alias(
        "is_recent"
    )
    counts = materialise(
        count_by_pair(eligible_rides.filter(is_training), "band", is_recent)
    )

    validation = _with_predictions(
        counts.filter("is_recent"),
        *_fit_destination_models(counts.filter("NOT is_recent")),
    )
    duration_hits, baseline_hits = validation.agg(
        _count_correct_predictions("timed_guess"),
        _count_correct_predictions("plain_guess"),
    ).first()
    prediction_col = (
        "timed_guess"
        if duration_hits > baseline_hits + 2 * math.sqrt(baseline_hits)
        else "plain_guess"
    )

    fallback = (
        counts.groupBy(END)
        .agg(F.sum("ride_count").alias("votes"))
        .agg(_top_voted_destination()[END])
        .scalar()
    )
    rides_to_score = eligible_rides.filter(~is_training & fallback.isNotNull())
    predictions = _with_predictions(
        rides_to_score, *map(materialise, _fit_destination_models(counts))
    )
    return predictions.select(
        "rental_id", *PAIR, coalesce(prediction_col, fallback).alias("predicted_end_id")
    )


def _fit_destination_models(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the top-voted destination per start station, and per start station and duration band.

    Each ride adds a small base vote for its destination, plus a vote in nearby duration bands
    weighted by proximity to its own band.
    """
    base_votes = counts.groupBy(*PAIR).agg(
        (F.sum("ride_count") * _BASE_VOTE_WEIGHT).alias("votes")
    )
    offsets = sequence(lit(-_VOTE_RADIUS_BANDS), lit(_VOTE_RADIUS_BANDS))
    weight = _VOTE_RADIUS_BANDS + 1 - F.abs("offset")
    band_votes = (
        counts.withColumn("offset", explode(offsets))
        .groupBy(*PAIR, (col("band") + col("offset")).alias("band"))
        .agg(F.sum(col("ride_count") * weight).alias("close_votes"))
        .join(base_votes, list(PAIR))
        .withColumn("votes", col("votes") + col("close_votes"))
    )
    by_start = base_votes.groupBy(START).agg(_top_voted_destination().alias("by_start"))
    return by_start, band_votes.groupBy(START, "band").agg(
        _top_voted_destination().alias("by_band")
    )


def _with_predictions(
    rides: DataFrame, by_start: DataFrame, by_band: DataFrame
) -> DataFrame:
    return (
        rides.join(by_band, [START, "band"], "left")
        .join(by_start, START, "left")
        .withColumn("plain_guess", col("by_start")[END])
        .withColumn("timed_guess", least("by_band", "by_start")[END])
    )


def _top_voted_destination() -> Column:
    """Return an aggregate expression for the destination with the most votes.

    Votes are negated in the struct, so when two results are compared, the one with more votes
    sorts first.
    """
    return F.min(struct((-col("votes")).alias("rank"), END))


def _count_correct_predictions(prediction_col: str) -> Column:
    return zeroifnull(F.sum(when(col(prediction_col) == col(END), col("ride_count"))))
