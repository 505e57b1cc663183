"""Estimate a ride's distance from its fare, falling back to its zones.

The model uses medians, which are robust to faulty meter readings of thousands of miles.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    floor,
    grouping,
    isnotnull,
    isnull,
    lit,
    ln,
    log1p,
    percentile,
    rint,
    when,
)

from martwright.functions.cleaning import finite_or_null
from martwright.functions.measures import ratio
from martwright.operators.joins import join_dimension
from martwright.storage.scratch import materialize

# Lookup join keys, most predictive first. The overall median is the final fallback.
LOOKUP_KEYS = (
    ("fare_band",),
    ("pu_location_id", "do_location_id"),
    ("pu_location_id",),
)

# With fewer rides than this, a single outlier could distort the median.
MIN_RIDES = 3

# Fares are binned in steps of about 3% and distances in steps of about 1%. This keeps cardinality
# low for any input, so the medians can be exact and deterministic.
_FARE_BANDS_PER_LOG_UNIT = 32
_DISTANCE_BANDS_PER_LOG_UNIT = 100

_FEATURES = ("fare_band", "pu_location_id", "do_location_id")


def fit_distance_model(staged: DataFrame) -> DataFrame:
    """Compute the median positive distance per lookup key and overall, in a single pass."""
    distance_band = rint(ln("trip_distance") * _DISTANCE_BANDS_PER_LOG_UNIT)
    lookup_name = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in _FEATURES)
    )
    histograms = (
        staged.filter(finite_or_null("trip_distance") > 0)
        .withColumns({"fare_band": _fare_band(), "distance_band": distance_band})
        .groupingSets(
            [(*keys, "distance_band") for keys in (*LOOKUP_KEYS, ())],
            *_FEATURES,
            "distance_band",
        )
        .agg(lookup_name.alias("lookup"), count("*").alias("rides"))
    )
    median_band = percentile("distance_band", 0.5, col("rides"))
    medians = histograms.groupBy("lookup", *_FEATURES).agg(
        F.sum("rides").alias("rides"),
        exp(median_band / _DISTANCE_BANDS_PER_LOG_UNIT).alias("median"),
    )
    return medians.filter((col("rides") >= MIN_RIDES) | (col("lookup") == ""))


def predict_distance(rides: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_distance`` from a stored model; it is null only if the model is empty."""
    scored = rides.withColumn("fare_band", _fare_band())
    estimate_columns = []
    for keys in LOOKUP_KEYS:
        estimate_column = f"by_{'_'.join(keys)}"
        medians = model.filter(col("lookup") == ",".join(keys))
        lookup = medians.select(*keys, col("median").alias(estimate_column))
        scored = join_dimension(scored, lookup, list(keys))
        estimate_columns.append(estimate_column)
    overall_median = model.filter(col("lookup") == "").agg(F.max("median")).scalar()
    best_estimate = coalesce(*estimate_columns, overall_median)
    return scored.select(*rides.columns, best_estimate.alias("predicted_distance"))


def impute_and_evaluate(staged: DataFrame, cutoff: date) -> DataFrame:
    """Train on rides before ``cutoff``, then impute missing distances and score the holdout set."""
    is_train = col("order_date") < lit(cutoff)
    model = materialize(fit_distance_model(staged.filter(is_train)), "distance-model")
    row_kind = when(isnull("trip_distance"), "imputed").when(
        ~is_train & (col("trip_distance") > 0), "holdout"
    )
    rides_to_score = staged.withColumn("row_kind", row_kind).filter(
        isnotnull("row_kind")
    )
    return predict_distance(rides_to_score, model).select(
        "order_id", "order_date", "row_kind", "trip_distance", "predicted_distance"
    )


def _fare_band() -> Column:
    """Bin the per-seat fare on a log scale, ignoring the sign because refunds negate the fare."""
    fare = finite_or_null(coalesce("unit_price", ratio("gross_revenue", "quantity")))
    return floor(log1p(F.abs(fare)) * _FARE_BANDS_PER_LOG_UNIT)
