"""Linear regression models of daily ride counts per pickup zone.

All zones are observed on the same days, so they share one small feature scatter matrix. Spark
aggregates the remaining sufficient statistics per zone. Days without rides contribute nothing to
those statistics, so fitting never needs a row for every zone and day.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    isnotnull,
    lit,
    log1p,
    posexplode,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from martwright.functions.cleaning import finite_or_null
from martwright.functions.dates import iso_weekday
from martwright.functions.vectors import dot, matrix_vector_product
from martwright.models.star import WEATHER_MEASURES
from martwright.operators.joins import join_dimension
from martwright.storage.scratch import materialize

# Number of training rides at which a zone's own estimate and the market prior have equal weight.
PRIOR_RIDES = 200

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-10

_SATURDAY = 6


@dataclass(frozen=True)
class _DesignStats:
    """Design matrix statistics: day count, feature means and centered scatter matrix."""

    features: Sequence[Column]
    day_count: int
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def observe(cls, days: DataFrame, features: Sequence[Column]) -> _DesignStats:
        # A constant feature needs an exact mean, or the model would fit the centering error.
        mean_cols = [
            when(F.min(x) == F.max(x), F.min(x)).otherwise(avg(x)) for x in features
        ]
        day_count, *raw_means = days.agg(count("*"), *mean_cols).first()
        means = np.array([mean or 0.0 for mean in raw_means])

        vectors = days.select(_center_features(features, means).alias("x"))
        products = (
            vectors.select("x", posexplode("x").alias("row", "value"))
            .groupBy("row")
            .agg(_weighted_sum(col("value"), len(features)))
        )
        scatter = np.zeros((len(features), len(features)))
        for row, sums in products.collect():
            scatter[row] = sums
        return cls(features, day_count, means, scatter)

    def vectors(self, days: DataFrame) -> DataFrame:
        """Return each day's centered feature vector ``x``, imputing nulls with the mean."""
        return days.select(
            "pickup_date", _center_features(self.features, self.means).alias("x")
        )

    def inverse(self) -> tuple[np.ndarray, bool]:
        """Return the scatter matrix's pseudo-inverse and whether the matrix has full rank."""
        norms = np.sqrt(np.diag(self.scatter))
        norms[norms == 0] = 1
        scale = np.outer(norms, norms)
        eigvals, eigvecs = np.linalg.eigh(self.scatter / scale)
        mask = eigvals > _RANK_TOLERANCE
        return (eigvecs[:, mask] / eigvals[mask]) @ eigvecs[:, mask].T / scale, bool(
            mask.all()
        )


def weather_demand_model(staged: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit a per-zone OLS regression of daily rides on temperature, rain, snow and a weekend flag.

    Only days with all three weather measures are used. The coefficients are null if the design
    matrix is rank-deficient, for example because it never snowed.
    """
    features = {
        "per_degree": col("temp_c_mean"),
        "per_precip_mm": col("precip_mm"),
        "per_snow_mm": col("snow_mm"),
        "weekend_effect": (iso_weekday("pickup_date") >= _SATURDAY).cast("double"),
    }
    days = weather.withColumns(
        {name: finite_or_null(name) for name in WEATHER_MEASURES}
    ).dropna()
    design = _DesignStats.observe(days, list(features.values()))
    inverse, is_full_rank = design.inverse()
    zones = _zone_sufficient_stats(_daily_rides(staged), design, days)
    fitted = zones.withColumn(
        "slopes", when(lit(is_full_rank), matrix_vector_product(inverse, "moments"))
    )

    mean_rides = try_divide("rides", lit(design.day_count))
    residual_sum_squares = (
        col("squares") - mean_rides * col("rides") - dot("slopes", "moments")
    )
    return fitted.select(
        "pu_location_id",
        lit(design.day_count).cast("long").alias("day_count"),
        (mean_rides - dot("slopes", lit(design.means))).alias("intercept"),
        *(col("slopes")[index].alias(name) for index, name in enumerate(features)),
        sqrt(try_divide(F.abs(residual_sum_squares), lit(design.day_count))).alias(
            "rmse"
        ),
    )


def forecast_zone_demand(
    staged: DataFrame, weather: DataFrame, cutoff: date
) -> DataFrame:
    """Return predicted and actual rides per known zone and weather date from ``cutoff`` onward.

    The model is trained on earlier days only. Each zone's weekday and weather coefficients are
    shrunk towards the market-wide estimate, more strongly for low-volume zones, to avoid
    overfitting.
    """
    features = [
        finite_or_null("temp_c_mean"),
        log1p(finite_or_null("precip_mm")),
        log1p(finite_or_null("snow_mm")),
        *(
            (iso_weekday("pickup_date") == weekday).cast("double")
            for weekday in range(2, 8)
        ),
    ]
    is_train = col("pickup_date") < lit(cutoff)
    design = _DesignStats.observe(weather.filter(is_train), features)
    inverse, _ = design.inverse()
    rides = materialize(_daily_rides(staged), "daily-rides")
    zones = _zone_sufficient_stats(rides, design, weather.filter(is_train)).filter(
        col("rides") > 0
    )

    priors = (
        F.sum(col("moments")[index]) / F.sum("rides") for index in range(len(features))
    )
    weight = col("rides") / (col("rides") + PRIOR_RIDES)
    shrunk_moments = zip_with(
        "moments",
        "market",
        lambda moment, prior: weight * (moment + PRIOR_RIDES * prior),
    )
    models = zones.withColumn("market", zones.agg(array(*priors)).scalar()).select(
        "pu_location_id",
        try_divide("rides", lit(design.day_count)).alias("level"),
        matrix_vector_product(inverse, shrunk_moments).alias("slopes"),
    )

    # The forecast horizon has one entry per calendar day, regardless of ride volume.
    horizon = design.vectors(weather.filter(~is_train)).agg(collect_list(struct("*")))
    predicted = greatest(col("level") + dot("slopes", "x"), lit(0.0))
    return (
        models.withColumn("horizon", horizon.scalar())
        .select("pu_location_id", "level", "slopes", inline("horizon"))
        .select("pu_location_id", "pickup_date", predicted.alias("predicted_rides"))
        .join(rides.filter(~is_train), ["pu_location_id", "pickup_date"], "left")
        .withColumn("actual_rides", coalesce("rides", lit(0)))
        .select("pu_location_id", "pickup_date", "actual_rides", "predicted_rides")
    )


def _daily_rides(staged: DataFrame) -> DataFrame:
    return staged.groupBy("pu_location_id", "pickup_date").agg(
        count("*").alias("rides")
    )


def _zone_sufficient_stats(
    daily_rides: DataFrame, design: _DesignStats, days: DataFrame
) -> DataFrame:
    """Sum each zone's ride counts, their squares and their products with ``x`` over ``days``."""
    rides = when(isnotnull("x"), col("rides").cast("double")).otherwise(0.0)
    return (
        join_dimension(daily_rides, design.vectors(days), "pickup_date")
        .groupBy("pu_location_id")
        .agg(
            F.sum(rides).alias("rides"),
            F.sum(rides * rides).alias("squares"),
            _weighted_sum(rides, len(design.features)).alias("moments"),
        )
    )


def _center_features(features: Sequence[Column], means: np.ndarray) -> Column:
    return zip_with(
        array(*features), lit(means), lambda x, m: coalesce(x - m, lit(0.0))
    )


def _weighted_sum(weight: Column, size: int) -> Column:
    """Build an aggregate expression for the element-wise sum of ``weight`` times vector ``x``."""
    sums = (F.sum(weight * col("x")[index]) for index in range(size))
    return transform(array(*sums), lambda total: coalesce(total, lit(0.0)))
