"""Validate each model against a brute-force NumPy implementation or holdout data."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.learning import clusters, demand, distance, flow, jobs, outliers
from martwright.learning.jobs import HOLDOUT_START
from martwright.models.staging import stage_orders
from martwright.models.views import ride_weather, staged_rides
from martwright.schemas import DAILY_WEATHER, RIDE_ORDERS, TRIPS
from martwright.sources.tables import read_table
from tests.support import (
    assert_rows_close,
    make_dataframe,
    order,
    make_trip,
    values,
    make_weather_day,
)

WITH_BOTH_DATA_SETS = pytest.mark.parametrize("data_set", ["sf0.01", "awkward"])


def staged(spark, orders):
    return stage_orders(make_dataframe(spark, orders, RIDE_ORDERS))


def count_rides_by_zone_and_day(spark, data_dir):
    rides = staged_rides(spark, data_dir).select("pu_location_id", "order_date")
    return Counter(map(tuple, rides.collect()))


class TestDemand:
    @WITH_BOTH_DATA_SETS
    def test_weather_model_matches_numpy_least_squares(
        self, spark, data_sets, data_set
    ):
        ride_counts = count_rides_by_zone_and_day(spark, data_sets[data_set])
        days = ride_weather(spark, data_sets[data_set]).dropna().collect()
        design_matrix = np.array(
            [[1, *day[1:], day.pickup_date.weekday() >= 5] for day in days]
        )
        expected = []
        for zone in {zone for zone, _ in ride_counts}:
            counts = np.array([ride_counts[zone, day.pickup_date] for day in days])
            coeffs = np.linalg.lstsq(design_matrix, counts)[0]
            expected.append(
                (
                    zone,
                    len(days),
                    *coeffs,
                    np.sqrt(np.mean((design_matrix @ coeffs - counts) ** 2)),
                )
            )
        result = jobs.weather_demand_model(spark, data_sets[data_set])
        assert_rows_close(result.collect(), expected, tolerance=1e-9)

    @pytest.mark.parametrize(
        "snow", [lambda rain: 0.1, lambda rain: rain * 0.3 + 1, lambda rain: None]
    )
    def test_rank_deficient_fit_returns_nulls(self, spark, snow):
        days = [
            make_weather_day(
                date(2023, 1, 1) + timedelta(n), n * 1.5, float(n % 4), snow(n % 4)
            )
            for n in range(30)
        ]
        weather = make_dataframe(spark, days, DAILY_WEATHER)
        (row,) = demand.weather_demand_model(
            staged(spark, [order(1)]), weather
        ).collect()
        assert row[2:] == (None,) * 6

    @pytest.mark.parametrize(
        "data_set, bar", [("sf0.001", 1.1), ("sf0.01", 1.0), ("sf0.1", 0.7)]
    )
    def test_forecast_error_relative_to_zone_mean_baseline(
        self, spark, data_sets, data_set, bar
    ):
        ride_counts = count_rides_by_zone_and_day(spark, data_sets[data_set])
        days = values(ride_weather(spark, data_sets[data_set]), "pickup_date")
        training_days = {day for day in days if day < HOLDOUT_START}
        zone_means = {
            z: np.mean([ride_counts[z, day] for day in training_days])
            for z in {z for z, _ in ride_counts}
        }

        result = jobs.forecast_zone_demand(spark, data_sets[data_set]).collect()
        assert sorted(row[:3] for row in result) == sorted(
            (zone, day, ride_counts[zone, day])
            for zone, mean in zone_means.items()
            for day in set(days) - training_days
            if mean > 0
        )
        squared_error = sum(
            (row.predicted_rides - row.actual_rides) ** 2 for row in result
        )
        assert squared_error <= bar * sum(
            (zone_means[row[0]] - row.actual_rides) ** 2 for row in result
        )

    def test_forecast_is_finite_and_has_no_holdout_leakage(self, spark, data_sets):
        rides = staged_rides(spark, data_sets["awkward"])
        weather = ride_weather(spark, data_sets["awkward"])

        def predict(rides_df):
            forecast = demand.forecast_zone_demand(rides_df, weather, HOLDOUT_START)
            return forecast.drop("actual_rides").collect()

        with_holdout = predict(rides)
        without_holdout = predict(rides.filter(col("order_date") < HOLDOUT_START))
        assert with_holdout and all(
            0 <= row.predicted_rides < np.inf for row in with_holdout
        )
        assert_rows_close(with_holdout, without_holdout, tolerance=1e-9)


class TestDistance:
    @pytest.mark.parametrize("data_set", ["sf0.001", "sf0.01"])
    def test_model_outperforms_median_baseline_on_holdout(
        self, spark, data_sets, data_set
    ):
        rides = staged_rides(spark, data_sets[data_set]).collect()
        labeled_rides = [row for row in rides if row.trip_distance]
        median = np.median(
            [
                row.trip_distance
                for row in labeled_rides
                if row.order_date < HOLDOUT_START
            ]
        )

        result = jobs.impute_trip_distance(spark, data_sets[data_set]).collect()
        assert Counter(row.row_kind for row in result) == {
            "imputed": sum(row.trip_distance is None for row in rides),
            "holdout": sum(row.order_date >= HOLDOUT_START for row in labeled_rides),
        }
        actual, predicted = np.array(
            [row[3:] for row in result if row.row_kind == "holdout"]
        ).T
        assert np.median(abs(predicted - actual)) <= 0.3 * np.median(
            abs(median - actual)
        )

    def test_lookups_fall_back_from_fare_to_route_to_zone_to_global(self, spark):
        def make_rides(first_id, distances, **overrides):
            return [
                order(n, trip_distance=d, **overrides)
                for n, d in enumerate(distances, first_id)
            ]

        no_fare = dict(unit_price=None, gross_revenue=None)
        orders = [
            *make_rides(10, [1.0, 1.0, 40_000.0], unit_price=5.0, do_location_id=1),
            *make_rides(20, [4.0] * 5, unit_price=20.0, do_location_id=2),
            *make_rides(30, [9.0] * 11, unit_price=45.0, pu_location_id=48),
            *make_rides(1, [None], unit_price=-45.0),
            *make_rides(2, [None], **no_fare, do_location_id=1),
            *make_rides(3, [None], **no_fare, do_location_id=77),
            *make_rides(4, [None], unit_price=900.0, pu_location_id=77),
        ]
        result = distance.impute_and_evaluate(
            staged(spark, orders), HOLDOUT_START
        ).orderBy("order_id")
        assert values(result, "predicted_distance") == pytest.approx(
            [9, 1, 4, 9], rel=0.01
        )

    def test_holdout_rides_are_excluded_from_training(self, spark):
        holdout_df = staged(spark, [order(n, "2023-11-01") for n in range(5)])
        result = distance.impute_and_evaluate(holdout_df, HOLDOUT_START)
        assert values(result, "predicted_distance") == [None] * 5


class TestOutliers:
    @staticmethod
    def brute_force(trips, max_passes=20):
        distances_by_zone = defaultdict(list)
        for zone, miles in trips.select("pulocationid", "trip_distance").collect():
            if miles is not None and 0 < miles < np.inf:
                distances_by_zone[-1 if zone is None else zone].append(miles)
        for zone, distances in distances_by_zone.items():
            inliers, passes = np.array(distances), 0
            while (
                passes < max_passes
                and (
                    is_outlier := abs(inliers - inliers.mean()) > 4 * inliers.std()
                ).any()
            ):
                inliers, passes = inliers[~is_outlier], passes + 1
            removed_count = len(distances) - len(inliers)
            yield zone, len(distances), removed_count, passes, np.mean(
                distances
            ), inliers.mean(), inliers.max()

    @WITH_BOTH_DATA_SETS
    def test_trimming_matches_brute_force(self, spark, data_sets, data_set):
        expected = self.brute_force(
            read_table(spark, data_sets[data_set], "taxi_trips")
        )
        result = jobs.trim_distance_outliers(spark, data_sets[data_set])
        assert_rows_close(result.collect(), list(expected))

    def test_max_passes_zero_variance_and_value_at_threshold(
        self, spark, as_on_a_cluster
    ):
        distances_by_zone = {
            1: [1.0] * 50 + [1e3, 1e6, 1e9],
            2: [0.1] * 30,
            3: [0.7] * 16 + [3.3],
        }
        rows = [
            make_trip(pulocationid=z, trip_distance=d)
            for z, miles in distances_by_zone.items()
            for d in miles
        ]
        result = outliers.trim_distance_outliers(
            make_dataframe(spark, rows, TRIPS), most_passes=2
        )
        summary = result.select("pu_location_id", "removed", "rounds", "max_kept")
        assert sorted(summary.collect()) == [
            (1, 2, 2, 1e3),
            (2, 0, 0, 0.1),
            (3, 0, 0, 3.3),
        ]


class TestFlow:
    @staticmethod
    def solved(trips, damping):
        routes = trips.select("pulocationid", "dolocationid").dropna().collect()
        zones = sorted({zone for route in routes for zone in route})
        counts = np.zeros((len(zones), len(zones)), dtype=int)
        for (origin, destination), count in Counter(routes).items():
            counts[zones.index(origin), zones.index(destination)] = count
        weights = np.where(counts.any(axis=1, keepdims=True), counts, 1)
        transition_matrix = damping * weights / weights.sum(axis=1, keepdims=True) + (
            1 - damping
        ) / len(zones)
        shares = np.linalg.matrix_power(transition_matrix, 256)[0]
        return zones, counts.sum(axis=1), counts.sum(axis=0), shares

    def assert_solves(self, result, trips, damping):
        *exact_columns, expected_shares = self.solved(trips, damping)
        rows = sorted(result.collect())
        assert [row[:3] for row in rows] == list(zip(*exact_columns))
        assert [row.flow_share for row in rows] == pytest.approx(
            expected_shares, rel=1e-5
        )

    @WITH_BOTH_DATA_SETS
    def test_shares_match_stationary_distribution(self, spark, data_sets, data_set):
        trips = read_table(spark, data_sets[data_set], "taxi_trips")
        self.assert_solves(jobs.zone_flow_rank(spark, data_sets[data_set]), trips, 0.85)

    def test_shares_match_with_broadcast_joins_disabled(
        self, spark, data_sets, settings
    ):
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        trips = read_table(spark, data_sets["awkward"], "taxi_trips")
        self.assert_solves(flow.zone_flow_rank(trips, damping=0.5), trips, 0.5)

    def test_raises_if_not_converged(self, spark, data_sets):
        with pytest.raises(RuntimeError, match="converge"):
            flow.zone_flow_rank(
                read_table(spark, data_sets["sf0.001"], "taxi_trips"), most_steps=1
            )


class TestClusters:
    @staticmethod
    def assert_settled(result, trips, count=4):
        """Assert that k-means has converged and return the fraction of unexplained variance."""
        hourly_counts = defaultdict(lambda: np.zeros(24))
        counts_df = trips.groupBy(
            "pulocationid", F.hour("tpep_pickup_datetime")
        ).count()
        for zone, hour, ride_count in counts_df.collect():
            if hour is not None:
                hourly_counts[-1 if zone is None else zone][hour] += ride_count
        rows = sorted(result.collect())
        assert [r[:3] for r in rows] == sorted(
            (z, h.sum(), h.argmax()) for z, h in hourly_counts.items()
        )

        labels = np.array([row.cluster_id for row in rows])
        assert list(dict.fromkeys(labels)) == list(range(1, count + 1))
        profiles = np.array(
            [hourly_counts[row.pu_location_id] / row.trips for row in rows]
        )
        centers = np.array(
            [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        sq_distances = ((profiles[:, None] - centers) ** 2).sum(axis=2)
        actual_sq_distances = [row.squared_distance for row in rows]
        assert actual_sq_distances == pytest.approx(
            sq_distances[np.arange(len(rows)), labels - 1], abs=1e-9
        )
        assert actual_sq_distances == pytest.approx(sq_distances.min(axis=1), abs=1e-9)
        return (
            sum(actual_sq_distances) / ((profiles - profiles.mean(axis=0)) ** 2).sum()
        )

    def test_four_clusters_explain_most_of_the_variance(self, spark, data_sets):
        trips = read_table(spark, data_sets["sf0.1"], "taxi_trips")
        result = jobs.cluster_pickup_zones(spark, data_sets["sf0.1"])
        assert self.assert_settled(result, trips) < 0.3

    @pytest.mark.parametrize("data_set", ["sf0.001", "awkward"])
    def test_cluster_assignments_are_independent_of_partitioning(
        self, spark, data_sets, settings, data_set
    ):
        trips = read_table(spark, data_sets[data_set], "taxi_trips")
        baseline_df = clusters.cluster_pickup_zones(trips)
        self.assert_settled(baseline_df, trips)
        settings({"spark.sql.adaptive.enabled": "false"})
        assert_rows_close(
            clusters.cluster_pickup_zones(trips).collect(), baseline_df.collect()
        )

    def test_raises_if_not_converged(self, spark):
        with pytest.raises(RuntimeError, match="converge"):
            clusters.cluster_pickup_zones(
                make_dataframe(spark, [make_trip()], TRIPS), most_steps=0
            )

    def test_empty_cluster_is_reinitialized(self, spark, data_sets, monkeypatch):
        monkeypatch.setattr(
            clusters, "_starting_centers", lambda *_: np.zeros((1, 4, 24))
        )
        trips = read_table(spark, data_sets["awkward"], "taxi_trips")
        self.assert_settled(clusters.cluster_pickup_zones(trips), trips)

    def test_two_distinct_profiles_produce_two_clusters(self, spark):
        rows = [
            make_trip(f"2023-01-05 0{zone % 2}:00", pulocationid=zone)
            for zone in range(9)
        ]
        trips = make_dataframe(spark, rows, TRIPS)
        self.assert_settled(clusters.cluster_pickup_zones(trips), trips, count=2)
