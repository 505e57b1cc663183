"""PageRank over zones: the long-run cab distribution if each ride starts where the last one ended.

Flow shares are proportional to the ``visits`` that solve ``visits = 1 + damping * inflow``. This
formulation needs no separate terms for teleportation or dangling nodes (zones without pickups),
and the maximum change in an iteration bounds the relative error of every zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, isnotnull, lit, when

from martwright.operators.joins import can_broadcast, join_dimension
from martwright.storage.scratch import materialize, temporary_tables

DAMPING = 0.85
TOLERANCE = 1e-6
MAX_ITERATIONS = 600

# Number of iterations run as one query plan before materializing and checking for convergence.
_CHECKPOINT_INTERVAL = 6


def zone_flow_rank(
    trips: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    most_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each zone's pickup count, drop-off count and long-run ``flow_share``.

    A cab follows a random outgoing trip with probability ``damping`` and otherwise teleports to a
    random zone. Trips are scanned once to build the transition probabilities used by every
    iteration. Raises ``RuntimeError`` if the shares have not converged after ``most_steps``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    edges = (
        trips.select("pulocationid", "dolocationid")
        .toDF("origin", "destination")
        .dropna()
    )
    with temporary_tables():
        routes = materialize(edges.groupBy("origin", "destination").count(), "routes")
        zones = materialize(_count_zone_trips(routes), "zones")
        transitions = materialize(_build_transitions(routes, zones), "moves")
        # Every iteration has one row per zone, so a single broadcast size check is enough.
        use_broadcast = can_broadcast(zones)
        zones = zones.withColumn("visits", lit(1 / (1 - damping)))
        for _ in range(0, most_steps, _CHECKPOINT_INTERVAL):
            for _ in range(_CHECKPOINT_INTERVAL):
                zones = _pagerank_step(transitions, zones, damping, use_broadcast)
            zones = materialize(zones, "zone-visits")
            teleport_mass = col("visits") * when(
                col("pickups") > 0, 1 - damping
            ).otherwise(1)
            max_change, total_visits, mean_teleport_mass = zones.agg(
                F.max("change"), F.sum("visits"), avg(teleport_mass)
            ).first()
            if max_change is None or max_change <= tolerance:
                share = (col("visits") / lit(total_visits)).alias("flow_share")
                ranked = zones.select("zone_id", "pickups", "dropoffs", share)
                return materialize(ranked, "flow-shares", outlive_block=True)
            # The solution's mean teleport mass is 1. Rescaling removes the slowest-decaying error.
            zones = zones.withColumn("visits", col("visits") / mean_teleport_mass)
    raise RuntimeError(f"the flow shares did not converge in {most_steps} steps")


def _count_zone_trips(routes: DataFrame) -> DataFrame:
    unpivot_expr = (
        "stack(2, origin, count, 0L, destination, 0L, count) as (zone_id, out, back)"
    )
    return (
        routes.selectExpr(unpivot_expr)
        .groupBy("zone_id")
        .agg(F.sum("out").alias("pickups"), F.sum("back").alias("dropoffs"))
    )


def _build_transitions(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each route's transition probability as ``share``.

    Each zone also gets a zero-weight self-loop that carries its trip counts between iterations.
    """
    origins = zones.withColumnRenamed("zone_id", "origin")
    transitions = join_dimension(routes, origins, "origin", "inner").select(
        "origin", "destination", (col("count") / col("pickups")).alias("share")
    )
    self_loops = origins.withColumns({"destination": col("origin"), "share": lit(0.0)})
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _pagerank_step(
    transitions: DataFrame, zones: DataFrame, damping: float, use_broadcast: bool
) -> DataFrame:
    """Propagate each zone's visits along its routes, summing inflows before the shuffle."""
    origins = zones.select(col("zone_id").alias("origin"), "visits")
    visits = 1 + damping * F.sum(col("visits") * col("share"))
    previous_visits = F.max(when(isnotnull("pickups"), col("visits")))
    return (
        transitions.join(broadcast(origins) if use_broadcast else origins, "origin")
        .groupBy(col("destination").alias("zone_id"))
        .agg(
            F.max("pickups").alias("pickups"),
            F.max("dropoffs").alias("dropoffs"),
            visits.alias("visits"),
            F.abs(visits - previous_visits).alias("change"),
        )
    )
