"""Sensor similarity within a site, based on temperature correlation or shared alert minutes."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    sha2,
    sort_array,
    unix_seconds,
)

from dewline.functions.times import DAY, MINUTE, period_number, period_start
from dewline.operators.readings import has_sensor_and_event_time, compute_minute_means
from dewline.scaling.components import find_connected_components
from dewline.scaling.joins import join_lookup
from dewline.scaling.moments import compute_correlations, merge_moments, pair_moments
from dewline.scaling.ranks import get_top_n_per_group
from dewline.scaling.tiles import (
    SENSORS_PER_BLOCK,
    DAYS_PER_CHUNK,
    TileSummary,
    compare_sensor_pairs,
)
from dewline.schemas import SENSOR_KEYS
from dewline.sources.workspace import materialize

# Correlations that are equal when rounded to this many decimal places rank as ties.
_RANK_DECIMALS = 9


def find_correlated_peers(
    readings: DataFrame,
    top: int = 3,
    min_minutes: int = 10,
    block_sensors: int = SENSORS_PER_BLOCK,
    slab_days: int = DAYS_PER_CHUNK,
) -> DataFrame:
    """Return each sensor's most correlated peers within its site, using the minutes in which both have a mean."""
    candidates = compare_sensor_pairs(
        compute_minute_means(readings).withColumnRenamed("t_avg", "value"),
        pair_moments,
        merge_moments,
        partial(_rank_block_peers, top=top, min_minutes=min_minutes),
        "sensor_id BIGINT, peer_id BIGINT, minutes BIGINT, correlation DOUBLE, rounded DOUBLE",
        block_sensors,
        slab_days,
    )
    top_peers = get_top_n_per_group(
        candidates, SENSOR_KEYS, [desc("rounded"), asc("peer_id")], top
    )
    return top_peers.select(*SENSOR_KEYS, "place", "peer_id", "minutes", "correlation")


def find_co_alerting_groups(
    reading_alerts: DataFrame,
    min_shared: int = 2,
    one_in: int = 10,
    block_sensors: int = SENSORS_PER_BLOCK,
    slab_days: int = DAYS_PER_CHUNK,
) -> DataFrame:
    """Return each alerting sensor's group id (the smallest sensor id in the group) and group size.

    Groups are connected components. Two sensors have an edge if they share at least ``min_shared`` alert minutes
    and the Jaccard index of their alert minutes is at least 1 / ``one_in``. Sensors with identical alert minutes
    are compared through one representative, and those with too few minutes to form an edge are not compared.
    """
    alerts = reading_alerts.where(has_sensor_and_event_time())
    alert_minutes = materialize(
        alerts.select(
            *SENSOR_KEYS, period_start("event_time", MINUTE).alias("minute_start")
        ).distinct()
    )
    sensors = materialize(_summarise_alert_minutes(alert_minutes))
    candidates = sensors.where(col("minutes") >= min_shared)
    representatives = candidates.groupBy("site", "digest").agg(
        F.min("sensor_id").alias("parent")
    )
    sensor_parents = join_lookup(candidates, representatives, ["site", "digest"])

    minute_counts = sensor_parents.where("sensor_id = parent").select(
        *SENSOR_KEYS, col("minutes").cast("double").alias("value")
    )
    find_edges = partial(_find_spanning_edges, min_shared=min_shared, one_in=one_in)
    representative_minutes = join_lookup(alert_minutes, minute_counts, SENSOR_KEYS)
    spanning_edges = compare_sensor_pairs(
        representative_minutes,
        _compute_overlaps,
        _merge_overlaps,
        find_edges,
        "node INT, parent INT",
        block_sensors,
        slab_days,
    )
    edges = spanning_edges.unionByName(
        sensor_parents.select("site", col("sensor_id").alias("node"), "parent")
    )
    components = find_connected_components(
        materialize(edges.where("parent < node").distinct()), "site"
    )

    members = sensors.join(
        components.withColumnRenamed("node", "sensor_id"), list(SENSOR_KEYS), "left"
    )
    members = members.select(
        *SENSOR_KEYS, coalesce("parent", "sensor_id").alias("group_id")
    )
    group_sizes = components.groupBy("site", col("parent").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    groups = join_lookup(members, group_sizes, ["site", "group_id"], "left").fillna(
        {"group_size": 1}
    )
    return groups.select(*SENSOR_KEYS, "group_id", "group_size")


def _rank_block_peers(summary: TileSummary, top: int, min_minutes: int) -> pd.DataFrame:
    """For each sensor in either block, return its ``top`` most correlated peers in the other block."""
    left, right, moments = summary
    minutes, correlation = compute_correlations(moments)
    correlation[minutes < min_minutes] = np.nan
    if np.array_equal(left, right):
        np.fill_diagonal(correlation, np.nan)
        return _select_top_peers(
            left, right, minutes, (correlation + correlation.T) / 2, top
        )
    sides = (
        (left, right, minutes, correlation),
        (right, left, minutes.T, correlation.T),
    )
    return pd.concat([_select_top_peers(*side, top) for side in sides])


def _select_top_peers(
    sensor_ids: np.ndarray,
    peer_ids: np.ndarray,
    minutes: np.ndarray,
    correlation: np.ndarray,
    top: int,
) -> pd.DataFrame:
    rounded = correlation.round(_RANK_DECIMALS)
    top_indices = np.argsort(-rounded, axis=1, kind="stable")[:, :top]
    rows = np.repeat(np.arange(len(sensor_ids)), top_indices.shape[1])
    columns = top_indices.ravel()
    top_peers = {
        "sensor_id": sensor_ids[rows],
        "peer_id": peer_ids[columns],
        "minutes": minutes[rows, columns].astype(np.int64),
        "correlation": correlation[rows, columns],
        "rounded": rounded[rows, columns],
    }
    return pd.DataFrame(top_peers).dropna()


def _summarise_alert_minutes(alert_minutes: DataFrame) -> DataFrame:
    """Count each sensor's alert ``minutes`` and hash them into a ``digest``, first per day and then across days."""

    def hash_values(column: Column) -> Column:
        return sha2(
            concat_ws(",", sort_array(collect_list(column.cast("string")))), 256
        ).alias("digest")

    by_day = alert_minutes.groupBy(*SENSOR_KEYS, period_number("minute_start", DAY))
    daily_digests = by_day.agg(
        count("*").alias("minutes"), hash_values(unix_seconds("minute_start"))
    )
    return daily_digests.groupBy(*SENSOR_KEYS).agg(
        F.sum("minutes").alias("minutes"), hash_values(col("digest"))
    )


def _compute_overlaps(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each pair's shared and summed minute counts. Input values hold each sensor's total alert minutes."""
    intersection = (
        np.isfinite(left).astype(np.float32) @ np.isfinite(right).astype(np.float32).T
    )
    return np.array(
        [intersection, np.nanmax(left, axis=1)[:, None] + np.nanmax(right, axis=1)],
        np.int32,
    )


def _merge_overlaps(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.array([one[0] + other[0], np.maximum(one[1], other[1])])


def _find_spanning_edges(
    summary: TileSummary, min_shared: int, one_in: int
) -> pd.DataFrame:
    """Map each sensor to the smallest sensor id in its connected component within the two blocks."""
    left, right, (intersection, size_sum) = summary
    sensor_ids = np.union1d(left, right)
    adjacency = np.zeros((len(sensor_ids), len(sensor_ids)), dtype=bool)
    pair_indices = np.ix_(
        np.searchsorted(sensor_ids, left), np.searchsorted(sensor_ids, right)
    )
    adjacency[pair_indices] = (intersection >= min_shared) & (
        one_in * intersection >= size_sum - intersection
    )
    adjacency |= adjacency.T

    roots = np.full(len(sensor_ids), -1)
    for root in range(len(sensor_ids)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return pd.DataFrame({"node": sensor_ids, "parent": sensor_ids[roots]})
