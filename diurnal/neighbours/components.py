"""Connected components of the station graph, computed per month.

The graph is contracted until it is small enough to solve locally: each station merges into the station with the
lowest hash among itself and its neighbours. Each round removes a roughly constant fraction of the stations, so even
a long chain needs only logarithmically many rounds (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions", 2018).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
)

from diurnal.lookup import Lookup
from diurnal.neighbours.tiles import build_spanning_forest
from diurnal.scratch import spill
from diurnal.weather import PROFILE_KEY

# At or below this edge count, the remaining graph is solved in memory with one task per month.
LOCAL_EDGE_THRESHOLD = 1_000_000


def connected_components(
    edges: DataFrame, local_edge_threshold: int = LOCAL_EDGE_THRESHOLD
) -> DataFrame:
    """Compute `month, station_id, component` labels from `month, station_id, other_id` edges.

    Each component is labelled with one of its station ids. A station missing from the output belongs to the
    component labelled with its own id.
    """
    edges = spill(edges)
    merge_maps = []
    while edges.count() > local_edge_threshold:
        merge_maps.append(_choose_merges(edges, seed=len(merge_maps)))
        edges = spill(_contract_edges(edges, merge_maps[-1]))
    labels = edges.groupBy("month").applyInArrow(
        _solve_components_locally, "month int, station_id string, component string"
    )
    for merge_map in reversed(merge_maps):
        contracted_labels = Lookup.of(
            labels.withColumnRenamed("station_id", "merged_id"), ("month", "merged_id")
        )
        labelled = contracted_labels.attach(merge_map.frame, "left")
        labels = spill(
            labelled.select(
                *PROFILE_KEY, coalesce("component", "merged_id").alias("component")
            )
        )
    return labels


def _choose_merges(edges: DataFrame, seed: int) -> Lookup:
    """Return the merge target (`merged_id`) and `degree` of each station that has an edge."""
    endpoints = ("station_id", "other_id")
    min_hash_endpoint = least(
        *(
            expr(f"struct(xxhash64({seed}, {endpoint}) AS drawn, {endpoint} AS id)")
            for endpoint in endpoints
        )
    )
    candidates = edges.select(
        "month",
        min_hash_endpoint.alias("offer"),
        explode(array(*endpoints)).alias("end"),
    )
    merge_targets = candidates.groupBy("month", col("end").alias("station_id")).agg(
        F.min("offer")["id"].alias("merged_id"), count("*").alias("degree")
    )
    return Lookup.of(merge_targets, PROFILE_KEY, demand="degree")


def _contract_edges(edges: DataFrame, merge_map: Lookup) -> DataFrame:
    """Map both endpoints to their merge targets, then drop self-loops and duplicate edges."""

    def relabel_and_swap_endpoints(df: DataFrame) -> DataFrame:
        return (
            merge_map.attach(df)
            .select("month", "other_id", "merged_id")
            .toDF("month", "station_id", "other_id")
        )

    relabelled = relabel_and_swap_endpoints(relabel_and_swap_endpoints(edges)).where(
        "station_id != other_id"
    )
    ordered = relabelled.select(
        "month", least("station_id", "other_id"), greatest("station_id", "other_id")
    )
    return ordered.toDF("month", "station_id", "other_id").distinct()


def _solve_components_locally(edges: pa.Table) -> pa.Table:
    edge_indices = np.arange(edges.num_rows)
    stations, roots = build_spanning_forest(
        edges["station_id"], edges["other_id"], edge_indices, edge_indices
    )
    return pa.table(
        {
            "month": pa.repeat(edges["month"][0], len(stations)),
            "station_id": stations,
            "component": roots,
        }
    )
