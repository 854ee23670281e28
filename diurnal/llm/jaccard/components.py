"""Connected components by hooking and pointer jumping (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for
Connected Components", 2019). No step collects all members of a component or all edges of a document.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least

from diurnal.llm.batches import limit_partitions
from diurnal.lookup import Lookup
from diurnal.scratch import spill


def connected_components(pairs: DataFrame, n_documents: int) -> DataFrame:
    """Map each document to the smallest id in its component. Input and output both have columns `doc_id, other_id`.

    The document with the smallest id has no row of its own. `n_documents` is only used to size the partitions.
    """
    endpoints = greatest("doc_id", "other_id").alias("high"), least(
        "doc_id", "other_id"
    ).alias("low")
    edges = spill(
        limit_partitions(
            pairs.select(*endpoints).where("high != low").distinct(), n_documents
        )
    )
    while (parents := _find_parents(edges, n_documents)).stats["n_unsettled"]:
        # Each document keeps the edge to its smallest neighbour and reassigns its other edges to that neighbour.
        hooked = parents.attach(edges.withColumnRenamed("high", "end"))
        hooked = hooked.selectExpr(
            "if(low = parent, end, low) AS high", "parent AS end"
        )
        jumped = parents.attach(hooked, "left").selectExpr(
            "high", "coalesce(parent, end) AS low"
        )
        edges = spill(limit_partitions(jumped.distinct(), n_documents))
    return edges.toDF("doc_id", "other_id")


def _find_parents(edges: DataFrame, n_documents: int) -> Lookup:
    """Find the smallest neighbour of each vertex (`end`) that has a smaller one.

    A vertex has converged once it has no other edge. `n_unsettled` counts those that have not.
    """
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (end, smaller)")
    vertices = endpoints.groupBy("end").agg(
        F.min("smaller").alias("parent"), count("*").alias("degree")
    )
    children = limit_partitions(vertices.where("parent IS NOT NULL"), n_documents)
    return Lookup.of(children, ["end"], n_unsettled=expr("count_if(degree > 1)"))
