"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import itertools
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from rowgate.operators.joins import spread_join
from rowgate.sources.scratch import materialize, materialize_only


def find_connected_components(
    nodes: DataFrame, key: str, edges: DataFrame, max_task_edges: int = 250_000
) -> DataFrame:
    """Add each node's ``group_id`` (the minimum id in its component) and ``group_size``.

    ``edges`` has two bigint columns of node ids. Each iteration relabels every node with a random
    neighbour's id, shrinking the graph by a constant factor, so even long chains need only a
    logarithmic number of iterations. Once at most ``max_task_edges`` edges remain, a single task
    finishes with union-find.
    """
    members = materialize_only(
        nodes.sparkSession, lambda: _find_component_members(edges, max_task_edges)
    )
    return nodes.join(members.withColumnRenamed("node", key), key, "left").withColumns(
        {
            "group_id": coalesce("group_id", key),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def _find_component_members(edges: DataFrame, max_task_edges: int) -> DataFrame:
    """Return each non-isolated ``node`` with its ``group_id`` and ``group_size``."""
    edges = materialize(_normalize_edges(edges.toDF("a", "b")))
    label_history = []
    for iteration in itertools.count():
        label_history.append(materialize(_label_by_min_hash(edges, iteration)))
        edges = materialize(
            _normalize_edges(_relabel_nodes(edges, ["a", "b"], label_history[-1]))
        )
        if edges.count() <= max_task_edges:
            break
    labels = _label_components_in_task(edges)
    for prev_labels in reversed(label_history):
        labels = materialize(_relabel_nodes(prev_labels, ["name"], labels))

    components = labels.groupBy("name").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return spread_join(labels, components, ["name"], "inner").drop("name")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.where(col("a") != col("b")).distinct()


def _label_by_min_hash(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the id that has the minimum hash among itself and its neighbours."""
    candidates = [
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("name"))
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*candidates).alias("best")
        )
        .groupBy("node")
        .agg(min_by("best.name", "best.hash").alias("name"))
    )


def _relabel_nodes(
    df: DataFrame, columns: Sequence[str], labels: DataFrame
) -> DataFrame:
    relabelled = df
    for column in columns:
        lookup = labels.select(col("node").alias(column), col("name").alias("_new"))
        joined = spread_join(relabelled, lookup, [column], "left", skewed_like=df)
        relabelled = joined.withColumn(column, coalesce("_new", column)).drop("_new")
    return relabelled


def _label_components_in_task(edges: DataFrame) -> DataFrame:
    """Label components with union-find. The contracted graph must be small enough for one task."""

    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
                parent[find_root(a)] = find_root(b)
        yield pd.DataFrame(
            [(node, find_root(node)) for node in parent], columns=["node", "name"]
        )

    return edges.coalesce(1).mapInPandas(union_find, "node long, name long")
