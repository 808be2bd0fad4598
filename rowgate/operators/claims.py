"""Greedy, all-or-nothing allocation of items to claimants in priority order."""

import itertools
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from rowgate.operators.components import find_connected_components
from rowgate.operators.joins import materialize_with_stats, spread_join
from rowgate.sources.scratch import materialize


def find_rejected_claimants(
    claims: DataFrame, max_task_claims: int = 250_000
) -> DataFrame:
    """Return each ``claimant`` that claims an item allocated to an earlier, accepted claimant.

    ``claims`` has distinct rows of ``claimant``, whose sort order sets the priority, and ``item``,
    where null is treated as a regular value. A rejected claimant is allocated no items.

    Each iteration accepts all claimants that rank first for every item they claim, and rejects
    those that conflict with them. The rest form connected components that share no items. These
    are resolved in parallel, each within one task, regardless of conflict chain length. Only
    components with more than ``max_task_claims`` unresolved claims need further iterations.
    """
    rejected = []
    claims = materialize(_filter_contested_claims(claims))
    for iteration in itertools.count(1):
        is_first = col("claimant") == col("first")
        accepted = (
            claims.groupBy("claimant")
            .agg(bool_and(is_first).alias("accepted"))
            .filter("accepted")
            .select(col("claimant").alias("first"))
        )
        conflicts = spread_join(
            claims.filter(~is_first), accepted, ["first"], "left_semi"
        )
        rejected.append(materialize(conflicts.select("claimant").distinct()))
        remaining = spread_join(
            claims.drop("first"), rejected[-1], ["claimant"], "left_anti"
        )
        claims = materialize(_filter_contested_claims(remaining))
        if claims.count() <= max_task_claims:
            single_group = claims.withColumn("group", lit(0))
            return reduce(
                DataFrame.union, rejected, _resolve_claims_in_tasks(single_group)
            )
        # Oversized components may split, but regrouping is expensive, so back off exponentially.
        if iteration.bit_count() == 1:
            grouped = _assign_claim_groups(claims)
            fits_task = col("group_claims") <= max_task_claims
            rejected.append(_resolve_claims_in_tasks(grouped.filter(fits_task)))
            claims = grouped.filter(~fits_task).select(*claims.columns)


def _filter_contested_claims(claims: DataFrame) -> DataFrame:
    """Keep the claims that can affect the result, adding each item's ``first`` claimant.

    An item with one claimant cannot cause a conflict. Items claimed only by the same two
    claimants represent the same conflict, so only one of them is kept.
    """
    claimant_count = col("claimants")
    items = (
        claims.groupBy("item")
        .agg(
            F.min("claimant").alias("first"),
            F.max("claimant").alias("last"),
            count("*").alias("claimants"),
        )
        .filter(claimant_count > 1)
        .groupBy("first", "last", when(claimant_count > 2, struct("item")))
        .agg(F.min("item").alias("item"))
    )
    return spread_join(
        claims, items.select("item", "first"), ["item"], "inner", null_safe=True
    )


def _assign_claim_groups(claims: DataFrame) -> DataFrame:
    """Add each claim's connected component (``group``) and its claim count (``group_claims``)."""
    # Hash collisions are harmless: the two claimants' components are just resolved together.
    claims = claims.withColumn("node", xxhash64("claimant"))
    nodes = claims.groupBy("node").count()
    edges = claims.select("node", xxhash64("first"))
    groups = materialize(find_connected_components(nodes, "node", edges))
    sizes = groups.groupBy("group_id").agg(F.sum("count").alias("group_claims"))
    node_groups = spread_join(
        groups, materialize_with_stats(sizes), ["group_id"], "inner"
    ).select("node", col("group_id").alias("group"), "group_claims")
    return materialize(
        spread_join(claims, materialize_with_stats(node_groups), ["node"], "inner")
    )


def _resolve_claims_in_tasks(claims: DataFrame) -> DataFrame:
    """Return the rejected claimants of each ``group``, which must be small enough for one task."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_group, allocated = None, set()
        for batch in batches:
            rejected_mask = []
            for group, items in zip(
                batch["group"].to_pylist(), batch["items"].to_pylist()
            ):
                if group != current_group:
                    current_group, allocated = group, set()
                rejected_mask.append(not allocated.isdisjoint(items))
                if not rejected_mask[-1]:
                    allocated.update(items)
            yield batch.select(["claimant"]).filter(pa.array(rejected_mask, pa.bool_()))

    return (
        claims.repartition("group")
        .groupBy("group", "claimant")
        .agg(collect_list(struct("item"))["item"].alias("items"))
        .sortWithinPartitions("group", "claimant")
        .mapInArrow(resolve_partition, claims.select("claimant").schema)
    )
