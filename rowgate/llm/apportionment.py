"""Proportional allocation over tables of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rowgate.operators.joins import materialize_with_stats, spread_join
from rowgate.operators.ordered import running_total

_QUOTIENTS_PER_BUCKET = 100_000


def allocate_capped_shares(df: DataFrame, total: float) -> DataFrame:
    """Add ``target``: ``total`` allocated by ``weight``, redistributing any excess over ``cap``.

    If the caps sum to less than ``total``, every row with a positive weight gets its cap.
    """
    weight, cap = col("weight"), col("cap")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        capped_total, uncapped_weight = df.agg(
            F.sum(when(is_capped, cap).otherwise(0)), F.sum(when(~is_capped, weight))
        ).first()
        if not uncapped_weight or (total - capped_total) / uncapped_weight <= scale:
            return df.withColumn("target", least(cap.cast("double"), weight * scale))
        scale = (total - capped_total) / uncapped_weight


def allocate_sainte_lague(
    df: DataFrame, group_cols: Sequence[str], party_col: str
) -> DataFrame:
    """Add ``seats``: each group's ``house`` seats, allocated to the highest Sainte-Laguë quotients.

    A party's quotients are its positive ``votes`` divided by 1, 3, 5 and so on. Ties are broken by
    ``party_col`` in ascending order. Key columns must not be null, and ``house`` must be constant
    within a group.

    The cutoff quotient always lies within half a seat per party of the exact share, so most seats
    are computed in closed form and only about two quotients per party need to be ranked.
    """
    totals_df = df.groupBy(*group_cols).agg(
        F.sum("votes").alias("all_votes"), count("*").alias("rivals")
    )
    vote_share = col("votes") / col("all_votes")
    margin = col("rivals") / 2 + 1
    bounds_df = spread_join(
        df, materialize_with_stats(totals_df), group_cols, "inner"
    ).withColumns(
        {
            "sure": greatest(floor(vote_share * (col("house") - margin) + 0.5), lit(0)),
            "most": floor(vote_share * (col("house") + margin) + 0.5),
        }
    )
    # A party's first row covers all its guaranteed seats; each later row is one contested seat.
    seat = col("seat")
    is_guaranteed = col("seat") == col("sure")
    inverse_quotient = when(is_guaranteed, 0.0).otherwise((2 * seat - 1) / col("votes"))
    candidates_df = bounds_df.withColumn(
        "seat", explode(sequence("sure", "most"))
    ).withColumn("turn", struct(inverse_quotient.alias("inverse_quotient"), party_col))
    bucket = when(is_guaranteed, -1 - pmod(xxhash64(party_col), lit(1024))).otherwise(
        floor(
            col("turn.inverse_quotient") * col("all_votes") / 2 / _QUOTIENTS_PER_BUCKET
        )
    )
    seat_count = when(is_guaranteed, col("sure")).otherwise(1)
    return (
        running_total(candidates_df, group_cols, "turn", bucket, seat_count)
        .filter(col("running_total") <= col("house"))
        .groupBy(*df.columns)
        .agg(F.max("seat").alias("seats"))
    )
