"""Customer entity resolution using the Fellegi-Sunter model (1969).

Candidate pairs are compared on name, email and place (city and state). Match weights are learned
without labels, by expectation maximization over the agreement pattern counts.
"""

import math
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    grouping_id,
    isnotnull,
    isnull,
    least,
    levenshtein,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    nullif,
    struct,
    when,
    xxhash64,
)

from rowgate.functions.text import spelling_key
from rowgate.operators.components import find_connected_components
from rowgate.operators.joins import materialize_with_stats, spread_join
from rowgate.operators.near_names import (
    generate_deletion_variants,
    filter_by_shared_half,
)
from rowgate.operators.stacking import union_by_name
from rowgate.plans.identity import find_shared_emails
from rowgate.plans.sales import VERSION_ORDER, get_current_versions
from rowgate.sources.scratch import materialize
from rowgate.sources.tables import load

MATCH_THRESHOLD = 0.9

# Agreement levels per field, each with an initial estimate of P(level | match).
# A missing value gives a null level, which contributes no evidence.
INITIAL_M_PROBABILITIES = {
    "name": {"same": 0.5, "close": 0.4, "different": 0.1},
    "email": {"same": 0.7, "different": 0.3},
    "place": {"same": 0.8, "close": 0.1, "different": 0.1},
}
_ITERATIONS = 50
_SMOOTHING = 0.5

# An outcome is a (field, agreement level) tuple. A pattern is a pair's levels in all three fields.
ComparisonOutcome = tuple[str, str]
AgreementPattern = tuple[str | None, str | None, str | None]


def generate_candidate_pairs(customers: DataFrame, versions: DataFrame) -> DataFrame:
    """Pair customers with the same email, the same name, or the same place and a similar name.

    Email blocks have at most ten customers, so all their pairs are generated. Other blocks are
    unbounded. Their members agree on the blocking key, so pairs compare alike unless a value is
    missing, and each member is paired with just one anchor per missing-value pattern. Matches are
    later grouped by transitive closure, and members that agree on more fields are also paired in a
    narrower block. Anchors are chosen by content hash, so results do not depend on id order.
    """
    with_name = customers.filter(isnotnull("name_key"))
    place_cols = ["city", "state"]
    fuzzy_candidates = filter_by_shared_half(
        with_name.dropna(subset=place_cols), "customer_id", "name_key", place_cols
    )
    members = materialize(
        union_by_name(
            _assign_blocks(
                generate_deletion_variants(fuzzy_candidates, "name_key"),
                "variant",
                place_cols,
            ),
            _assign_blocks(with_name, "name_key", [], ["state"], ["city"], place_cols),
        )
    )
    anchor = min_by("customer_id", "content")
    anchors = (
        members.groupBy("block", "missing")
        .agg(anchor.alias("anchor"), F.count("*").alias("members"))
        .groupBy("block")
        .agg(
            collect_list("anchor").alias("partners"), F.sum("members").alias("members")
        )
        .filter(col("members") > 1)
    )
    by_name = spread_join(members, materialize_with_stats(anchors), ["block"], "inner")
    by_email = find_shared_emails(versions).select(
        explode("ids").alias("customer_id"), col("ids").alias("partners"), "email"
    )
    id_cols = "customer_id", "partner"
    return (
        union_by_name(by_name, by_email)
        .withColumn("partner", explode("partners"))
        .filter(col("partner") != col("customer_id"))
        .groupBy(least(*id_cols).alias("a"), greatest(*id_cols).alias("b"))
        .agg(bool_or(isnotnull("email")).alias("same_email"))
    )


def _assign_blocks(
    customers: DataFrame, base_key: str, *extra_keys: list[str]
) -> DataFrame:
    """Assign each customer one block per column list, keyed on ``base_key`` plus those columns."""
    blocks = (
        xxhash64(lit([base_key, *columns]), base_key, *columns)
        for columns in extra_keys
    )
    no_email = ~col("email").contains("@").eqNullSafe(True)
    return customers.select(
        "customer_id",
        explode(array(*blocks)).alias("block"),
        F.hash(no_email, isnull("city"), isnull("state")).alias("missing"),
        xxhash64(*VERSION_ORDER).alias("content"),
    )


def compare_pairs(pairs: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each pair's agreement level for ``name``, ``email`` and ``place``."""
    attributes = struct(
        "name_key", "city", "state", col("email").contains("@").alias("has_email")
    )
    enriched_pairs = pairs
    for side in "ab":
        side_df = customers.select(
            col("customer_id").alias(side), attributes.alias(f"of_{side}")
        )
        enriched_pairs = spread_join(
            enriched_pairs, side_df, [side], "inner", skewed_like=pairs
        )
    a, b = col("of_a"), col("of_b")

    def agreement_level(same: Column, close: Column) -> Column:
        return when(same, "same").when(~same & close, "close").when(~same, "different")

    edit_distance = levenshtein(a["name_key"], b["name_key"], 2)
    same_state = a["state"] == b["state"]
    same_email = when(col("same_email"), True).when(
        a["has_email"] & b["has_email"], False
    )
    same_place = (a["city"] == b["city"]) & coalesce(same_state, lit(True))
    return enriched_pairs.select(
        "a",
        "b",
        agreement_level(edit_distance == 0, edit_distance > 0).alias("name"),
        agreement_level(same_email, lit(False)).alias("email"),
        agreement_level(same_place, same_state).alias("place"),
    )


def count_pairs_by_place(customers: DataFrame) -> dict[str, float]:
    """Count all possible customer pairs by place agreement level, using group sizes."""
    group_size = col("count").cast("double")
    counts = Counter(
        dict(
            customers.dropna(subset=["city", "state"])
            .rollup("state", "city")
            .agg(grouping_id().alias("rolled_up"), F.count("*").alias("count"))
            .groupBy("rolled_up")
            .agg(F.sum(group_size * (group_size - 1) / 2))
            .collect()
        )
    )
    return {
        "same": counts[0],
        "close": counts[1] - counts[0],
        "different": counts[3] - counts[1],
    }


def fit_match_probabilities(
    counts: Mapping[AgreementPattern, int], pairs_by_place: Mapping[str, float]
) -> dict[AgreementPattern, float]:
    """Estimate the match probability of each agreement pattern (at most 48) using EM."""
    total_pairs = max(sum(pairs_by_place.values()), sum(counts.values())) + 1
    match_probs = {
        pattern: 0.9 if pattern.count("same") > 1 else 0.1 for pattern in counts
    }
    for _ in range(_ITERATIONS):
        ratios = _compute_likelihood_ratios(
            counts, match_probs, pairs_by_place, total_pairs
        )
        expected_matches = sum(
            count * match_probs[pattern] for pattern, count in counts.items()
        )
        prior_odds = expected_matches / (total_pairs - expected_matches)
        for pattern in counts:
            odds = prior_odds * math.prod(
                ratios[outcome] for outcome in _outcomes(pattern)
            )
            match_probs[pattern] = odds / (1 + odds)
    return match_probs


def _outcomes(pattern: AgreementPattern) -> list[ComparisonOutcome]:
    return [
        (field, level)
        for field, level in zip(INITIAL_M_PROBABILITIES, pattern)
        if level is not None
    ]


def _compute_likelihood_ratios(
    counts: Mapping[AgreementPattern, int],
    match_probs: Mapping[AgreementPattern, float],
    pairs_by_place: Mapping[str, float],
    total_pairs: float,
) -> dict[ComparisonOutcome, float]:
    """Return the m/u likelihood ratio (match versus chance) for each comparison outcome.

    The u probability is measured over all pairs in which blocking would have detected the
    agreement: pairs in the same place for a close name, and all possible pairs otherwise.
    """
    match_counts = {
        field: Counter(priors) for field, priors in INITIAL_M_PROBABILITIES.items()
    }
    non_match_counts = Counter()
    for pattern, count in counts.items():
        for field, level in _outcomes(pattern):
            match_counts[field][level] += count * match_probs[pattern]
            non_match_counts[field, level] += count * (1 - match_probs[pattern])

    def u_probability(field: str, level: str) -> float:
        if field == "place":
            return (pairs_by_place[level] + _SMOOTHING) / total_pairs
        if level == "different":
            return 1.0
        eligible_pairs = (
            pairs_by_place["same"] + 1
            if (field, level) == ("name", "close")
            else total_pairs
        )
        return min((non_match_counts[field, level] + _SMOOTHING) / eligible_pairs, 1.0)

    return {
        (field, level): count / level_counts.total() / u_probability(field, level)
        for field, level_counts in match_counts.items()
        for level, count in level_counts.items()
    }


def resolve_master_customers(
    versions: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Map each customer id to its master record.

    ``master_id`` is the smallest of the ``member_count`` merged ids, and the master record takes
    the latest valid values among them. ``match_probability`` is that of the id's best candidate.
    """
    customers = materialize(
        get_current_versions(versions.filter(isnotnull("customer_id")))
        .withColumn("name_key", spelling_key("name"))
        .withColumn("name_key", nullif("name_key", lit("")))
    )
    comparisons = materialize(
        compare_pairs(
            materialize(generate_candidate_pairs(customers, versions)), customers
        )
    )
    fields = list(INITIAL_M_PROBABILITIES)
    counts = {
        tuple(row[:-1]): row[-1]
        for row in comparisons.groupBy(*fields).count().collect()
    }
    match_probs = fit_match_probabilities(counts, count_pairs_by_place(customers))

    pattern = array_join(array(*fields), "/", "None")
    keys = lit(["/".join(map(str, levels)) for levels in match_probs]).cast(
        "array<string>"
    )
    lookup = map_from_arrays(
        keys, lit(list(match_probs.values())).cast("array<double>")
    )
    scored = comparisons.select(
        "a", "b", F.round(lookup[pattern], 6).alias("probability")
    )
    edges = scored.filter(col("probability") >= threshold).select("a", "b")
    best_scores = (
        scored.select(explode(array("a", "b")).alias("customer_id"), "probability")
        .groupBy("customer_id")
        .agg(F.max("probability").alias("match_probability"))
    )
    components = find_connected_components(customers, "customer_id", edges)
    members = materialize(components.join(best_scores, "customer_id", "left"))
    return spread_join(
        members, _build_master_records(members), ["group_id"], "inner"
    ).select(
        "customer_id",
        col("group_id").alias("master_id"),
        col("group_size").alias("member_count"),
        "match_probability",
        *(f"master_{column}" for column in ("name", "email", "city", "state")),
    )


def _build_master_records(members: DataFrame) -> DataFrame:
    # City and state use the same ordering so that both come from the same member.
    has_place = isnotnull("city") & isnotnull("state")
    validity_checks = {
        "name": isnotnull("name_key"),
        "email": col("email").contains("@"),
        "city": has_place,
        "state": has_place,
    }
    return members.groupBy("group_id").agg(
        *(
            max_by(column, struct(is_valid, *VERSION_ORDER)).alias(f"master_{column}")
            for column, is_valid in validity_checks.items()
        )
    )


def customer_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify likely duplicate customers and map each id to its master record.

    Returns one row per id. Ids with a match probability of at least 0.9 are merged under the
    smallest id.
    """
    return resolve_master_customers(load(spark, data_dir, "customer_versions"))
