"""Check distributed algorithms against brute-force implementations on every execution path."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from rowgate.operators.claims import find_rejected_claimants
from rowgate.operators.clipping import compute_sigma_clip_limits
from rowgate.operators.components import find_connected_components
from rowgate.operators.id_sets import find_missing_ranges
from rowgate.operators.near_names import count_near_matches
from rowgate.operators.ordered import exact_quantiles
from rowgate.plans.customers_sql import CURRENT_CUSTOMERS
from rowgate.plans.deliveries import replay_gated_files, replay_publishing
from rowgate.plans.identity import build_identity_groups, similar_customers
from rowgate.plans.profiles import clipped_price_limits
from tests.support import (
    assert_same_rows,
    make_table_df,
    is_valid,
    read_rows,
    run_sql,
    sale,
    tuples,
    version,
)

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["medium_dir", "odd_dir", "empty_dir"]
)
fast_settings = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def within_one_edit(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) <= 1
    positions = range(len(longer)) if len(longer) == len(shorter) + 1 else ()
    return any(longer[:i] + longer[i + 1 :] == shorter for i in positions)


def find_fuzzy_matches(records):
    for block in group_rows(records, lambda record: record[1]).values():
        for key, _, name in block:
            matches = [
                k for k, _, other in block if k != key and within_one_edit(name, other)
            ]
            if matches:
                yield key, len(matches), min(matches)


def clipped(product, prices):
    values, iterations = [Fraction(price) for price in prices], 0
    while True:
        mean = sum(values) / len(values)
        variance = sum((price - mean) ** 2 for price in values) / max(
            len(values) - 1, 1
        )
        inliers = [price for price in values if (price - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(values):
            outlier_count = len(prices) - len(values)
            return (
                product,
                len(values),
                outlier_count,
                iterations,
                min(values),
                max(values),
                float(mean),
            )
        values, iterations = inliers, iterations + 1


def replay_sales_files(sales):
    files = group_rows(sales, lambda row: row["source_file"])
    published_ids = set()
    for name in sorted(
        files, key=lambda name: (min(r["arrived_at"] for r in files[name]), name)
    ):
        id_counts = Counter(row["sale_id"] for row in files[name] if is_valid(row))
        duplicates = sum(n > 1 for n in id_counts.values())
        conflicts = len(published_ids & id_counts.keys())
        rejection_rate = (len(files[name]) - id_counts.total()) * 100 / len(files[name])
        status = (
            "CRITICAL"
            if rejection_rate > 30
            else "WARNING" if rejection_rate > 5 else "SUCCESS"
        )
        published = rejection_rate <= 30 and not (duplicates or conflicts)
        if published:
            published_ids |= id_counts.keys()
        yield name, duplicates, conflicts, rejection_rate, (
            "FAILED" if duplicates or conflicts else status
        ), published


@parametrize_datasets
def test_similar_customers(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    customers = [
        (
            row["customer_id"],
            (row["city"], row["state"]),
            row["name"].strip(" ").lower(),
        )
        for row in run_sql(data_dir, CURRENT_CUSTOMERS).to_pylist()
        if None not in (row["customer_id"], row["city"], row["state"], row["name"])
    ]
    expected = find_fuzzy_matches([customer for customer in customers if customer[2]])
    assert_same_rows(similar_customers(spark, data_dir), expected)


def test_near_matches_with_dense_blocks_and_long_names(spark):
    rng = random.Random(1)
    alphabet = "ab\N{GRINNING FACE}"
    names = ["".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(300)]
    names += ["x" * 90 + suffix for suffix in ("", "x", "y", "yz", "zy")] + [
        "same"
    ] * 150
    records = [
        (key, key % 2 * (len(name) < 9), name) for key, name in enumerate(names, -5)
    ]
    df = spark.createDataFrame(records, "key long, place int, name string")
    assert_same_rows(
        count_near_matches(df, "key", "name", ["place"]), find_fuzzy_matches(records)
    )


@parametrize_datasets
def test_clipped_price_limits(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sales = filter(is_valid, read_rows(data_dir, "raw_sales"))
    priced_sales = [
        row for row in sales if None not in (row["product"], row["unit_price"])
    ]
    expected = [
        clipped(product, [row["unit_price"] for row in rows])
        for product, rows in group_rows(
            priced_sales, lambda row: row["product"]
        ).items()
    ]
    assert_same_rows(clipped_price_limits(spark, data_dir), expected)


@pytest.mark.parametrize("task_values", [2, 1000])
def test_sigma_clipping_is_exact_on_task_local_and_distributed_paths(
    spark, task_values
):
    prices = {
        "exactly three deviations": ["0.10"] * 17 + ["0.09", "0.11"],
        "one error hides another": ["10.00"] * 30
        + ["10.10"] * 30
        + ["14.00", "900.00", "-90000"],
        "huge": ["-9999999999999999.99"] * 20
        + ["-9999999999999999.98", "9999999999999999.99"],
        "single": ["1.00"],
    }
    rows = [
        (product, Decimal(price))
        for product, values in prices.items()
        for price in values
    ]
    df = spark.createDataFrame(rows, "product string, price decimal(18,2)")
    limits_df = compute_sigma_clip_limits(
        df, "product", "price", task_values=task_values
    )
    assert_same_rows(limits_df, itertools.starmap(clipped, prices.items()))


@parametrize_datasets
def test_replay_gated_files(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = replay_sales_files(read_rows(data_dir, "raw_sales"))
    assert_same_rows(replay_gated_files(spark, data_dir), expected)


def test_replay_handles_long_chain_of_overlapping_files(spark):
    start = datetime(2025, 1, 1)
    sales = [
        sale(day + offset, source_file=f"{day}.csv", arrived_at=start + timedelta(day))
        for day in range(300)
        for offset in (0, 1)
    ]
    assert_same_rows(
        replay_publishing(make_table_df(spark, "raw_sales", sales)),
        replay_sales_files(sales),
    )


@pytest.mark.parametrize("task_claims", [0, 6, 1000])
def test_conflicts_are_resolved_in_claimant_order(spark, task_claims):
    rng = random.Random(2)
    claims = {
        claimant: rng.sample([None, *range(90)], rng.randint(1, 3))
        for claimant in range(70)
    }
    claimed_items, expected = set(), []
    for claimant, items in claims.items():
        if claimed_items.isdisjoint(items):
            claimed_items.update(items)
        else:
            expected.append((claimant,))
    rows = [(claimant, item) for claimant, items in claims.items() for item in items]
    claims_df = spark.createDataFrame(rows, "claimant int, item long")
    assert tuples(find_rejected_claimants(claims_df, task_claims)) == expected


def test_job_count_does_not_scale_with_conflict_chain_length(spark):
    job_ids = []
    for length in (10, 160):
        claimants = [
            chain * 1000 + position for chain in range(50) for position in range(length)
        ]
        rows = [
            (claimant, claimant + offset) for claimant in claimants for offset in (0, 1)
        ]
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"chains of {length}")
        rejected_df = find_rejected_claimants(
            spark.createDataFrame(rows, "claimant int, item long"), 400
        )
        assert tuples(rejected_df) == [
            (claimant,) for claimant in claimants if claimant % 2
        ]
        job_ids.append(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"chains of {length}")
        )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(job_ids[1]) <= 1.5 * len(job_ids[0])


@pytest.mark.parametrize("task_links", [0, 1000])
def test_connected_components_of_chains_stars_and_isolated_nodes(spark, task_links):
    ids = random.Random(3).sample(range(2**62, 2**62 + 1000), 200)
    chain = ids[:80]
    star = ids[80:180]
    pair = ids[180:182]
    isolated = ids[182:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
    ]
    components_df = find_connected_components(
        spark.createDataFrame(zip(ids), "id long"),
        "id",
        spark.createDataFrame(edges, "a long, b long"),
        task_links,
    )
    expected = [chain, star, pair, *zip(isolated)]
    assert_same_rows(
        components_df,
        [(node, min(nodes), len(nodes)) for nodes in expected for node in nodes],
    )


def test_email_shared_by_eleven_customers_is_treated_as_placeholder(spark):
    emails = ["ten@x.example"] * 10 + ["eleven@x.example"] * 11
    versions = [version(key, email=email) for key, email in enumerate(emails)]
    groups_df = build_identity_groups(
        make_table_df(spark, "customer_versions", versions * 2)
    )
    assert tuples(groups_df) == [(i, 0, 10) if i < 10 else (i, i, 1) for i in range(21)]


@fast_settings
@given(st.lists(st.integers(-200, 200) | st.integers(-(2**63), 2**63 - 1)))
@example([*range(-130, 130), *range(131, 400), 2**63 - 2, 2**63 - 1, -(2**63)])
@example([2**bits + offset for bits in (16, 32, 48) for offset in (-3, -1, 0, 2)])
def test_missing_ranges(spark, ids):
    df = spark.createDataFrame(pa.table({"id": pa.array([*ids, None], pa.int64())}))
    gaps = [(a + 1, b - 1) for a, b in itertools.pairwise(sorted(ids)) if b - a > 1]
    assert tuples(find_missing_ranges(df, "id")) == gaps


@fast_settings
@given(st.dictionaries(st.integers(-(10**6), 10**6), st.integers(1, 50), min_size=1))
def test_exact_quantiles(spark, counts):
    keys = pa.nulls(len(counts), pa.int32())
    columns = {"key": keys, "x": list(counts), "n": list(counts.values())}
    levels = {"low": Fraction(1, 1000), "middle": Fraction(1, 2), "top": Fraction(1)}
    values = sorted(Counter(counts).elements())
    expected = (values[math.ceil(level * len(values)) - 1] for level in levels.values())
    quantiles_df = exact_quantiles(
        spark.createDataFrame(pa.table(columns)), ["key"], "x", "n", levels
    )
    assert tuples(quantiles_df) == [(None, len(values), *expected)]
