import random
from collections import Counter
from fractions import Fraction

import pytest

from rowgate.llm import mixing, mixing_sql
from rowgate.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from rowgate.llm.mixing import MixConfig, assign_cyclic_weights, mix_documents, plan_mix
from rowgate.llm.queries import source_mix
from rowgate.sources.scratch import materialize
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    with_clashes,
)
from tests.support import assert_same_rows, get_query_plan, run_sql, tuples


def apportion_sequentially(votes, total_seats):
    seats = [0] * len(votes)
    for _ in range(total_seats):
        seats[
            max(range(len(votes)), key=lambda p: Fraction(votes[p], 2 * seats[p] + 1))
        ] += 1
    return seats


def sum_selected_by_source(rows):
    selected_words = Counter()
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size
        selected_words[row.source] += row.taken
    return selected_words


@pytest.fixture
def corpus(spark):
    sources = ["web"] * 6 + ["books"] * 3 + [None]
    rows = [(n, prose(n, 20 + n % 70), None, sources[n % 10]) for n in range(400)]
    return documents(spark, rows)


@pytest.mark.parametrize("broadcast", [True, False])
def test_sainte_lague_matches_sequential_allocation(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    rng = random.Random(0)
    districts = [
        ([53, 24, 23], 7),
        ([5, 5, 5], 4),
        ([9, 1], 0),
        ([1000] + [6] * 40, 100),
    ]
    for _ in range(150):
        votes = [rng.randint(1, rng.choice([3, 900])) for _ in range(rng.randint(1, 9))]
        districts.append((votes, rng.randint(0, 60)))
    rows, expected = [], []
    for district_id, (votes, total_seats) in enumerate(districts):
        rows += [
            (district_id, party, count, total_seats)
            for party, count in enumerate(votes)
        ]
        expected += [
            (district_id, *allocation)
            for allocation in enumerate(apportion_sequentially(votes, total_seats))
        ]
    parties = spark.createDataFrame(
        rows, "district int, party int, votes long, house long"
    )
    actual = tuples(
        allocate_sainte_lague(parties, ["district"], "party"),
        "district",
        "party",
        "seats",
    )
    assert actual == expected and [seats for *_, seats in actual[:6]] == [
        3,
        2,
        2,
        2,
        1,
        1,
    ]


@pytest.mark.parametrize(
    ("total", "targets"), [(100, [10, 40, 50, 0]), (999, [10, 40, 500, 0])]
)
def test_redistributes_excess_until_no_cap_is_exceeded(spark, total, targets):
    rows = [(0, 5.0, 10), (1, 2.0, 40), (2, 1.0, 500), (3, 0.0, 70)]
    shares = allocate_capped_shares(
        spark.createDataFrame(rows, "n int, weight double, cap long"), total
    )
    assert tuples(shares, "n", "target") == list(enumerate(targets))


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "a10", "a2", "￿", "😀", None]
    docs = documents(spark, [(1, "", None, source) for source in sources[::-1] * 2])
    assert dict(assign_cyclic_weights(docs, [5, 2, 1]).collect()) == dict(
        zip(sources, [5, 2, 1] * 3)
    )


def test_shards_meet_targets_in_whole_blocks_regardless_of_query_plan(
    spark, corpus, request
):
    weights = {"web": 1, "books": 2, None: 1}
    config = MixConfig(max_block_words=16, shard_documents=25)
    rows = plan_mix(corpus, weights, config).collect()
    total = sum(row.size for row in rows)
    for source, word_count in sum_selected_by_source(rows).items():
        assert (
            word_count % 16 == 0 and abs(word_count - total * weights[source] / 4) <= 16
        )
    assert 3 < sum(row.taken % row.size > 0 for row in rows) <= 10 + 5 + 2
    request.getfixturevalue("no_broadcast")
    assert tuples(plan_mix(corpus.repartition(5), weights, config)) == tuples(rows)


def test_mix_samples_whole_documents_by_seed(spark, corpus):
    docs = with_clashes(corpus)
    weights = {"web": 1, None: 9}
    first, second = (
        mix_documents(docs, weights, MixConfig(share=0.5, seed=n)) for n in (1, 2)
    )
    assert first.schema.names == docs.schema.names
    assert_extra_columns_preserved(first)
    copy_counts = Counter(tuples(first, *corpus.columns))
    plan_rows = plan_mix(corpus, weights, MixConfig(share=0.5, seed=1)).collect()
    assert copy_counts == +Counter(
        {row[:4]: int(row.taken / row.size + 0.5) for row in plan_rows}
    )
    assert {(row[3], count) for row, count in copy_counts.items()} == {
        ("web", 1),
        (None, 3),
    }
    assert tuples(first, "doc_id") != tuples(second, "doc_id")


def test_mix_plan_includes_every_edge_case_row(spark):
    rows = [(*row, None, "odd") for row in make_edge_case_rows()] + [
        (7, "", None, "silent")
    ]
    rows += [(8, prose(8, 100), None, "copies")] * 40
    mix_plan = plan_mix(
        with_clashes(documents(spark, rows)), {"odd": 1, "silent": 5, "copies": 1}
    )
    actual = mix_plan.collect()
    assert len(actual) == len(rows)
    assert {row.size for row in actual if row.text in (None, "", " \t\r\n ")} == {0}
    targets = {row.source: row.target for row in actual}
    assert sum_selected_by_source(actual) == pytest.approx(targets, rel=0.01)
    assert_extra_columns_preserved(mix_plan, "size", "target", "taken")


@pytest.mark.parametrize("rows", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = documents(spark, rows)
    assert tuples(plan_mix(docs, assign_cyclic_weights(docs, [1])), "taken") == [
        (0,)
    ] * len(rows)


def test_query_meets_reference_sql_targets(spark, small_dir):
    result = source_mix(spark, small_dir)
    expected = run_sql(small_dir, mixing_sql.SOURCE_TARGETS)
    assert_same_rows(result.select(expected.column_names), expected)
    rows = result.collect()
    assert sum_selected_by_source(rows) == pytest.approx(
        {r.source: r.target for r in rows}, rel=0.01
    )


def test_computes_quotas_without_cross_join(spark, monkeypatch, capsys):
    plans = []

    def materialize_spy(df):
        plans.append(get_query_plan(df, capsys))
        return materialize(df)

    monkeypatch.setattr(mixing, "materialize", materialize_spy)
    docs = documents(spark, [(n, prose(n, 10), None, f"s{n % 2}") for n in range(20)])
    plan_mix(docs, {"s0": 2, "s1": 1})
    assert any("Join" in plan for plan in plans)
    assert not any("NestedLoop" in plan or "Cartesian" in plan for plan in plans)
