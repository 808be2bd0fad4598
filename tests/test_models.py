"""Model tests, with accuracy evaluated on held-out data."""

import random
import string
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, isnull, lit, when

from rowgate.models.anomalies import sale_anomaly_scores, score_sales
from rowgate.models.categories import category_imputation, predict_categories
from rowgate.models.matching import (
    generate_candidate_pairs,
    customer_match_model,
    resolve_master_customers,
)
from rowgate.models.rejections import (
    cluster_files,
    file_defect_clusters,
    rejection_risk_model,
    score_rejection_risk,
)
from rowgate.models.trends import daily_volume_model, fit_daily_volume
from rowgate.plans.sales import Q4_START, arrived_before
from rowgate.sources.tables import load
from tests.support import (
    assert_same_rows,
    make_table_df,
    is_valid,
    read_rows,
    sale,
    tuples,
    version,
    write_table,
)


def test_category_accuracy_on_holdout_sales_and_unseen_products(spark, medium_dir):
    result_df = category_imputation(spark, medium_dir)
    predictions = dict(tuples(result_df, "product", "predicted_category"))
    rows = read_rows(medium_dir, "raw_sales")
    labelled_rows = [
        row for row in rows if None not in (row["product"], row["category"])
    ]
    train_products = {
        row["product"] for row in labelled_rows if row["arrived_at"] < Q4_START
    }
    holdout_rows = [row for row in labelled_rows if row["arrived_at"] >= Q4_START]
    unseen_product_rows = [
        row for row in holdout_rows if row["product"] not in train_products
    ]
    for eval_rows, min_accuracy in ((holdout_rows, 0.85), (unseen_product_rows, 0.7)):
        is_correct = [
            predictions[row["product"]] == row["category"] for row in eval_rows
        ]
        assert np.mean(is_correct) >= min_accuracy


def test_predicts_category_for_every_product_without_label_leakage(spark, odd_dir):
    rows = read_rows(odd_dir, "raw_sales")
    is_train = arrived_before(Q4_START)
    unlabelled_counts = Counter(
        row["product"] for row in rows if row["category"] is None
    )
    products = {row["product"] for row in rows} - {None}
    result = tuples(category_imputation(spark, odd_dir))
    assert [row[:2] for row in result] == sorted(
        (name, unlabelled_counts[name]) for name in products
    )
    assert None not in {row[2] for row in result}
    altered_category = when(is_train | isnull("category"), col("category")).otherwise(
        "changed"
    )
    sales_df = load(spark, odd_dir, "raw_sales").withColumn(
        "category", altered_category
    )
    assert tuples(predict_categories(sales_df, is_train)) == result


def test_out_of_vocabulary_product_gets_category_only_with_training_data(spark):
    sales_df = make_table_df(
        spark, "raw_sales", [sale(1), sale(2, product="???", category=None)]
    )
    for is_train, category in ((True, "kitchen"), (False, None)):
        expected = [("???", 1, category), ("Oak Tray", 0, category)]
        assert tuples(predict_categories(sales_df, lit(is_train))) == expected


@pytest.mark.parametrize(
    ("tables", "least_area"), [("medium_dir", 0.55), ("large_dir", 0.62)]
)
def test_rejection_risk_meets_minimum_roc_auc(spark, request, tables, least_area):
    scored_pdf = (
        rejection_risk_model(spark, request.getfixturevalue(tables))
        .toArrow()
        .to_pandas()
    )
    rejected_ranks = scored_pdf.risk.rank()[scored_pdf.rejected]
    valid_count = (~scored_pdf.rejected).sum()
    assert (
        rejected_ranks.mean() - (len(rejected_ranks) + 1) / 2
    ) / valid_count >= least_area


def test_rejection_risk_scores_edge_cases_without_label_leakage(
    spark, odd_dir, tmp_path
):
    rows = read_rows(odd_dir, "raw_sales")
    holdout_rows = [row for row in rows if row["arrived_at"] >= Q4_START]
    scored_df = rejection_risk_model(spark, odd_dir)
    assert scored_df.where(col("risk").between(0, 1)).count() == len(holdout_rows)
    assert scored_df.where("rejected").count() == sum(
        not is_valid(row) for row in holdout_rows
    )
    for row in holdout_rows:
        row["customer_id"] = None
    write_table(tmp_path, "raw_sales", rows)
    all_rejected_df = rejection_risk_model(spark, str(tmp_path))
    assert_same_rows(all_rejected_df.drop("rejected"), scored_df.drop("rejected"))


def test_rejection_risk_falls_back_to_base_rate_without_both_classes(spark):
    sales_df = make_table_df(spark, "raw_sales", [sale(1)]).withColumn(
        "rejected", lit(True)
    )
    assert score_rejection_risk(sales_df, sales_df).first().risk == 1
    assert score_rejection_risk(sales_df.limit(0), sales_df).first().risk == 0


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "large_dir"])
def test_file_clustering_converges_with_low_within_cluster_variance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    features_pdf = (
        file_defect_clusters(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("source_file")
    )
    cluster_ids = features_pdf.pop("cluster_no")
    centroids = features_pdf.groupby(cluster_ids).mean()
    assigned_sq_dist = (
        (features_pdf - centroids.loc[cluster_ids].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((features_pdf.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert set(cluster_ids) <= set(range(5))
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-12).mean() >= 0.98
    assert (
        assigned_sq_dist.sum()
        <= 0.4 * ((features_pdf - features_pdf.mean()) ** 2).to_numpy().sum()
    )


def test_cluster_files_handles_fewer_distinct_points_than_clusters(spark):
    rows = [
        sale(1, None, "-1", source_file="a"),
        sale(2, 1, None, source_file="a", category=None),
    ]
    rows += [sale(3, source_file="b"), sale(4, source_file="c")]
    file_a, file_b, file_c = tuples(
        cluster_files(make_table_df(spark, "raw_sales", rows))
    )
    assert (
        file_a[:5] == ("a", 0.5, 0.5, 0.5, 0.5)
        and file_b[1:] == file_c[1:]
        and file_a[5] != file_b[5]
    )


def fit_volume_model(sales):
    counts = Counter(row["arrived_at"].date() for row in sales)
    days = [
        min(counts) + timedelta(n) for n in range((max(counts) - min(counts)).days + 1)
    ]
    design_matrix = np.array(
        [[n, *(day.weekday() == w for w in range(7))] for n, day in enumerate(days)]
    )
    fitted = (
        design_matrix @ np.linalg.lstsq(design_matrix, [counts[day] for day in days])[0]
    )
    for day, expected in zip(days, fitted.tolist()):
        actual = counts[day]
        status = (
            "low"
            if actual < expected / 2
            else "high" if actual > expected * 2 else "normal"
        )
        yield day, actual, expected, "normal" if expected < 0.5 else status


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_daily_volume_matches_least_squares_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = fit_volume_model(read_rows(data_dir, "raw_sales"))
    assert_same_rows(daily_volume_model(spark, data_dir), expected)


@pytest.mark.parametrize("days", [[1], [1, 1, 5], [1, 2, 9, 9, 9]])
def test_daily_volume_handles_too_few_days_to_fit_trend(spark, days):
    sales = [sale(1, arrived_at=datetime(2025, 3, day)) for day in days]
    assert_same_rows(
        fit_daily_volume(make_table_df(spark, "raw_sales", sales)),
        fit_volume_model(sales),
    )


def test_injected_anomalies_score_highest_with_expected_signal(spark):
    rng = random.Random(4)

    def make_priced_sale(sale_id, customer_id, price, quantity=1, **overrides):
        price = Decimal(price)
        row = sale(
            sale_id, customer_id, price * quantity, unit_price=price, quantity=quantity
        )
        return row | overrides

    rows = [
        make_priced_sale(i, i % 10, rng.randint(20, 24), rng.randint(1, 2))
        for i in range(400)
    ]
    rows += [
        make_priced_sale(i, 50 + i % 5, 9000, product="Piano") for i in range(400, 500)
    ]
    anomalies = {
        "price": make_priced_sale(-1, 100, 2200),
        "quantity": make_priced_sale(-2, 101, 22, 700),
        "payment": make_priced_sale(-3, 102, 22, payment_method="shells"),
        "arithmetic": make_priced_sale(-4, 103, 22, total_amount=Decimal(23)),
        "customer": make_priced_sale(-5, 3, 9000, product="Piano"),
    }
    scored_df = score_sales(
        make_table_df(spark, "raw_sales", rows + list(anomalies.values()))
    )
    top_scored_df = scored_df.orderBy(desc("anomaly_score")).limit(len(anomalies))
    expected = {signal: row["sale_id"] for signal, row in anomalies.items()}
    assert dict(tuples(top_scored_df, "main_signal", "sale_id")) == expected


def test_outlier_ranks_first_when_product_has_single_sale(spark):
    outlier = sale(
        -2, 7, "999999", product="Oak Trya", quantity=-5, unit_price=Decimal(88888)
    )
    rows = [*map(sale, range(300)), outlier, sale(-1, 8, product="Elm Tray")]
    ranked = (
        score_sales(make_table_df(spark, "raw_sales", rows))
        .orderBy(desc("anomaly_score"))
        .take(3)
    )
    assert [row.sale_id for row in ranked[:2]] == [-2, -1] and ranked[
        1
    ].main_signal == "product"
    assert (
        min(
            ranked[0][f"{signal}_surprise"]
            for signal in ("price", "quantity", "arithmetic")
        )
        > 5
    )
    assert ranked[2].anomaly_score < 0.01


def test_every_valid_sale_has_finite_anomaly_score(spark, odd_dir):
    scores = np.array(
        tuples(sale_anomaly_scores(spark, odd_dir), "anomaly_score"), dtype=float
    )
    assert len(scores) == sum(map(is_valid, read_rows(odd_dir, "raw_sales")))
    assert np.isfinite(scores).all() and (scores >= 0).all()


def test_merges_injected_duplicates_but_not_distinct_customers_with_same_name(spark):
    # Synthetic customers with random-letter names; some are duplicated with a data entry error.
    rng = random.Random(5)
    rows = []
    person_by_customer = {}

    def add_customer(person_id, **fields):
        person_by_customer[len(rows)] = person_id
        rows.append(version(len(rows), **fields))

    def sample_location():
        city_id = rng.randrange(60)
        return {"city": f"City {city_id}", "state": f"S{city_id % 12}"}

    for person_id in range(1200):
        name = "".join(rng.choices(string.ascii_lowercase, k=12))
        fields = {"name": name, "email": f"{name}@x.example", **sample_location()}
        add_customer(person_id, **fields)
        if person_id % 4 == 0:
            entry_error = rng.choice(
                [{"name": name[1:]}, {"name": name.upper()}, {"email": None}]
            )
            add_customer(
                person_id,
                **fields
                | entry_error
                | (sample_location() if person_id % 40 == 0 else {}),
            )
        elif person_id % 40 == 1:
            add_customer(
                -person_id,
                name=name,
                email=f"other{person_id}@x.example",
                **sample_location(),
            )
        elif person_id % 40 == 2:
            add_customer(
                -person_id, name=name[::-1], email="none@x.example", **sample_location()
            )

    def get_matching_pairs(label_by_id):
        return {
            (a, b)
            for a in label_by_id
            for b in range(a)
            if label_by_id[a] == label_by_id[b]
        }

    masters_df = resolve_master_customers(
        make_table_df(spark, "customer_versions", rows)
    )
    predicted_pairs = get_matching_pairs(
        dict(tuples(masters_df, "customer_id", "master_id"))
    )
    true_pairs = get_matching_pairs(person_by_customer)
    assert len(predicted_pairs & true_pairs) >= 0.97 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(true_pairs)


def test_pairs_duplicates_when_others_rank_first_in_email_and_name_blocks(spark):
    # Synthetic customers: a relative, a stranger with the same name, and one person at two addresses.
    rows = [
        version(1, name="relative", email="home@x.example"),
        version(2, name="mover", email="other@x.example"),
        version(3, name="mover", email="home@x.example", city="Eastmoor", state="EM"),
        version(4, name="mover", email="home@x.example", city="Westmoor", state="WM"),
    ]
    versions_df = make_table_df(spark, "customer_versions", rows)
    pairs_df = generate_candidate_pairs(
        versions_df.withColumn("name_key", col("name")), versions_df
    )
    assert (3, 4, True) in tuples(pairs_df)


def test_candidate_pairs_are_independent_of_customer_id_order(spark):
    # Synthetic customers with low-cardinality fields, so that many share a blocking key.
    rng, pair_sets = random.Random(6), []
    choices = {
        "name": ["maria lopez", "maria lopes", "mario lopes", "juan"],
        "email": [None, *(f"{n}@x.example" for n in range(12))],
        "city": [None, "Eastmoor", "Westmoor"],
        "state": [None, "EM", "WM"],
    }
    customers = [
        {key: rng.choice(values) for key, values in choices.items()} for _ in range(60)
    ]
    for ids in (list(range(60)), rng.sample(range(60), 60)):
        rows = [
            version(ids[n], date(1960 + n, 1, 1), **customer)
            for n, customer in enumerate(customers)
        ]
        versions_df = make_table_df(spark, "customer_versions", rows)
        pairs = tuples(
            generate_candidate_pairs(
                versions_df.withColumn("name_key", col("name")), versions_df
            )
        )
        pair_sets.append({frozenset((ids.index(a), ids.index(b))) for a, b, _ in pairs})
    emails = [customer["email"] or index for index, customer in enumerate(customers)]
    same_email_pairs = {
        frozenset((a, b)) for a in range(60) for b in range(a) if emails[a] == emails[b]
    }
    assert same_email_pairs <= pair_sets[0] == pair_sets[1]


def test_master_record_uses_latest_valid_values(spark):
    rows = [version(i, name=f"{i} " * 9, city=f"City {i}") for i in range(100, 160)]
    rows += [version(1), version(2, date(2025, 6, 1), name="PERSON 1", email="n/a")]
    rows += [version(2, name="Person 1", email=version(1)["email"])]
    masters_df = resolve_master_customers(
        make_table_df(spark, "customer_versions", rows)
    ).where("member_count > 1")
    expected = (1, 2, "PERSON 1", "person1@shop.example", "Norvale", "NV")
    assert tuples(masters_df.drop("match_probability")) == [
        (1, *expected),
        (2, *expected),
    ]


def test_every_edge_case_customer_has_exactly_one_master(spark, odd_dir):
    masters = customer_match_model(spark, odd_dir).collect()
    customer_ids = {
        row["customer_id"] for row in read_rows(odd_dir, "customer_versions")
    } - {None}
    member_counts = Counter(row.master_id for row in masters)
    assert sorted(row.customer_id for row in masters) == sorted(customer_ids)
    assert all(row.member_count == member_counts[row.master_id] for row in masters)
    assert all(0 <= (row.match_probability or 0) <= 1 for row in masters)


@pytest.mark.parametrize(
    "query",
    [
        category_imputation,
        customer_match_model,
        daily_volume_model,
        file_defect_clusters,
        rejection_risk_model,
        sale_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
