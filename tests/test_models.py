"""Tests that validate model output against held-out data or brute-force reference solutions."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarn import jobs
from tarn.errors import ConvergenceError
from tarn.jobs.clicks.equivalent_sql import TIMED_CLICKS
from tarn.models import linear
from tarn.models.clusters import cluster_points, fill_empty_clusters
from tarn.sources.files import create_dataframe
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql
from tests.inputs import time_at, make_edge_case_datasets, make_click


def make_trip(trip_id, month, miles, minutes, fare):
    return {
        "trip_id": trip_id,
        "file_month": month,
        "ratecodeid": 1.0,
        "tpep_pickup_datetime": time_at(),
        "tpep_dropoff_datetime": time_at(minutes=minutes),
        "trip_distance": miles,
        "fare_amount": fare,
    }


def test_tariff_fit_matches_least_squares_or_is_null_when_singular(spark, data_of):
    rng = np.random.default_rng(0)
    miles = rng.uniform(1, 9, 40)
    minutes = rng.integers(4, 200, 40) / 4
    fares = 2.5 + 2 * miles + 0.3 * minutes + rng.normal(0, 1, 40)
    rows = [("free", *values) for values in zip(miles, minutes, fares)]
    rows += [
        ("free", 1.0, 181, 5.0),
        ("free", float("nan"), 1, 5.0),
        ("free", 1.0, 1, 0.0),
    ]
    rows += [("tied", n / 10, n * 3, 5.0 + n % 7) for n in range(1, 31)]
    rows += [("same", 0.1, n, 5.0) for n in range(1, 31)] + [("few", 1.0, 1, 1.0)] * 29
    data_dir = data_of(taxi_trips=[make_trip(i, *row) for i, row in enumerate(rows)])
    coefficients, (sum_squared_errors,), *_ = np.linalg.lstsq(
        np.c_[np.ones(40), miles, minutes], fares
    )
    expected = [
        ("free", 40, *coefficients.tolist(), float(sum_squared_errors / 40) ** 0.5)
    ]
    expected += [(month, 30, None, None, None, None) for month in ("tied", "same")]
    assert_same_rows(jobs.fare_tariff_fit(spark, data_dir), expected)


def test_duration_model_mae_is_at_most_half_of_median_baseline(
    spark, medium_data, warehouse
):
    predictions = dict(
        jobs.trip_duration_model(spark, medium_data, warehouse).collect()
    )
    trips_pdf = run_sql(
        medium_data,
        """SELECT trip_id, file_month < '2022-03' AS is_past,
                  epoch(tpep_dropoff_datetime - tpep_pickup_datetime) / 60 AS taken
           FROM taxi_trips""",
    ).to_pandas()
    assert predictions.keys() == set(trips_pdf.trip_id[~trips_pdf.is_past])
    assert all(0 < minutes < 181 for minutes in predictions.values())
    valid_pdf = trips_pdf[trips_pdf.taken.between(1, 180)]
    holdout_pdf = valid_pdf[~valid_pdf.is_past]
    mae = (holdout_pdf.taken - holdout_pdf.trip_id.map(predictions)).abs().mean()
    baseline_mae = (
        (holdout_pdf.taken - valid_pdf.taken[valid_pdf.is_past].median()).abs().mean()
    )
    assert mae <= baseline_mae / 2
    metrics_df = warehouse.table("taxi.duration_model_quality").read()
    assert_same_rows(
        metrics_df,
        [(len(holdout_pdf), float(mae), float(baseline_mae))],
        tolerance=1e-3,
    )


def test_purchase_model_auc_beats_random_baseline(spark, medium_data, warehouse):
    rows = jobs.click_purchase_model(spark, medium_data, warehouse).collect()
    predictions = {(user, day): probability for user, day, probability in rows}
    labels_sql = f"""
        WITH {TIMED_CLICKS}
        SELECT user_id, t::DATE, count(*) FILTER (event = 'purchase') > 0 FROM timed
        WHERE user_id IS NOT NULL AND t >= '2022-03-07' GROUP BY ALL
    """
    scores_by_label = defaultdict(list)
    for user, day, purchased in to_sorted_rows(run_sql(medium_data, labels_sql)):
        scores_by_label[purchased].append(predictions.pop((user, day)))
    auc = (
        np.sign(np.subtract.outer(scores_by_label[True], scores_by_label[False])).mean()
        + 1
    ) / 2
    assert not predictions and auc >= 0.65
    assert warehouse.table(
        "web.purchase_model_quality"
    ).read().first().auc == pytest.approx(auc)


def test_purchase_model_has_no_leakage_from_later_same_day_clicks(spark, data_of):
    history = make_edge_case_datasets()["click_history"]
    train_clicks = [row for row in history if (row["timestamp"] or "") < "2022-03-07"]
    first_clicks = [make_click(7 * 86400)]
    later_clicks = [make_click(7 * 86400 + 1, "purchase", viewed_percent=100)]
    expected = to_sorted_rows(
        jobs.click_purchase_model(
            spark, data_of(click_history=train_clicks + first_clicks)
        )
    )
    actual_df = jobs.click_purchase_model(
        spark, data_of(click_history=train_clicks + first_clicks + later_clicks)
    )
    assert len(expected) == 1
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(
    "history", [[], [make_click(0)], [make_click(0), make_click(1, "purchase")]]
)
def test_purchase_model_handles_empty_or_single_class_training_data(
    spark, data_of, history
):
    data_dir = data_of(click_history=[*history, make_click(7 * 86400)])
    (prediction,) = jobs.click_purchase_model(spark, data_dir).collect()
    assert 0 <= prediction.probability <= 1


@pytest.mark.parametrize("n_past", [0, 1, 2])
def test_duration_model_handles_minimal_training_data(spark, data_of, n_past):
    trips = [make_trip(i, "2022-02", 1.0 + i, 5 + i, 9.0) for i in range(n_past)] + [
        (9, "2022-03")
    ]
    (prediction,) = jobs.trip_duration_model(spark, data_of(taxi_trips=trips)).collect()
    assert 0 < prediction.predicted_minutes < 181


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_recommendations_exclude_viewed_items_and_meet_popularity_baseline(
    spark, request, warehouse, data
):
    data_dir = request.getfixturevalue(data)
    views_sql = f"""
        WITH {TIMED_CLICKS} SELECT DISTINCT user_id, url, t < '2022-03-07' FROM timed
        WHERE event = 'view_item' AND user_id IS NOT NULL AND url IS NOT NULL
    """
    train_views = defaultdict(set)
    holdout_views = defaultdict(set)
    recs_by_user = defaultdict(dict)
    for user, url, is_train in to_sorted_rows(run_sql(data_dir, views_sql)):
        (train_views if is_train else holdout_views)[user].add(url)
    viewer_counts = Counter(url for urls in train_views.values() for url in urls)
    popular_urls = sorted(viewer_counts, key=lambda url: (-viewer_counts[url], url))
    for user, rank, url in jobs.item_recommendations(
        spark, data_dir, warehouse
    ).collect():
        recs_by_user[user][rank] = url

    hits = baseline_hits = 0
    for user, seen_urls in train_views.items():
        unseen_urls = [url for url in popular_urls if url not in seen_urls]
        user_recs = recs_by_user.pop(user, {})
        assert sorted(user_recs) == list(range(1, len(unseen_urls[:10]) + 1))
        assert len(set(user_recs.values()).intersection(unseen_urls)) == len(user_recs)
        hits += not holdout_views[user].isdisjoint(user_recs.values())
        baseline_hits += not holdout_views[user].isdisjoint(unseen_urls[:10])
    assert not recs_by_user and hits >= baseline_hits
    assert to_sorted_rows(warehouse.table("web.recommendations_quality").read()) == [
        (hits, baseline_hits)
    ]


def test_navigation_rank_links_only_consecutive_views_within_session_gap(
    spark, data_of
):
    page_views = [(0, "b"), (0, "a"), (0, "a"), (1800, "b"), (3600, "c"), (5401, "d")]
    clicks = [make_click(second, url=url) for second, url in page_views] + [
        make_click(1, "purchase", url="e")
    ]
    transition_matrix = np.zeros((4, 4))
    transition_matrix[0, 1] = transition_matrix[1, 2] = 1
    pagerank = np.linalg.solve(np.eye(4) - 0.85 * transition_matrix.T, np.ones(4))
    scores_df = jobs.item_navigation_rank(spark, data_of(click_history=clicks))
    assert_same_rows(
        scores_df, zip("abcd", (pagerank / pagerank.sum()).tolist()), tolerance=1e-7
    )


def kmeans_cost(points, labels):
    return sum(
        points[labels == label].var(axis=0).sum() * n
        for label, n in Counter(labels).items()
    )


def reference_kmeans(points, rng):
    centers = points[rng.choice(len(points), 4, replace=False)]
    for _ in range(50):
        labels = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
        centers = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return labels


def test_zone_clustering_cost_is_close_to_best_reference_kmeans_run(
    spark, medium_data, warehouse
):
    zones = sorted(jobs.zone_demand_clusters(spark, medium_data, warehouse).collect())
    pickups_sql = """
        SELECT pulocationid, list(hour(tpep_pickup_datetime)) FROM taxi_trips
        WHERE pulocationid NOTNULL AND tpep_pickup_datetime NOTNULL GROUP BY 1 HAVING count(*) >= 20
    """
    hours_by_zone = dict(to_sorted_rows(run_sql(medium_data, pickups_sql)))
    assert [row[:2] for row in zones] == [
        (zone, len(hours_by_zone[zone])) for zone in sorted(hours_by_zone)
    ]
    points = np.array(
        [np.bincount(hours_by_zone[zone], minlength=24) / n for zone, n, _ in zones]
    )
    labels = np.array([row.cluster for row in zones])
    rng = np.random.default_rng(0)
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    best_cost = min(
        kmeans_cost(points, reference_kmeans(points, rng)) for _ in range(20)
    )
    assert kmeans_cost(points, labels) <= 1.2 * best_cost
    for row in warehouse.table("taxi.zone_clusters").read().collect():
        assert row.mean_profile == pytest.approx(
            points[labels == row.cluster].mean(axis=0)
        )


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, data_of):
    pickups = [
        (zone, hour)
        for zone, hour in ((5, 9), (6, 1), (7, 9))
        for _ in range(zone + 15)
    ]
    trips = [
        {
            "trip_id": i,
            "pulocationid": zone,
            "tpep_pickup_datetime": time_at(hours=hour),
        }
        for i, (zone, hour) in enumerate(pickups)
    ]
    zones_df = jobs.zone_demand_clusters(spark, data_of(taxi_trips=trips))
    assert to_sorted_rows(zones_df) == [(5, 20, 0), (6, 21, 1), (7, 22, 0)]


def test_cluster_points_finds_k_clusters_when_most_points_are_duplicates(spark):
    points = [([0.0],)] * 300 + [([float(x)],) for x in (10, 11, 20, 30)]
    points_df = create_dataframe(spark, points, "point array<double>")
    cluster_sizes_df = cluster_points(points_df, "point", 4).groupBy("label").count()
    assert sorted(row["count"] for row in cluster_sizes_df.collect()) == [1, 1, 2, 300]


def test_fill_empty_clusters_reassigns_outliers_from_heterogeneous_clusters(spark):
    points = [([0.0], 0), ([0.0], 0), ([1.0], 0), ([9.0], 0), ([50.0], 2)]
    reassigned_df = fill_empty_clusters(
        create_dataframe(spark, points, "x array<double>, label int"), "x", 4
    )
    assert [row.label for row in reassigned_df.orderBy("x").collect()] == [
        0,
        0,
        3,
        1,
        2,
    ]


def test_fit_logistic_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 2)
    features = {"x": F.col("id"), "y": F.col("id") % 7}
    with pytest.raises(ConvergenceError):
        linear.fit_logistic(
            spark.range(100), features, F.col("id") + 9 * (F.col("id") % 7) > 90
        )


def test_log_templates_mask_variables_and_preserve_static_text(spark, data_of):
    # All messages, including their names and IDs, are synthetic test data.
    names = [
        prefix + suffix
        for prefix in ("al", "bo", "cy")
        for suffix in ("den", "fry", "gus", "hal")
    ]
    templates = {f"user {name} signed in": "user <*> signed in" for name in names}
    templates |= {f"{name} basket is ready": "<*> basket is ready" for name in names}
    templates |= {
        f"disk {n} is {s}": f"disk <*> is {s}"
        for n in (1, 22)
        for s in ("full", "slow")
    }
    templates["job 0a1b2c3d-0000-4000-8000-00000000beef\n took 1.5s"] = (
        "job <*> took <*>s"
    )
    messages = list(templates) * 5 + [
        "disk 3 is full of odd things",
        "seen only once",
        "",
        None,
    ]
    templates["disk 3 is full of odd things"] = "disk <*> is full <*>"
    data_dir = data_of(app_logs=[("info", time_at(), message) for message in messages])
    actual_df = jobs.log_message_templates(spark, data_dir).select(
        "message", "template"
    )
    assert_same_rows(
        actual_df, [(message, templates.get(message, message)) for message in messages]
    )


def test_bots_and_shared_accounts_score_higher_than_human_users(spark, data_of):
    clicks = [make_click(90 * i, user="person") for i in range(40)] + [
        make_click(0, user="copied")
    ] * 500
    clicks += [make_click(i, user="fast") for i in range(60)]
    clicks += [make_click(3600 * i, user="sleepless") for i in range(24)]
    clicks += [
        make_click(30 * i, user="shared", site_id=f"site-{i % 2}") for i in range(80)
    ]
    scores_df = jobs.click_robot_scores(spark, data_of(click_history=clicks))
    flagged_scores = dict.fromkeys(["fast", "sleepless", "shared"], 1.0)
    expected = {"person": 0.0, "copied": 0.0, **flagged_scores}
    assert dict(scores_df.select("user_id", "robot_score").collect()) == expected


def test_top_templates_cover_most_service_logs(spark, medium_data):
    log_counts = sorted(
        row.n_logs for row in jobs.service_log_templates(spark, medium_data).collect()
    )
    assert [(sum(log_counts),)] == to_sorted_rows(
        run_sql(medium_data, "SELECT count(message) FROM service_logs")
    )
    assert len(log_counts) > 100 and sum(log_counts[-200:]) > 0.9 * sum(log_counts)


def test_robot_model_predicts_failed_challenges_for_held_out_users(
    spark, medium_data, warehouse
):
    holdout_df = jobs.gateway_robot_model(spark, medium_data, warehouse).where(
        "held_out"
    )
    predictions = dict(holdout_df.drop("held_out").collect())
    scores_by_outcome = defaultdict(list)
    for _, user, _, outcome in to_sorted_rows(
        run_sql(medium_data, "FROM user_challenges")
    ):
        if user in predictions:
            scores_by_outcome[outcome].append(predictions[user])
    auc = (
        np.sign(
            np.subtract.outer(scores_by_outcome["failed"], scores_by_outcome["passed"])
        ).mean()
        + 1
    ) / 2
    assert auc > 0.75
    assert warehouse.table(
        "web.robot_model_quality"
    ).read().first().auc == pytest.approx(auc)
