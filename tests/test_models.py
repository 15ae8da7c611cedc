"""Models are evaluated on held-out data. Injected people and anomalies are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from hirelake.operators.hire_counts import quarter_counts_by_year
from hirelake.plans.models import forecast
from hirelake.plans.models.forecast import forecast_quarterly_hires
from hirelake.plans.models.missing_keys import (
    predict_missing_department,
    suggest_missing_job,
)
from hirelake.plans.models.peer_groups import cluster_departments_by_job_mix
from hirelake.plans.models.people import link_people_across_feeds
from hirelake.plans.models.suspicious import score_suspicious_hires
from hirelake.schemas import HIRES, KEYED_TABLES
from hirelake.sources.warehouse import read_table
from tests.odd_data import START
from tests.support import (
    assert_same_rows,
    many_partitions,
    sql_rows,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def sample_rows(sample):
    return {
        table: sql_rows(sample, f"FROM {table} ORDER BY id") for table in KEYED_TABLES
    }


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize(
    ("job", "feature", "label", "dimension", "top"),
    [
        (predict_missing_department, "job_id", "department_id", "departments", 1),
        (suggest_missing_job, "department_id", "job_id", "jobs", 3),
    ],
)
def test_holdout_accuracy_is_comparable_to_frequency_baseline(
    spark, data_dir, scale, job, feature, label, dimension, top
):
    location = str(data_dir / scale)
    labelled_query = f"""
        SELECT id, {feature}, {label} FROM @dated(hired_employees) WHERE {label} IN (SELECT id FROM {dimension})"""
    train_rows, test_rows = (
        sql_rows(location, f"{labelled_query} AND hire_year {operator} 2022")
        for operator in ("<", ">=")
    )
    unlabelled_rows = sql_rows(
        location, f"SELECT id, 'missing' FROM hired_employees WHERE {label} IS NULL"
    )
    label_counts = Counter(row[2] for row in train_rows)
    counts_by_feature = defaultdict(Counter)
    for _, value, target in train_rows:
        counts_by_feature[value][target] += value is not None
    baseline = {
        value: sorted(
            label_counts,
            key=lambda target: (
                -counts_by_feature[value][target],
                -label_counts[target],
                target,
            ),
        )[:top]
        for value in {row[1] for row in test_rows}
    }

    actual = collect_tuples(job(spark, location))
    assert_same_rows(
        [row[:2] for row in actual],
        [(row[0], "test") for row in test_rows] + unlabelled_rows,
    )
    predictions = {
        id: set(predicted) if top > 1 else {predicted} for id, _, predicted in actual
    }
    assert all(
        len(predicted) == top and predicted <= label_counts.keys()
        for predicted in predictions.values()
    )
    accuracy = np.mean([target in predictions[id] for id, _, target in test_rows])
    assert (
        accuracy
        >= np.mean([target in baseline[value] for _, value, target in test_rows]) - 0.03
    )


def test_department_prediction_favors_recent_training_data(spark, tmp_path):
    history = (
        [("2018", 1)] * 90
        + [("2020", 2)] * 30
        + [("2021", 2)] * 30
        + [("2022", 3)] * 500
    )
    hires = [
        (id, "", f"{year}-05-05", department, 7)
        for id, (year, department) in enumerate(history)
    ]
    location = write_tables(
        tmp_path,
        hired_employees=hires,
        departments=[(1, "Old"), (2, "New"), (3, "Unseen")],
    )
    assert {
        row[2] for row in collect_tuples(predict_missing_department(spark, location))
    } == {2}


def test_no_prediction_without_training_data(spark, tmp_path):
    location = write_tables(tmp_path, hired_employees=[(1, "Ana", None, None, None)])
    assert collect_tuples(predict_missing_department(spark, location)) == [
        (1, "missing", None)
    ]
    assert collect_tuples(suggest_missing_job(spark, location)) == [(1, "missing", ())]


def error_relative_to_last_year(forecasts):
    *_, last_year, actual, predicted = np.array(forecasts).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    return np.abs(predicted - actual).sum() / np.abs(last_year - actual).sum()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, scale):
    query = """
        SELECT d.id, quarter, count(*) FILTER (hire_year = 2021), count(*) FILTER (hire_year = 2022)
        FROM (SELECT id, unnest([1, 2, 3, 4]) AS quarter FROM departments) d
        LEFT JOIN @dated(hired_employees) ON department_id = d.id AND hire_quarter = quarter GROUP BY ALL"""
    forecasts = collect_tuples(forecast_quarterly_hires(spark, str(data_dir / scale)))
    assert_same_rows([row[:4] for row in forecasts], sql_rows(data_dir / scale, query))
    assert error_relative_to_last_year(forecasts) < 0.95


def test_forecast_has_no_leakage_from_target_year(spark, sample, sample_rows, tmp_path):
    train_rows = sql_rows(
        sample,
        "SELECT * EXCLUDE (instant) FROM @dated(hired_employees) WHERE hire_year < 2022",
    )
    train_location = write_tables(
        tmp_path, **{**sample_rows, "hired_employees": train_rows}
    )
    assert_same_rows(
        *[
            collect_tuples(forecast_quarterly_hires(spark, location).drop("actual"))
            for location in (train_location, sample)
        ]
    )


def test_forecast_accounts_for_older_history(spark, tmp_path):
    years = [(year, 1) for year in range(2010, 2022)] + [
        (year, 2) for year in range(2010, 2015)
    ]
    days = [
        (f"{year}-{month:02d}-01", department)
        for year, department in years
        for month in range(1, 13)
    ] * 100
    hires = [(id, "", day, department, 1) for id, (day, department) in enumerate(days)]
    location = write_tables(tmp_path, hired_employees=hires)
    series_df = quarter_counts_by_year(
        read_table(spark, location, HIRES), ["department_id"]
    )
    forecasts = dict(
        collect_tuples(forecast._forecast_quarterly_hires(series_df, 2022))
    )
    assert (
        forecasts.keys() == {1, 2}
        and sum(forecasts[2]) < 50
        and 1100 < sum(forecasts[1]) < 1300
    )


def test_forecast_is_robust_to_one_off_hiring_spike(spark, sample_rows, tmp_path):
    write_tables(tmp_path, **sample_rows)
    location = write_tables(
        tmp_path,
        hired_employees=[
            (10**6 + id, "", "2021-06-15", 11, 701) for id in range(17_000)
        ],
    )
    assert (
        error_relative_to_last_year(
            collect_tuples(forecast_quarterly_hires(spark, location))
        )
        < 0.5
    )


def test_frequent_default_date_does_not_distort_seasonality(
    spark, sample_rows, tmp_path
):
    hires = [
        (id, name, date if id % 3 else "2020-12-31", *keys)
        for id, name, date, *keys in sample_rows[HIRES]
    ]
    location = write_tables(tmp_path, **{**sample_rows, HIRES: hires})
    assert (
        error_relative_to_last_year(
            collect_tuples(forecast_quarterly_hires(spark, location))
        )
        < 0.95
    )


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_departments_are_assigned_to_nearest_centroid(spark, request, data):
    location = request.getfixturevalue(data)
    query = """
        SELECT department_id, dense_rank() OVER (ORDER BY job_id), count(*) FROM hired_employees
        WHERE department_id IN (SELECT id FROM departments) AND job_id IN (SELECT id FROM jobs)
        GROUP BY department_id, job_id"""
    pair_counts = sql_rows(location, query)
    actual = sorted(collect_tuples(cluster_departments_by_job_mix(spark, location)))
    ids, hire_counts, clusters, distances = map(np.array, zip(*actual))
    counts = np.zeros((len(ids), max(row[1] for row in pair_counts) + 1))
    for department, job, count in pair_counts:
        counts[list(ids).index(department), job] = count
    profiles = counts / np.linalg.norm(counts, axis=1, keepdims=True)

    assert list(hire_counts) == list(counts.sum(axis=1))
    assert len(set(clusters)) == min(12, len(ids))
    assert all(cluster == ids[clusters == cluster].min() for cluster in clusters)
    centroids = {
        cluster: profiles[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    centroid_distances = {
        cluster: np.linalg.norm(profiles - centroid, axis=1)
        for cluster, centroid in centroids.items()
    }
    assert distances == pytest.approx(
        [centroid_distances[cluster][i] for i, cluster in enumerate(clusters)], abs=1e-6
    )
    assert distances == pytest.approx(
        np.min(list(centroid_distances.values()), axis=0), abs=1e-5
    )
    with many_partitions(spark):
        assert (
            sorted(collect_tuples(cluster_departments_by_job_mix(spark, location)))
            == actual
        )


def test_departments_with_same_job_mix_share_cluster(spark, tmp_path):
    pairs = [(1, 1), (1, 2), (1, 2)] + [(2, 1), (2, 2), (2, 2)] * 7 + [(3, 1)]
    hires = [(id, "", "", *pair) for id, pair in enumerate(pairs)]
    dimension_rows = [(id, "") for id in (1, 2, 3)]
    location = write_tables(
        tmp_path, hired_employees=hires, departments=dimension_rows, jobs=dimension_rows
    )
    clusters_df = cluster_departments_by_job_mix(spark, location)
    assert sorted(
        collect_tuples(clusters_df.select("department_id", "cluster_id"))
    ) == [(1, 1), (2, 1), (3, 3)]


def test_linking_matches_injected_duplicates_but_not_namesakes(
    spark, sample, sample_rows, tmp_path
):
    query = """
        SELECT id, name, CAST(instant AS DATE), department_id, job_id FROM @dated(hired_employees)
        QUALIFY count(*) OVER (PARTITION BY @folded(name)) = 1 AND regexp_full_match(name, '[A-Za-z]{4,} [A-Za-z]{4,}')
            AND instant IS NOT NULL AND department_id IS NOT NULL AND job_id IS NOT NULL
        ORDER BY id"""
    rng = random.Random(6)
    people = rng.sample(sql_rows(sample, query), 1200)
    cyrillic = str.maketrans("abvgdezijklmnoprstufhy", "абвгдезийклмнопрстуфхы")
    perturbations = [
        lambda name: name[:-2] + name[-1],
        lambda name: name[:2] + "c" + name[3:],
        lambda name: "A" + name[1:],
        lambda name: name[:-3] + name[-2] + name[-3] + name[-1],
        lambda name: ", ".join(reversed(name.upper().split())),
        lambda name: name.lower().translate(cyrillic),
    ]
    duplicates = []
    for id, name, day, department, job in people[:400]:
        name_variant = rng.choice(perturbations)(name)
        shifted_date = day + timedelta(rng.randrange(20))
        duplicates.append(
            (
                1,
                id,
                None,
                name_variant,
                str(shifted_date),
                department,
                rng.choice([job, job, 0]),
            )
        )
    namesakes = [
        (2, id, None, name, str(other[2]), *other[3:])
        for (id, name, *_), other in zip(people[400:], people[800:])
    ]

    location = write_tables(
        tmp_path, **sample_rows, hire_batches=duplicates + namesakes
    )
    links = collect_tuples(
        link_people_across_feeds(spark, location).select(
            "item_id", "position", "stored_id"
        )
    )
    true_positives = sum(
        batch == 1 and row_no == stored_id for batch, row_no, stored_id in links
    )
    assert true_positives >= 0.95 * len(duplicates) and true_positives >= 0.95 * len(
        links
    )


def test_linking_resolves_common_name_in_every_feed(spark, tmp_path):
    stored = [
        (id, "Ana Lima", str(START.date() + timedelta(id // 9)), id % 3, id // 3 % 3)
        for id in range(900)
    ]
    values = stored[500][1:]
    line = ",".join(map(str, (1, *values)))
    location = write_tables(
        tmp_path,
        hired_employees=stored,
        uploads=[(1, START, "hired_employees.csv", line)],
        folder_files=[(1, "drop", "hired_employees.csv", line)],
        hire_batches=[(1, 1, None, *values)],
        create_requests=[(1, START, "hired_employee", 1, *values)] * 2,
    )
    with many_partitions(spark):
        links = collect_tuples(
            link_people_across_feeds(spark, location).select("source", "stored_id")
        )
    assert_same_rows(
        links,
        [
            (feed, 500)
            for feed in ("uploads", "folder_files", "hire_batches", "create_requests")
        ],
    )


def test_linking_matches_rejected_records_and_name_variants(spark, tmp_path):
    rng = random.Random(2)
    names = ["Maria Gonzalez", "Nikos Papas", "Thanos Christou"]
    names += [
        " ".join("".join(rng.choices("abcdefghik", k=7)) for _ in range(2))
        for _ in range(3000)
    ]
    stored = [
        (id, name, str(START.date() + timedelta(id % 900)), id % 40, id % 37)
        for id, name in enumerate(names)
    ]
    lines = [",".join(map(str, hire)) for hire in stored]
    oversized_csv = "\n".join(lines[3:])
    malformed_csv = f"id\n{lines[7]}\nshort"
    name_variants = ["Maria Gonzlaez", "Νίκος Παπάς", "ΧΡΉΣΤΟΥ, ΘΆΝΟΣ"]
    location = write_tables(
        tmp_path,
        hired_employees=stored,
        uploads=[
            (1, START, f"{HIRES}.csv", oversized_csv),
            (2, START, f"{HIRES}.csv", malformed_csv),
        ],
        hire_batches=[
            (1, id, None, name, *stored[id][2:])
            for id, name in enumerate(name_variants)
        ],
        create_requests=[(1, START, "hired_employee", None, *stored[8][1:])],
    )
    links = collect_tuples(
        link_people_across_feeds(spark, location).select(
            "source", "item_id", "position", "stored_id"
        )
    )
    expected = [("uploads", 1, line_no, line_no + 2) for line_no in range(1, 3001)]
    expected += [
        ("uploads", 2, 2, 7),
        ("create_requests", 1, 1, 8),
        *[("hire_batches", 1, id, id) for id in range(3)],
    ]
    assert_same_rows(links, expected)


def test_injected_anomalies_rank_high_with_expected_reason(
    spark, sample_rows, tmp_path
):
    normal_hire = ("Ana Lima", "2022-11-08T10:00:00Z", 11, 701)
    hires_by_reason = {
        None: normal_hire,
        "name": ("4n4;;l1m4#", *normal_hire[1:]),
        "date_form": (normal_hire[0], "8 Nov 2022", 11, 701),
        "year": (normal_hire[0], "1066-11-08T10:00:00Z", 11, 701),
        "job": (*normal_hire[:3], 987_654),
        "combination": (*normal_hire[:2], 9_999, 701),
    }
    first_id = sample_rows["hired_employees"][-1][0] + 1
    write_tables(tmp_path, **sample_rows)
    hires = [(id, *hire) for id, hire in enumerate(hires_by_reason.values(), first_id)]
    location = write_tables(
        tmp_path, hired_employees=hires, departments=[(9_999, "Observatory")]
    )

    with many_partitions(spark):
        ranked = collect_tuples(
            score_suspicious_hires(spark, location).select(
                "review_rank", "score", "id", "reason"
            )
        )
    ranks, scores, _, _ = zip(*sorted(ranked))
    assert ranks == tuple(
        range(1, len(sample_rows["hired_employees"]) + len(hires) + 1)
    )
    assert list(scores) == sorted(scores, reverse=True)
    control, *anomalies = sorted(
        (row for row in ranked if row[2] >= first_id), key=lambda row: row[2]
    )
    assert [row[3] for row in anomalies] == list(hires_by_reason)[1:]
    # Rank limits allow for the sample's other unusual names and rare pairs, and hundreds of hires with an unknown job.
    max_ranks = {
        "year": 5,
        "date_form": 5,
        "name": 150,
        "combination": 250,
        "job": 0.2 * len(ranks),
    }
    assert all(
        rank <= max_ranks[reason] for rank, _, _, reason in anomalies
    ) and control[0] > 0.5 * len(ranks)


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (predict_missing_department, ["id"]),
        (forecast_quarterly_hires, ["department_id", "hire_quarter"]),
        (cluster_departments_by_job_mix, ["department_id"]),
        (link_people_across_feeds, ["source", "item_id", "position"]),
        (score_suspicious_hires, ["id"]),
    ],
)
def test_models_handle_edge_cases_and_empty_input(spark, odd, empty, job, key):
    keys = collect_tuples(job(spark, odd).select(*key))
    assert len(set(keys)) == len(keys) > 0
    assert collect_tuples(job(spark, empty)) == []
