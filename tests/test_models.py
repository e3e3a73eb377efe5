"""Tests for models and approximate aggregates, evaluated on holdout data or against exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from random import Random
from statistics import fmean, median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_distinct,
    floor,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from grantbook.analysis import subtotals
from grantbook.analysis.queries import (
    approx_department_quantiles,
    approx_distinct_beneficiaries,
)
from grantbook.matching.linkage import link_unidentified_entries
from grantbook.matching.queries import link_unidentified_beneficiaries
from grantbook.models import queries
from grantbook.models.grant_size import predict_grant_amounts
from grantbook.models.measures import classify_titles
from grantbook.models.profiles import FEATURES
from grantbook.models.repeat_funding import predict_repeat_funding
from grantbook.plain_sql import statement
from grantbook.sources.tables import read_ledger
from tests.support import (
    assert_same_rows,
    entries,
    frame,
    make_ledger_df,
    records,
    run_sql,
    run_reference_sql,
    to_sorted_tuples,
    write_tables,
)

MODEL_QUERIES = [
    queries.cluster_commune_profiles,
    queries.funding_drivers_regression,
    queries.predict_grant_amount,
    queries.classify_green_fund_measure,
    queries.predict_repeat_beneficiaries,
    link_unidentified_beneficiaries,
    approx_department_quantiles,
    approx_distinct_beneficiaries,
]


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_returns_no_rows_for_empty_input_and_finite_values_for_edge_cases(
    spark, empty_dir, awkward_dir, query
):
    empty_df = query(spark, empty_dir)
    edge_case_df = query(spark, awkward_dir)
    assert empty_df.collect() == []
    assert empty_df.dtypes == edge_case_df.dtypes
    assert all(
        math.isfinite(value)
        for row in edge_case_df.collect()
        for value in row
        if isinstance(value, float)
    )


def test_clustering_converges_with_low_inertia(spark, sample_dir):
    clusters_pdf = pd.DataFrame(
        records(queries.cluster_commune_profiles(spark, sample_dir))
    )
    communes_pdf = clusters_pdf.merge(
        pd.DataFrame(run_reference_sql(sample_dir, "standardised_profiles")),
        how="outer",
        validate="1:1",
    )
    points = communes_pdf[list(FEATURES)].to_numpy()
    labels = communes_pdf.cluster_no.to_numpy()
    centroids = communes_pdf.groupby("cluster_no")[list(FEATURES)].mean()
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(5))
    assert centroids.median_income.is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.35 * (points**2).sum()
    )
    expected_means = communes_pdf.amount.astype(float).groupby(labels).transform("mean")
    assert np.allclose(communes_pdf.cluster_mean_amount, expected_means)


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_few_distinct_profiles_each_get_a_cluster(spark, tmp_path, profiles):
    constant_features = dict.fromkeys(
        ["nb_menages", "gini", "pct_retraites", "pct_prestations"], "1"
    )
    income_rows = [
        {
            "code_geo": str(code),
            "revenu_median": str(min(code, profiles)),
            **constant_features,
        }
        for code in range(1, 200)
    ]
    clusters_df = queries.cluster_commune_profiles(
        spark, write_tables(tmp_path, commune_income=income_rows, funding_ledger=[])
    )
    assert to_sorted_tuples(clusters_df.select("cluster_no").distinct()) == [
        (cluster_no,) for cluster_no in range(profiles)
    ]


def test_regression_matches_numpy_least_squares(spark, sample_dir):
    observations = run_sql(
        sample_dir,
        f"""SELECT scheme, ln(sum(amount)::DOUBLE) AS y, ln(population) AS size, ln(median_income) AS income,
                   commune_code IN (SELECT commune_code FROM ({statement("load_zoning_feed")})
                                    WHERE 1 IN (pvd, acv, va, ti, fs, cite_edu)) AS zoned
            FROM funding_ledger
            JOIN ({statement("commune_population")}) USING (commune_code)
            JOIN ({statement("median_incomes")}) USING (commune_code)
            GROUP BY scheme, commune_code, population, median_income HAVING sum(amount) > 0""",
    )
    expected = []
    for scheme, scheme_pdf in pd.DataFrame(observations).groupby("scheme"):
        design_matrix = np.column_stack(
            [
                np.ones(len(scheme_pdf)),
                scheme_pdf[["size", "income", "zoned"]].astype(float),
            ]
        )
        weights, rss, rank, _ = np.linalg.lstsq(design_matrix, scheme_pdf.y)
        if len(scheme_pdf) >= 20 and rank == 4:
            coefficients = dict(
                zip(
                    ("intercept", "population_slope", "income_slope", "zoning_effect"),
                    weights,
                )
            )
            r_squared = 1 - rss[0] / ((scheme_pdf.y - scheme_pdf.y.mean()) ** 2).sum()
            expected.append(
                {
                    "scheme": scheme,
                    "communes": len(scheme_pdf),
                    **coefficients,
                    "r_squared": r_squared,
                }
            )
    assert len(expected) > 3
    assert_same_rows(queries.funding_drivers_regression(spark, sample_dir), expected)


def test_regression_requires_enough_communes_and_full_rank(
    spark, tmp_path, as_if_large
):
    constant_target = {f"flat {count}": range(1, count) for count in range(30, 60)}
    unfittable = {
        "few": range(1, 20),
        "all zoned": range(1, 60, 2),
        "collinear": range(60, 90),
    }
    constant_population = {
        f"same size {end}": range(90, end) for end in range(120, 150)
    }
    codes_by_scheme = constant_target | unfittable | constant_population
    codes = range(1, 150)
    incomes = {
        code: 3 * code**2 if code in unfittable["collinear"] else code % 7 + 1
        for code in codes
    }
    data_dir = write_tables(
        tmp_path,
        funding_ledger=entries(
            *(
                {"scheme": scheme, "commune_code": f"{code:05}", "amount": 7}
                for scheme in codes_by_scheme
                for code in codes_by_scheme[scheme]
            )
        ),
        commune_zoning=[
            {"insee_com": str(code), "id_ti": "x"} for code in codes if code % 2
        ],
        commune_finance=[
            {"exer": "2024", "com_code": str(code), "ptot": str(min(code, 90) * 11)}
            for code in codes
        ],
        commune_income=[
            {"code_geo": str(code), "revenu_median": str(income)}
            for code, income in incomes.items()
        ],
    )
    regression_df = queries.funding_drivers_regression(spark, data_dir)
    assert dict(
        to_sorted_tuples(regression_df, "scheme", "r_squared")
    ) == dict.fromkeys(constant_target)


def test_grant_predictions_beat_median_rate_baseline_on_holdout_year(spark, sample_dir):
    grants = run_sql(
        sample_dir,
        "FROM funding_ledger WHERE source_feed = 'DGCL' AND amount > 0 AND project_cost > 0",
    )
    holdout_year = max(grant["fiscal_year"] for grant in grants)
    baseline_rate = median(
        grant["amount"] / grant["project_cost"]
        for grant in grants
        if grant["fiscal_year"] < holdout_year
    )
    predictions = queries.predict_grant_amount(spark, sample_dir).collect()
    assert sorted(row.entry_id for row in predictions) == sorted(
        g["entry_id"] for g in grants if g["fiscal_year"] == holdout_year
    )
    model_error = fmean(
        abs(math.log(row.predicted_amount / float(row.amount))) for row in predictions
    )
    baseline_error = fmean(
        abs(math.log(row.project_cost * baseline_rate / row.amount))
        for row in predictions
    )
    assert model_error <= 0.9 * baseline_error


def test_grant_predictions_have_no_target_leakage(spark, sample_dir):
    ledger_df = read_ledger(spark, sample_dir)
    factor = when(col("fiscal_year") >= 2024, 3).otherwise(1)
    scaled_columns = {name: col(name) * factor for name in ("amount", "rate")}
    original_df = predict_grant_amounts(ledger_df)
    perturbed_df = predict_grant_amounts(
        ledger_df.withColumns(scaled_columns).repartition(5)
    )
    assert to_sorted_tuples(
        original_df, "entry_id", "predicted_amount"
    ) == to_sorted_tuples(perturbed_df, "entry_id", "predicted_amount")


def test_grant_predictions_handle_unseen_schemes_and_missing_history(spark):
    new_scheme_entry = {
        "fiscal_year": 2024,
        "scheme": "NEW",
        "amount": 1,
        "project_cost": 100,
    }
    assert predict_grant_amounts(
        make_ledger_df(spark, new_scheme_entry)
    ).first().predicted_amount == pytest.approx(40)
    with_history_df = make_ledger_df(
        spark, new_scheme_entry, {"amount": 25, "project_cost": 100}
    )
    assert predict_grant_amounts(
        with_history_df
    ).first().predicted_amount == pytest.approx(25)


def test_measure_classifier_is_accurate_on_holdout_year(spark, sample_dir):
    predictions = {
        row.project_title: row
        for row in queries.classify_green_fund_measure(spark, sample_dir).collect()
    }
    applications = run_reference_sql(sample_dir, "tidy_applications")
    holdout_rows = [
        row
        for row in applications
        if row["fiscal_year"] == 2024 and row["project_title"]
    ]
    assert set(predictions) == {row["project_title"] for row in holdout_rows}
    assert sum(row.projects for row in predictions.values()) == len(holdout_rows)
    assert all(0 <= row.confidence <= 1 for row in predictions.values())
    labelled_rows = [row for row in holdout_rows if row["measure_name"]]
    is_correct = [
        predictions[row["project_title"]].predicted_measure == row["measure_name"]
        for row in labelled_rows
    ]
    assert fmean(is_correct) >= 0.85


@pytest.mark.parametrize(
    "examples",
    [[("Digue", "Eau")], [("Digue", "Eau"), ("Straße rénovée", "Voirie")] * 2],
)
def test_classifier_assigns_known_measure_to_every_title_ignoring_case(spark, examples):
    schema = {"project_title": "string", "measure_name": "string"}
    titles_df = frame(
        spark,
        schema,
        [(title, "ignored") for title in ("straße", "STRASSE", "—", "inconnu")],
    )
    predictions = {
        row[0]: row[2:]
        for row in classify_titles(frame(spark, schema, examples), titles_df).collect()
    }
    assert {measure for measure, _ in predictions.values()} <= {
        measure for _, measure in examples
    }
    assert len(predictions) == 4
    assert predictions["straße"] == predictions["STRASSE"]


def test_classifier_keeps_rare_words_in_large_vocabulary(spark):
    def make_word(word_id):
        return concat(
            lit("mot"), translate(word_id.cast("string"), "0123456789", "abcdefghij")
        )

    # Generate 300,000 synthetic words. Each appears in three titles, so it is more frequent than the word under test.
    first_word_id = floor(col("id") / 3) * 100
    title = concat_ws(
        " ",
        transform(sequence(first_word_id, first_word_id + 99), make_word),
        col("id").cast("string"),
    )
    filler_df = spark.range(9000).select(
        title, when(first_word_id % 200 == 0, "Eau").otherwise("Air")
    )
    schema = {"project_title": "string", "measure_name": "string"}
    train_df = frame(
        spark,
        schema,
        [("digue nord", "Eau"), ("digue sud", "Eau"), *[("x", "Air")] * 9],
    ).union(filler_df)
    predictions_df = classify_titles(
        train_df, frame(spark, schema, [("digue", ""), ("inconnu", "")])
    )
    assert to_sorted_tuples(predictions_df, "project_title", "predicted_measure") == [
        ("digue", "Eau"),
        ("inconnu", "Air"),
    ]


def test_classifier_raises_without_labelled_training_data(spark):
    unlabelled_df = frame(
        spark, {"project_title": "string", "measure_name": "string"}, [("digue", "")]
    )
    with pytest.raises(ValueError, match="to learn from"):
        classify_titles(unlabelled_df, unlabelled_df)


def test_repeat_funding_auc_is_at_least_near_baseline_on_holdout_year(
    spark, sample_dir
):
    predictions_pdf = pd.DataFrame(
        records(queries.predict_repeat_beneficiaries(spark, sample_dir))
    )
    expected = run_sql(
        sample_dir,
        f"""SELECT beneficiary_id, count(*) FILTER (fiscal_year < 2024) AS prior_projects,
                   bool_or(fiscal_year = 2024) AS funded_again
            FROM ({statement("identified_entries")}) GROUP BY ALL HAVING prior_projects > 0""",
    )
    assert_same_rows(
        predictions_pdf.drop(columns="probability").to_dict("records"), expected
    )

    def compute_roc_auc(scores):
        positives = predictions_pdf.funded_again.sum()
        return (
            scores.rank()[predictions_pdf.funded_again].sum()
            - positives * (positives + 1) / 2
        ) / (positives * (len(predictions_pdf) - positives))

    assert predictions_pdf.probability.between(0, 1).all()
    assert (
        compute_roc_auc(predictions_pdf.probability)
        >= compute_roc_auc(predictions_pdf.prior_projects) - 0.01
    )


def test_repeat_funding_scores_have_no_target_leakage(spark, sample_dir):
    ledger_df = read_ledger(spark, sample_dir)
    history_only_df = predict_repeat_funding(
        ledger_df.where("fiscal_year < 2024").repartition(3)
    )
    assert to_sorted_tuples(history_only_df.drop("funded_again")) == to_sorted_tuples(
        predict_repeat_funding(ledger_df).drop("funded_again")
    )


def test_record_linkage_recovers_masked_ids(spark, sample_dir):
    true_ids = {
        row["entry_id"]: row["beneficiary_id"]
        for row in run_reference_sql(sample_dir, "identified_entries")
    }
    masked_entry_ids = Random(9).sample(sorted(true_ids), 700)
    masked_id_col = when(~col("entry_id").isin(masked_entry_ids), col("beneficiary_id"))
    ledger_df = read_ledger(spark, sample_dir).withColumn(
        "beneficiary_id", masked_id_col
    )
    links = dict(
        to_sorted_tuples(link_unidentified_entries(ledger_df), "entry_id", "linked_id")
    )
    assert len(links) == ledger_df.count() - len(true_ids) + len(masked_entry_ids)
    linked_entry_ids = [
        entry_id for entry_id in masked_entry_ids if links[entry_id] is not None
    ]
    assert len(linked_entry_ids) >= 0.95 * len(masked_entry_ids)
    assert (
        fmean(links[entry_id] == true_ids[entry_id] for entry_id in linked_entry_ids)
        >= 0.98
    )


def test_record_linkage_disambiguates_shared_names_and_leaves_unmatched_ids_null(spark):
    base_entry = {"beneficiary_name": "Saint-Éloi", "beneficiary_type": "commune"}
    ledger_df = make_ledger_df(
        spark,
        {
            **base_entry,
            "beneficiary_name": "COMMUNE DE SAINT ELOI",
            "commune_code": "13002",
        },
        {**base_entry, "beneficiary_name": None, "beneficiary_id": " "},
        {**base_entry, "beneficiary_name": "Inconnue"},
        {},
        *[{**base_entry, "beneficiary_id": "first"}] * 4,
        *[{**base_entry, "beneficiary_id": "second", "commune_code": "13002"}] * 3,
    )
    links = to_sorted_tuples(
        link_unidentified_entries(ledger_df), "entry_id", "linked_id"
    )
    assert links == [(1, "second"), (2, "first"), (3, None), (4, None)]


def test_approx_quantiles_are_within_rank_tolerance(spark):
    amount = (F.pow(pmod(xxhash64("id"), 3000), 2) / 100 - 500).cast("decimal(18,2)")
    ledger_df = spark.range(60_000, numPartitions=30).select(
        lit("13055").alias("commune_code"),
        when(col("id") < 3, "rare").otherwise("common").alias("scheme"),
        lit(2024).alias("fiscal_year"),
        when(col("id") % 50 > 0, amount).alias("amount"),
    )
    amounts = to_sorted_tuples(ledger_df.dropna(), "scheme", "amount")
    for group in subtotals.estimate_quantiles(ledger_df).collect():
        values = [value for scheme, value in amounts if scheme == group.scheme]
        assert group.amounts == len(values)
        for name, quantile in subtotals.QUANTILES.items():
            min_rank = bisect_left(values, group[name]) + 1
            max_rank = bisect_right(values, group[name])
            tolerance = 0.002 * len(values) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_approx_distinct_beneficiaries_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    ledger_df = spark.range(200_000).select(
        when(col("id") < 40, "04070").otherwise("13055").alias("commune_code"),
        (col("id") % 3 + 2022).alias("fiscal_year"),
        (col("id") % 90_001).cast("string").alias("beneficiary_name"),
        lit(1).alias("amount"),
    )
    cube = ledger_df.cube(substring("commune_code", 1, 2), "fiscal_year")
    exact_df = cube.agg(F.count("*"), count_distinct("beneficiary_name"))
    approx_df = subtotals.estimate_distinct_beneficiaries(ledger_df)
    for actual, expected in zip(
        to_sorted_tuples(approx_df), to_sorted_tuples(exact_df), strict=True
    ):
        assert actual == (*expected[:3], pytest.approx(expected[3], rel=0.03))
    with_duplicates_df = subtotals.estimate_distinct_beneficiaries(
        ledger_df.union(ledger_df).repartition(13)
    )
    assert to_sorted_tuples(with_duplicates_df.drop("projects")) == to_sorted_tuples(
        approx_df.drop("projects")
    )
