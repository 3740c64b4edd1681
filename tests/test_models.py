"""Test models and estimates against exact results where available, otherwise on holdout data."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from docketry.crosscheck import sql
from docketry.functions.labels import CLASS_GROUPS
from docketry.models import loads, missing_class, profiles, single_judge, volume
from docketry.models.weights import HOLDOUT_FROM
from docketry.operators.logistic import fit_effects
from docketry.plans import rules, summaries
from docketry.runtime import materialize, create_small_df
from docketry.sources.tables import SOURCE_COLUMNS
from tests.support import (
    assert_same_table,
    collect_row_counts,
    make_decision,
    frame,
    collect_rows,
    run_sql,
    to_wrapped_epoch,
    write_tables,
)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def table(data_dir, name="gold_decisions") -> pd.DataFrame:
    return run_sql(data_dir, sql(name)).to_pandas(integer_object_nulls=True)


def fit_reference_effects(
    counts_pdf: pd.DataFrame, factors: list[str], penalty: float
) -> dict[tuple, float]:
    """Fit L2-regularised logistic regression by Newton's method on the full design matrix."""
    dummies = pd.get_dummies(counts_pdf[factors].astype(str), prefix_sep="=")
    design = np.c_[np.ones(len(counts_pdf)), dummies.to_numpy(float)]
    ridge, effects = np.r_[0, np.full(dummies.shape[1], 2 * penalty)], np.zeros(
        design.shape[1]
    )
    trials = counts_pdf.trials.to_numpy()
    successes = counts_pdf.successes.to_numpy()
    for _ in range(30):
        probability = 1 / (1 + np.exp(-design @ effects))
        hessian = design.T * (
            trials * probability * (1 - probability)
        ) @ design + np.diag(ridge)
        effects -= np.linalg.solve(
            hessian, design.T @ (trials * probability - successes) + ridge * effects
        )
    return {
        tuple(name.split("=", 1)): effect
        for name, effect in zip(dummies.columns, effects[1:])
    }


@pytest.mark.parametrize(("n_judges", "n_bodies"), [(90, 30), (520, 3000)])
def test_fit_effects_handles_large_counts_nested_levels_and_separation(
    spark, n_judges, n_bodies
):
    rng, rows = random.Random(7), []
    for judge in range(n_judges):
        for body in {judge % 8, rng.randrange(n_bodies)}:
            trials = rng.choice([3, 10**7]) if body < 8 else rng.randrange(1, 30)
            rows.append(
                (
                    f"b{body}",
                    f"j{judge}",
                    trials,
                    0 if body == 3 else rng.randrange(trials),
                )
            )
    counts_df = create_small_df(
        spark, rows, "body string, judge string, trials bigint, successes bigint"
    )
    fitted = fit_effects(counts_df, ["body"], "judge", 2)
    actual = {
        (factor, level): effect
        for factor, level, effect in collect_rows(fitted)
        if factor != "intercept"
    }
    assert actual == pytest.approx(
        fit_reference_effects(counts_df.toPandas(), ["body", "judge"], 2), abs=2e-3
    )


def log_loss(probability, label) -> float:
    return -np.log(np.where(label == 1, probability, 1 - probability)).mean()


def test_single_judge_predictions_have_no_holdout_leakage(spark, odd_dir, tmp_path):
    gold_df = materialize(rules.read_gold(spark, odd_dir), "gold")
    is_holdout = gold_df.decision_date >= HOLDOUT_FROM
    flipped_df = gold_df.withColumn(
        "is_single_judge", gold_df.is_single_judge.bitwiseXOR(is_holdout.cast("int"))
    )
    scores = []
    for df in (gold_df, flipped_df.repartition(3)):
        single_judge.train(df, HOLDOUT_FROM, str(tmp_path / "model"))
        scored_df = single_judge.score(df.where(is_holdout), str(tmp_path / "model"))
        scores.append(scored_df.select("decision_id", "p_single").toArrow())
    assert_same_table(*scores)
    assert all(0 < probability < 1 for _, probability in collect_rows(scores[0]))


def test_models_predict_uniform_probabilities_without_training_data(spark, tmp_path):
    holdout_record = make_decision(
        "a",
        dthrmov=to_wrapped_epoch("2025-06-01T12:00"),
        nomeorgjulg=None,
        codmagrel=None,
    )
    data_dir = write_tables(tmp_path, raw_decisions=[holdout_record])
    assert collect_rows(single_judge.predict_single_judge(spark, data_dir)) == [
        ("a", 0.5, 0)
    ]
    [suggestion] = missing_class.suggest_missing_class(spark, data_dir).collect()
    assert (suggestion.suggested_group, suggestion.confidence) == (
        "APELACAO",
        pytest.approx(0.2),
    )


def test_class_suggestions_have_no_holdout_leakage(spark, odd_dir):
    treated_df = materialize(rules.read_treated(spark, odd_dir), "treated")
    masked_label = F.when(
        treated_df.decision_date < HOLDOUT_FROM, treated_df.class_group
    ).otherwise("APELACAO")
    baseline, masked = (
        missing_class.build_review_rows(df).drop("true_group").toArrow()
        for df in (
            treated_df,
            treated_df.withColumns(
                {"class_group": masked_label, "case_class": masked_label}
            ),
        )
    )
    assert_same_table(baseline, masked)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, medium_dir):
    gold_df = materialize(rules.read_gold(spark, medium_dir), "gold")
    full_pdf, train_only_pdf = (
        volume.forecast_year(df, 2025).toPandas().sort_values(["body", "month"])
        for df in (gold_df, gold_df.where(gold_df.decision_date < HOLDOUT_FROM))
    )
    assert list(full_pdf.forecast) == pytest.approx(list(train_only_pdf.forecast))
    errors = (
        full_pdf[["forecast", "n_year_before"]]
        .sub(full_pdf.n_actual, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast < 0.85 * errors.n_year_before


def test_forecast_estimates_seasonality_from_all_years(spark):
    def forecast_june(peak_in_2015: int) -> float:
        days = [
            date(year, month, 1) for year in range(2015, 2025) for month in range(1, 13)
        ]
        days += [date(2015, 6, 1)] * peak_in_2015
        gold_df = create_small_df(
            spark, [("A", day) for day in days], "body string, decision_date date"
        )
        return (
            volume.forecast_year(gold_df, 2025)
            .where("month = '2025-06'")
            .first()
            .forecast
        )

    assert forecast_june(500) > 1.1 * forecast_june(0)


def test_unknown_filing_year_is_distinct_feature_value(spark):
    group_by_case_number = {
        "SIGILO": "OUTRAS CLASSES",
        "0000001-45.2030.8.99.0001": "APELACAO",
    }
    schema = "case_number string, class_group string, body string, decision_type string"
    train_df = create_small_df(
        spark,
        [(*pair, "A", "ACORDAO") for pair in group_by_case_number.items()] * 50,
        schema,
    )
    train_df = train_df.withColumn("decision_date", F.lit(date(2024, 1, 1)))
    suggestions_df = missing_class.suggest_groups(train_df, train_df.distinct())
    assert (
        dict(collect_rows(suggestions_df.select("case_number", "suggested_group")))
        == group_by_case_number
    )


def test_injected_anomalies_are_flagged_with_expected_reason(spark):
    rng = random.Random(8)
    start = date(2024, 1, 1)
    records = []
    anomaly_by_day = {70: "size", 80: "size", 92: "defect", 101: "mix"}
    anomaly_by_day |= dict.fromkeys(range(112, 117), "missing")
    for day in (day for day in range(122) if anomaly_by_day.get(day) != "missing"):
        n_rows = {70: 8, 80: 400}.get(
            day, rng.randrange(110, 130) if day % 7 < 5 else 30
        )
        ingested_at = datetime(2024, 1, 1, 6) + timedelta(days=day)
        for _ in range(n_rows):
            body = f"TURMA {rng.randrange(2 if day == 101 else 10)}"
            case_class = (
                "" if rng.random() < (0.3 if day == 92 else 0.01) else "APELAÇÃO"
            )
            records.append(
                make_decision(
                    "a", nomeorgjulg=body, classe=case_class, _ingested_at=ingested_at
                )
            )
    flagged_df = loads.score_loads(frame(spark, "raw_decisions", records)).where(
        "is_anomalous"
    )
    assert {
        (row.load_date - start).days: row.reasons for row in flagged_df.collect()
    } == anomaly_by_day


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_anomaly_flag_is_null_during_warmup_and_has_few_false_positives(
    spark, request, tables
):
    scored_pdf = loads.flag_anomalous_loads(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    anomaly_flags = scored_pdf.sort_values("load_date").is_anomalous
    assert anomaly_flags[:28].isna().all() and anomaly_flags[28:].notna().all()
    assert anomaly_flags[28:].mean() < 0.02


def test_flagged_staged_loads_match_extreme_outliers(spark, large_dir):
    staged_pdf = pd.read_parquet(f"{large_dir}/staged_decisions.parquet")
    body_codes_by_day = staged_pdf.groupby(staged_pdf._ingested_at.dt.date).codorgjulg
    scored_pdf = (
        loads.flag_staged_loads(spark, large_dir)
        .toPandas()
        .set_index("load_date")
        .sort_index()
    )
    weekdays = pd.to_datetime(scored_pdf.index).dayofweek
    size_ratio = scored_pdf.n_rows / scored_pdf.n_rows.groupby(weekdays).transform(
        "median"
    )
    top_share_by_day = body_codes_by_day.agg(
        lambda codes: codes.value_counts(normalize=True).max()
    )
    top_body_share = top_share_by_day.reindex(scored_pdf.index)
    is_outlier = (
        ~size_ratio.between(0.5, 2)
        | (scored_pdf.faulty_share > 0.2)
        | (top_body_share > 0.5)
    )
    assert is_outlier.sum() >= 10 and (scored_pdf.is_anomalous == is_outlier)[28:].all()


def test_later_loads_do_not_change_earlier_scores(spark, medium_dir):
    scored_df = loads.flag_anomalous_loads(spark, medium_dir)
    earlier_raw_df = spark.read.parquet(f"{medium_dir}/raw_decisions.parquet").where(
        "year(_ingested_at) < 2023"
    )
    earlier_scored_df = loads.score_loads(earlier_raw_df, today=date(2022, 12, 31))
    assert_same_table(
        earlier_scored_df.toArrow(), scored_df.where("year(load_date) < 2023").toArrow()
    )


def test_approx_time_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    nullable_millis = table(data_dir, "loaded_cleaned").millis
    times = nullable_millis.map(lambda millis: millis or 0).to_numpy("int64")
    quantiles = collect_rows(summaries.approx_time_quantiles(spark, data_dir))
    assert [percentile for percentile, _, _ in quantiles] == list(range(1, 100))
    for percentile, time, n_rows in quantiles:
        assert time in times and n_rows == len(times)
        assert (
            (times < time).mean() - 0.001
            <= percentile / 100
            <= (times <= time).mean() + 0.001
        )


def test_approx_frequent_cases_finds_all_heavy_hitters_with_exact_counts(
    spark, data_dir
):
    counts = table(data_dir, "loaded_cleaned").case_number.value_counts().drop("")
    expected = [
        (case_number, n, counts.sum())
        for case_number, n in counts[500 * counts >= counts.sum()].items()
    ]
    assert sorted(
        collect_rows(summaries.approx_frequent_cases(spark, data_dir))
    ) == sorted(expected)


def test_seeded_sample_is_one_percent_of_raw_records(spark, data_dir):
    raw_counts = collect_row_counts(
        run_sql(data_dir, sql("bronze_decisions")).select(SOURCE_COLUMNS)
    )
    sample_counts = collect_row_counts(summaries.seeded_sample(spark, data_dir))
    assert (
        sample_counts <= raw_counts
        and sample_counts.total() == raw_counts.total() // 100
    )


@pytest.mark.parametrize(
    "job",
    [
        loads.flag_anomalous_loads,
        missing_class.suggest_missing_class,
        profiles.cluster_judges,
        single_judge.judge_body_effects,
        single_judge.predict_single_judge,
        summaries.approx_distinct_cases,
        summaries.approx_frequent_cases,
        summaries.approx_time_quantiles,
        summaries.sampled_rate_estimate,
        summaries.seeded_sample,
        volume.forecast_monthly_volume,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_effects_are_empty_when_all_decisions_have_same_type(spark, tmp_path):
    records = [make_decision(_id, nomeorgjulg="TURMA") for _id in "ab"]
    data_dir = write_tables(tmp_path, raw_decisions=records)
    assert single_judge.judge_body_effects(spark, data_dir).isEmpty()
