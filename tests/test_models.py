"""Tests that evaluate models on held-out data or injected anomalies."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tallybook.models import segments
from tallybook.plans import learning, learning_sql
from tallybook.schemas import JOURNAL
from tests.support import at, make_dataframe, append_rows, query, rows


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def copy_journal_before_cutoff(source_dir: str, target_dir, cutoff: str) -> str:
    return append_rows(
        target_dir,
        JOURNAL,
        rows(
            query(
                source_dir,
                f"FROM journal_lines WHERE created_at < TIMESTAMPTZ '{cutoff}'",
            )
        ),
    )


@pytest.mark.parametrize("data", ["small_ledger", "large_ledger"])
def test_accounts_are_assigned_to_nearest_centroid(spark, request, out, data):
    data = request.getfixturevalue(data)
    accounts_pdf = (
        learning.segment_accounts(spark, data, out)
        .toArrow()
        .to_pandas()
        .sort_values("account_id")
    )
    features = accounts_pdf[segments.FEATURES]
    assert np.allclose(
        features,
        query(data, learning_sql.ACCOUNT_FEATURES).to_pandas(),
        rtol=1e-12,
        atol=0,
    )

    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(accounts_pdf.segment).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == accounts_pdf.segment).mean() >= 0.98

    new_account_df = segments.build_segment_features(
        make_dataframe(spark, JOURNAL, [(1, "new", "t", 500, 1, 500, at())])
    )
    assert segments.assign(
        PipelineModel.load(f"{out}/model"), new_account_df
    ).first().segment in range(4)


def test_identical_accounts_share_one_segment(spark, tmp_path):
    data_dir = append_rows(
        tmp_path, JOURNAL, [(i, f"a{i}", f"t{i}", 5, 1, 5, at()) for i in range(3)]
    )
    assert len(set(rows(learning.segment_accounts(spark, data_dir), "segment"))) == 1


@pytest.mark.parametrize("cutoff", ["2025-03-18", "2025-02-10"])
def test_overdraft_risk_outperforms_balance_baseline(spark, large_ledger, cutoff):
    predictions = learning.predict_overdraft(
        spark, large_ledger, cutoff=cutoff
    ).toArrow()
    reference_sql = learning_sql.OVERDRAFT_OUTCOMES.format(cutoff=cutoff)
    assert rows(predictions, "account_id", "balance_cents", "overdrawn") == rows(
        query(large_ledger, reference_sql)
    )
    accounts_pdf = predictions.to_pandas()
    assert accounts_pdf.risk.between(0, 1).all()
    baseline_auc = area_under_curve(-accounts_pdf.balance_cents, accounts_pdf.overdrawn)
    assert area_under_curve(accounts_pdf.risk, accounts_pdf.overdrawn) > baseline_auc


def test_overdraft_risk_has_no_future_data_leakage(spark, sample_ledger, tmp_path):
    data_dirs = (
        sample_ledger,
        copy_journal_before_cutoff(sample_ledger, tmp_path, "2025-03-18"),
    )
    full_result, truncated_result = (
        rows(learning.predict_overdraft(spark, data_dir), "account_id", "risk")
        for data_dir in data_dirs
    )
    assert full_result == truncated_result


def test_predicts_risk_without_historical_overdrafts(spark, tmp_path):
    data_dir = append_rows(tmp_path, JOURNAL, [(1, "a", "t", 5, 1, 5, at(days=-90))])
    assert rows(learning.predict_overdraft(spark, data_dir)) == [
        ("a", 5, False, pytest.approx(1 / 7))
    ]


@pytest.mark.parametrize("cutoff", ["2025-03-25", "2025-02-06"])
def test_forecast_outperforms_previous_week_baselines(spark, large_ledger, cutoff):
    hourly_counts = dict(
        rows(query(large_ledger, learning_sql.HOURLY_LINES.format(cutoff=cutoff)))
    )
    previous_week, actual = (
        np.array([hourly_counts.get(start + hour, 0) for hour in range(168)])
        for start in (-168, 0)
    )
    _, reported, forecast = zip(
        *rows(learning.forecast_hourly_postings(spark, large_ledger, cutoff=cutoff))
    )
    assert list(reported) == list(actual)
    forecast_mae, *baseline_maes = (
        np.abs(prediction - actual).mean()
        for prediction in (forecast, previous_week, previous_week.mean())
    )
    assert forecast_mae < min(baseline_maes)


def test_forecast_has_no_future_data_leakage(spark, sample_ledger, tmp_path):
    data_dirs = (
        sample_ledger,
        copy_journal_before_cutoff(sample_ledger, tmp_path, "2025-03-25"),
    )
    full_result, truncated_result = (
        rows(learning.forecast_hourly_postings(spark, data_dir).drop("actual_lines"))
        for data_dir in data_dirs
    )
    assert full_result == truncated_result


def test_forecast_is_robust_to_volume_spike_and_timestamp_outlier(spark, tmp_path):
    timestamps = [at(hours=-hour) for hour in range(1, 4 * 168) for _ in range(10)]
    timestamps += 3_000 * [at(hours=-5)] + [at(days=-9_000)]
    data_dir = append_rows(
        tmp_path,
        JOURNAL,
        [(i, "a", f"t{i}", 1, i, i, ts) for i, ts in enumerate(timestamps)],
    )
    forecast = rows(
        learning.forecast_hourly_postings(spark, data_dir, cutoff="2025-03-01"),
        "forecast_lines",
    )
    assert len(forecast) == 168
    assert all(8 < line_count < 16 for (line_count,) in forecast)


def test_injected_amount_outliers_score_highest(spark, large_ledger, tmp_path):
    lines = rows(query(large_ledger, "FROM journal_lines"))
    outlier_ids = {
        line[0]
        for line in random.Random(1).sample(
            [line for line in lines if 0 < abs(line[3]) < 10**9], 200
        )
    }
    modified_lines = [
        (*line[:3], line[3] * 1000, *line[4:]) if line[0] in outlier_ids else line
        for line in lines
    ]
    scored_pdf = (
        learning.score_unusual_postings(
            spark, append_rows(tmp_path, JOURNAL, modified_lines)
        )
        .toArrow()
        .to_pandas()
    )
    is_outlier = scored_pdf.id.isin(outlier_ids)
    assert len(scored_pdf) == len(lines) and np.isfinite(scored_pdf.score).all()
    assert area_under_curve(scored_pdf.score, is_outlier) > 0.98
    assert (scored_pdf.reason[is_outlier] == "large_amount").mean() > 0.8
    assert scored_pdf.reason[~is_outlier].notna().mean() < 0.01


def test_night_posting_is_anomalous_only_for_daytime_account(spark, tmp_path):
    posting_hours = [("day", 13)] * 300 + [("night", 2)] * 300 + [("day", 2)]
    lines = [
        (i, account, f"t{i}", 100, i, 0, at(days=-i, hours=hour))
        for i, (account, hour) in enumerate(posting_hours)
    ]
    scored_df = learning.score_unusual_postings(
        spark, append_rows(tmp_path, JOURNAL, lines), threshold=3
    )
    assert rows(scored_df.where("reason IS NOT NULL"), "id", "reason") == [
        (600, "odd_hour")
    ]
