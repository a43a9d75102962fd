"""Jobs that train a model on the journal, save it under ``model`` and run inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallybook.functions.times import epoch_micros
from tallybook.models import anomalies, overdraft, segments, volume
from tallybook.plans.locations import resolve_output_dir
from tallybook.schemas import JOURNAL
from tallybook.sources.folders import read_table
from tallybook.sources.tables import write_rows
from tallybook.sources.workspace import materialize


def segment_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, count: int = 4
) -> DataFrame:
    """Cluster accounts into segments by posting frequency, credit share and typical amount."""
    features_df = materialize(
        segments.build_segment_features(read_table(spark, data_dir, JOURNAL))
    )
    if features_df.isEmpty():
        return features_df.withColumn("segment", lit(0))
    model = segments.fit(features_df, count)
    model.save(_get_model_path(spark, output_dir))
    return segments.assign(model, features_df)


def predict_overdraft(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: str = "2025-03-18T00:00Z",
    training_dates: int = 5,
) -> DataFrame:
    """Return the predicted two-week overdraft risk and actual outcome for each account not overdrawn at the cutoff.

    The model is trained on the last ``training_dates`` weeks whose outcome was known at the cutoff, so
    each account contributes at most that many labelled rows.
    """
    journal_df = read_table(spark, data_dir, JOURNAL)
    cutoff_micros = epoch_micros(cutoff)
    model = overdraft.fit(journal_df, cutoff_micros, training_dates)
    model.save(_get_model_path(spark, output_dir))
    return overdraft.predict_risk(
        model, overdraft.build_overdraft_features(journal_df, [cutoff_micros])
    ).drop(*overdraft.FEATURES)


def forecast_hourly_postings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: str = "2025-03-25T00:00Z",
) -> DataFrame:
    """Return forecast and actual hourly posting counts for the week after the cutoff, for topic capacity planning."""
    cutoff_micros = epoch_micros(cutoff)
    hourly_counts_df = materialize(
        volume.hourly_counts(read_table(spark, data_dir, JOURNAL), cutoff_micros)
    )
    model_df = write_rows(
        volume.fit(hourly_counts_df, cutoff_micros), _get_model_path(spark, output_dir)
    )
    return volume.forecast(model_df, hourly_counts_df)


def score_unusual_postings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = 8,
) -> DataFrame:
    """Score each posting for anomalies against its account's usual amounts and hours, to detect typos and abuse.

    The default threshold corresponds to an amount four standard deviations from the mean on a log scale.
    """
    journal_df = read_table(spark, data_dir, JOURNAL)
    profiles_df = write_rows(
        anomalies.fit(journal_df), _get_model_path(spark, output_dir)
    )
    return anomalies.score_anomalies(journal_df, profiles_df, threshold)


def _get_model_path(spark: SparkSession, output_dir: str | None) -> str:
    return f"{resolve_output_dir(spark, output_dir)}/model"
