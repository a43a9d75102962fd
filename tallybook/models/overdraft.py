"""Predict the risk that an account with a non-negative balance is overdrawn within two weeks.

Training uses historical snapshots whose labels were known by the cutoff, so no data from the cutoff
onward leaks into the model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log1p,
    struct,
    unix_micros,
    when,
)

from tallybook.functions.money import log_magnitude
from tallybook.functions.times import DAY, timestamp_lit_from_micros
from tallybook.schemas import LINE_ORDER
from tallybook.sources.workspace import cached

HORIZON = 14 * DAY
FEATURES = [
    "balance_level",
    "cushion",
    "pace",
    "recent_pace",
    "debit_share",
    "overdrawn_share",
]

_RECENT_WINDOW = 28 * DAY
_TRAINING_STEP = 7 * DAY


def build_overdraft_features(
    journal: DataFrame, snapshot_dates: Sequence[int]
) -> DataFrame:
    """Build features and the ``overdrawn`` label per account and snapshot date (in epoch microseconds).

    Only accounts with a non-negative balance as of the snapshot date are included.
    """
    lines = journal.withColumn("date", explode(lit(list(snapshot_dates))))
    age = col("date") - unix_micros("created_at")
    is_past = age > 0
    is_overdrawn = col("balance_after") < 0
    accounts = (
        lines.filter(age > -HORIZON)
        .groupBy("account_id", "date")
        .agg(
            F.max(when(is_past, struct(*LINE_ORDER, "balance_after")))[
                "balance_after"
            ].alias("balance_cents"),
            count_if(is_past).alias("lines"),
            count_if(is_past & (age <= _RECENT_WINDOW)).alias("recent_lines"),
            count_if(is_past & (col("amount_cents") < 0)).alias("debits"),
            count_if(is_past & is_overdrawn).alias("overdrawn_lines"),
            F.sum(when(is_past, log_magnitude().cast("decimal(8, 6)")))
            .cast("double")
            .alias("total_level"),
            bool_or(~is_past & is_overdrawn).alias("overdrawn"),
        )
    )
    geometric_mean_amount = exp(col("total_level") / col("lines"))
    return accounts.filter("balance_cents >= 0").select(
        "account_id",
        "balance_cents",
        "overdrawn",
        log_magnitude("balance_cents").alias("balance_level"),
        log1p(col("balance_cents") / geometric_mean_amount).alias("cushion"),
        log1p("lines").alias("pace"),
        log1p("recent_lines").alias("recent_pace"),
        ((col("debits") + 1) / (col("lines") + 2)).alias("debit_share"),
        (col("overdrawn_lines") / col("lines")).alias("overdrawn_share"),
    )


def fit(journal: DataFrame, cutoff: int, num_snapshots: int) -> PipelineModel:
    """Fit a logistic regression on ``num_snapshots`` weekly snapshots of the lines created before ``cutoff``.

    If the training data lacks either class, the model predicts the smoothed base rate for every account.
    """
    dates = [cutoff - HORIZON - step * _TRAINING_STEP for step in range(num_snapshots)]
    snapshots = build_overdraft_features(
        journal.filter(col("created_at") < timestamp_lit_from_micros(cutoff)), dates
    )
    with cached(
        snapshots.select(*FEATURES, col("overdrawn").cast("double").alias("label"))
    ) as examples:
        total, overdrawn = examples.agg(count("*"), count_if(col("label") > 0)).first()
        if 0 < overdrawn < total:
            stages = [
                VectorAssembler(inputCols=FEATURES, outputCol="features"),
                LogisticRegression(regParam=0.003),
            ]
        else:
            stages = [
                SQLTransformer(
                    statement=f"SELECT *, {(overdrawn + 1) / (total + 2)!r}D AS risk FROM __THIS__"
                )
            ]
        return Pipeline(stages=stages).fit(examples)


def predict_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``risk`` to the output of :func:`build_overdraft_features`.

    The risk is rounded to remove floating-point noise caused by summation order during training.
    """
    predictions = model.transform(features)
    risk = (
        col("risk")
        if "risk" in predictions.columns
        else vector_to_array("probability")[1]
    )
    return predictions.select(*features.columns, F.round(risk, 8).alias("risk"))
