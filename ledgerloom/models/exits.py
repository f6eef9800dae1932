"""Predict which holders will have exited their position by the end of a forecast horizon."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.ledger import WALLET_KEY
from ledgerloom.scaling.joins import broadcast_if_small
from ledgerloom.sources.scratch import materialize

HORIZON_DAYS = 90

# Aggregates over a wallet's ledger rows up to the cutoff. ``age`` is the number of days from a row to the cutoff.
_FEATURES = {
    "days_idle": "log1p(min(age))",
    "days_known": "log1p(max(age))",
    "days_without_sale": "log1p(coalesce(min(if(daily_change < 0, age, NULL)), max(age)))",
    "active_days": "log1p(count(age))",
    "active_once": "count(age) = 1",
    "recent_days": "log1p(count_if(age < 30))",
    "selling_share": "count_if(age >= 0 AND daily_change < 0) / greatest(count(age), 1)",
    "days_out": "log1p(count_if(age >= 0 AND status_simple = 'Out'))",
    "share_of_peak": "try_divide(min_by(balance, age), max(if(age >= 0, balance, NULL)))",
    "last_change": "tanh(try_divide(min_by(daily_change, age), min_by(balance, age)))",
    "share_of_supply": "ln(try_divide(min_by(balance, age), max(supply)))",
}


def build_holder_features(
    ledger: DataFrame, tokens: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Return the holders at each ``cutoff``, with point-in-time features and the end-of-horizon ``exited`` label."""
    daily_balances = (
        ledger.filter("address IS NOT NULL")
        .join(
            broadcast_if_small(tokens.selectExpr("token", "double(supply) AS supply")),
            "token",
        )
        .withColumn(
            "cutoff",
            F.explode(F.array(*(F.expr(f"DATE '{cutoff}'") for cutoff in cutoffs))),
        )
        .filter(f"date_utc <= cutoff + {horizon_days}")
        .withColumn(
            "age", F.expr("if(date_utc <= cutoff, datediff(cutoff, date_utc), NULL)")
        )
    )
    wallets = daily_balances.groupBy(*WALLET_KEY, "cutoff").agg(
        F.expr("min_by(status_simple = 'In', age) AS holding"),
        F.expr("min_by(balance, age) AS cutoff_balance"),
        F.expr("max_by(status_simple = 'Out', date_utc) AS exited"),
        *(
            F.expr(f"coalesce(double({sql}), 0) AS {name}")
            for name, sql in _FEATURES.items()
        ),
    )
    return wallets.filter("holding").drop("holding")


def predict_exits(
    ledger: DataFrame,
    tokens: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
    num_training_cutoffs: int = 4,
) -> DataFrame:
    """Give each holder at the cutoff an ``exit_score``, the probability of holding only dust at the end of the horizon.

    A logistic regression is trained on earlier cutoffs whose outcomes were known by ``cutoff``, so no later data leaks
    into the scores. ``exited`` is the actual outcome in the ledger at the end of the horizon, for evaluation.
    ``num_training_cutoffs`` is the number of earlier cutoffs, spaced half a horizon apart. It caps the number of
    training examples per wallet.
    """
    training_cutoffs = [
        cutoff - timedelta(horizon_days + step * horizon_days // 2)
        for step in range(num_training_cutoffs)
    ]
    holders = materialize(
        build_holder_features(
            ledger, tokens, sorted({cutoff, *training_cutoffs}), horizon_days
        )
    )
    features_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(holders)
    train_df = features_df.filter(f"cutoff < DATE '{cutoff}'").withColumn(
        "label", F.col("exited").cast("double")
    )
    scoring_df = features_df.filter(f"cutoff = DATE '{cutoff}'")

    exit_rate = train_df.agg(F.avg("label")).first()[0]
    if exit_rate in (None, 0.0, 1.0):
        predictions = scoring_df.withColumn(
            "exit_score", F.lit(0.5 if exit_rate is None else exit_rate)
        )
    else:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
        predictions = model.transform(scoring_df).withColumn(
            "exit_score", vector_to_array("probability")[1]
        )
    return predictions.select(
        "token", "address", "cutoff_balance", "exited", "exit_score"
    )


def get_backtest_cutoff(
    last_day: date | None, horizon_days: int = HORIZON_DAYS
) -> date:
    """Return the latest cutoff whose outcome is known by ``last_day``, or an arbitrary date for an empty history."""
    return (last_day or date(1970, 1, 1)) - timedelta(horizon_days)
