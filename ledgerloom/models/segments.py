"""Cluster wallets into behavioural segments by the frequency and duration of their activity."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.models.examples import to_weighted_examples
from ledgerloom.operators.ledger import WALLET_KEY, build_ledger_entries
from ledgerloom.scaling.actions import cached
from ledgerloom.sources.scratch import materialize

NUM_SEGMENTS = 5
FEATURES = ("in_tx_count", "out_tx_count", "active_days", "span_days")

# Maximum ratio of within-cluster to total variance at which a model is accepted without trying another seed.
_MAX_UNEXPLAINED_VARIANCE = 1 / 3


def build_activity_features(transfers: DataFrame) -> DataFrame:
    """Compute in and out transfer counts, active days and activity span in days per token and non-null address."""
    entries = build_ledger_entries(transfers).filter("address IS NOT NULL")
    activity = entries.groupBy(*WALLET_KEY).agg(
        F.expr("count_if(side = 'credit') AS in_tx_count"),
        F.expr("count_if(side = 'debit') AS out_tx_count"),
        F.expr("count(DISTINCT date_utc) AS active_days"),
        F.expr("datediff(max(date_utc), min(date_utc)) AS span_days"),
    )
    return activity.select("token", "address", *FEATURES)


def segment_wallets(
    transfers: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    seeds: Sequence[int] = (0, 1, 2),
) -> DataFrame:
    """Add a k-means ``segment`` to the output of ``build_activity_features``, fitted on standardised log features.

    The next seed is tried only if the best model so far has an empty cluster or too much unexplained variance.
    """
    wallets = materialize(build_activity_features(transfers))
    wallet_count, *feature_stats = wallets.selectExpr(
        "count(*)",
        *(
            f"struct(avg(log1p({name})), stddev_pop(log1p({name})))"
            for name in FEATURES
        ),
    ).first()
    z_scores = {
        f"{name}_z": (F.log1p(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
        if stddev
    }
    if not z_scores:
        return wallets.withColumn("segment", F.lit(0))

    def assemble_features(df: DataFrame) -> DataFrame:
        return VectorAssembler(
            inputCols=list(z_scores), outputCol="features"
        ).transform(df.withColumns(z_scores))

    models = {}
    train_df = assemble_features(to_weighted_examples(wallets, FEATURES)).select(
        "features", "count"
    )
    with cached(train_df):
        for seed in seeds:
            model = KMeans(
                k=num_segments,
                weightCol="count",
                predictionCol="segment",
                tol=0.02,
                seed=seed,
            ).fit(train_df)
            # Standardised features have unit variance, so the total variance equals the number of features.
            unexplained_variance = model.summary.trainingCost / (
                wallet_count * len(z_scores)
            )
            models[list(model.summary.clusterSizes).count(0), unexplained_variance] = (
                model
            )
            if min(models) <= (0, _MAX_UNEXPLAINED_VARIANCE):
                break
    return (
        models[min(models)]
        .transform(assemble_features(wallets))
        .select(*wallets.columns, "segment")
    )
