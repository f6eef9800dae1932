"""Classify addresses by entity type, using analyst tags as labels and transfer behaviour as features."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import SECONDS_PER_DAY
from ledgerloom.models.examples import to_weighted_examples
from ledgerloom.operators.wallets import UNKNOWN_ENTITY
from ledgerloom.scaling.joins import skew_join
from ledgerloom.sources.scratch import materialize

# Tagged addresses ending in these hex digits, about a quarter of them, are held out as the test set.
TEST_SPLIT_DIGITS = ("0", "1", "2", "3")

# Transfer dimensions whose distinct values are counted per address, and the SQL expressions that define them.
_FEATURE_DIMENSIONS = {
    "party": "other",
    "amount": "token, amount_raw",
    "day": f"floor(epoch_s / {SECONDS_PER_DAY})",
}


def get_unanimous_labels(tags: DataFrame) -> DataFrame:
    """Return the ``label`` of each lowercased address whose tags all agree on the entity type."""
    labels = tags.groupBy(F.lower("address").alias("address")).agg(
        F.min("entity_type").alias("label"), F.max("entity_type").alias("last")
    )
    return labels.filter("label = last").drop("last")


def build_address_features(transfers: DataFrame) -> DataFrame:
    """Compute numeric features for each non-null address across tokens. None is derived from the address string.

    The features cover how often an address sends and receives, the cardinality of its counterparties, amounts and
    days, and the share of those seen in both directions. That overlap is useful because a deposit address forwards
    the amounts it receives, and a bot trades back and forth with the same counterparties.
    """
    entries = transfers.selectExpr(
        "token",
        "epoch_s",
        "amount_raw",
        """stack(2, from_addr, to_addr, true, caller != from_addr, to_addr, from_addr, false, false)
           AS (address, other, outgoing, delegated)""",
    ).filter("address IS NOT NULL")
    stack_args = ", ".join(
        f"'{dimension}', xxhash64({columns})"
        for dimension, columns in _FEATURE_DIMENSIONS.items()
    )
    value_stats = (
        entries.selectExpr(
            "*", f"stack({len(_FEATURE_DIMENSIONS)}, {stack_args}) AS (facet, variant)"
        )
        .groupBy("address", "facet", "variant")
        .agg(
            F.expr("count_if(outgoing) AS sent"),
            F.expr("count_if(NOT outgoing) AS received"),
            F.expr("count_if(delegated) AS delegated"),
            F.expr("min(epoch_s) AS first_seen"),
            F.expr("max(epoch_s) AS last_seen"),
        )
    )

    sent, received = (
        f"sum({direction}) FILTER (WHERE facet = 'day')"
        for direction in ("sent", "received")
    )
    feature_exprs = {
        "sent": sent,
        "received": received,
        "sent_share": f"{sent} / ({sent} + {received})",
        "delegated_share": "sum(delegated) / greatest(sum(sent), 1)",
        "lifetime_s": "max(last_seen) - min(first_seen)",
        "pace_s": f"(max(last_seen) - min(first_seen)) / ({sent} + {received})",
    }
    for dimension in _FEATURE_DIMENSIONS:
        filter_clause = f"FILTER (WHERE facet = '{dimension}')"
        feature_exprs |= {
            f"{dimension}_variants": f"count(*) {filter_clause}",
            f"{dimension}_variety_out": f"count_if(sent > 0) {filter_clause} / greatest({sent}, 1)",
            f"{dimension}_variety_in": f"count_if(received > 0) {filter_clause} / greatest({received}, 1)",
            f"{dimension}_both_ways": f"avg(int(sent > 0 AND received > 0)) {filter_clause}",
        }
    return value_stats.groupBy("address").agg(
        *(F.expr(f"double({sql}) AS {name}") for name, sql in feature_exprs.items())
    )


def predict_entity_types(
    transfers: DataFrame, tags: DataFrame, seed: int = 0
) -> DataFrame:
    """Return each address with its ``label``, its ``split`` and the ``predicted_type`` from a random forest.

    The model is trained on the ``train`` split only, with balanced class weights so that rare types count equally.
    """
    features = build_address_features(transfers)
    split = (
        F.when(F.isnull("label"), "unlabelled")
        .when(F.substring("address", -1, 1).isin(*TEST_SPLIT_DIGITS), "test")
        .otherwise("train")
    )
    addresses = materialize(
        features.join(get_unanimous_labels(tags), "address", "left").withColumn(
            "split", split
        )
    )
    assembler = VectorAssembler(inputCols=features.columns[1:], outputCol="features")
    train_df = addresses.filter("split = 'train'")

    indexer = StringIndexer(
        inputCol="label", outputCol="type", stringOrderType="alphabetAsc"
    ).fit(train_df)
    classes = list(indexer.labelsArray[0])
    if len(classes) < 2:
        predictions = addresses.withColumn(
            "predicted_type", F.lit(classes[0] if classes else UNKNOWN_ENTITY)
        )
    else:
        class_counts = materialize(
            train_df.groupBy("label").agg(F.expr("count(*) AS size"))
        )
        examples = skew_join(
            to_weighted_examples(train_df, [*assembler.getInputCols(), "label"]),
            class_counts,
            ["label"],
        )
        examples = indexer.transform(
            assembler.transform(examples.withColumn("weight", F.expr("count / size")))
        )
        classifier = RandomForestClassifier(
            labelCol="type", weightCol="weight", numTrees=40, maxDepth=7, seed=seed
        )
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_type", labels=classes
        )
        predictions = label_decoder.transform(
            classifier.fit(examples).transform(assembler.transform(addresses))
        )
    return predictions.select("address", "label", "split", "predicted_type")
