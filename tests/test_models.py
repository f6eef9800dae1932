"""Tests for model quality on held-out labels and for behavior on degenerate training data."""

from collections import defaultdict
from datetime import date

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.models.exits import build_holder_features
from ledgerloom.operators.ledger import build_daily_ledger
from ledgerloom.queries import predictions
from ledgerloom.queries.shared_sql import JOURNAL_CTE, LEDGER_CTE
from ledgerloom.sources.inputs import Inputs
from tests import awkward
from tests.building import address, token, make_transfer
from tests.comparing import assert_same_rows, fetch_sql_rows


def test_entity_type_balanced_accuracy_on_test_split(spark, sample_folder):
    correct_by_label = defaultdict(list)
    for row in (
        predictions.entity_type_model(spark, sample_folder)
        .filter("split = 'test'")
        .collect()
    ):
        correct_by_label[row.label].append(row.predicted_type == row.label)
    assert len(correct_by_label) == 5
    assert (
        np.mean([np.mean(is_correct) for is_correct in correct_by_label.values()])
        >= 0.6
    )


def test_held_out_labels_do_not_affect_predictions(extract):
    def predict_types(test_label):
        labels = [
            (address(n), test_label if n % 16 < 4 else "ab"[n % 2]) for n in range(60)
        ]
        predictions_df = predictions.entity_type_model(
            extract.spark, extract.write(address_labels=labels).folder
        )
        return dict(predictions_df.select("address", "predicted_type").collect())

    awkward.write_random_inputs(extract)
    assert predict_types("a") == predict_types("something else")


def test_model_trains_only_on_unambiguous_training_labels(extract):
    rows = [
        make_transfer("2024-01-01", "0xa", receiver, 1)
        for receiver in ("0xb", "0xc", "0x1", None)
    ]
    labels = [
        ("0xA", "bot"),
        ("0xa", "bot"),
        ("0xa", None),
        ("0xb", "bot"),
        ("0xb", "Bot"),
    ]
    labels += [("0x1", "merchant"), ("0xf", "never seen")]
    extract.write(tokens=[token()], token_transfers=rows, address_labels=labels)
    assert_same_rows(
        predictions.entity_type_model(extract.spark, extract.folder).collect(),
        [
            ("0xa", "bot", "train", "bot"),
            ("0xb", None, "unlabelled", "bot"),
            ("0xc", None, "unlabelled", "bot"),
            ("0x1", "merchant", "test", "bot"),
        ],
    )
    extract.write(address_labels=[])
    untrained_predictions = predictions.entity_type_model(
        extract.spark, extract.folder
    ).collect()
    assert {row.predicted_type for row in untrained_predictions} == {"unknown"}


def test_segments_have_low_within_cluster_variance(spark, sample_folder):
    actual = predictions.wallet_segments(spark, sample_folder).collect()
    features_sql = f"""
        WITH {JOURNAL_CTE}
        SELECT token, address, count(*) FILTER (side = 'credit'), count(*) FILTER (side = 'debit'),
               count(DISTINCT date_utc), max(date_utc) - min(date_utc)
        FROM entries WHERE address IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        [row[:-1] for row in actual], fetch_sql_rows(sample_folder, features_sql)
    )

    points = np.log1p([row[2:-1] for row in actual])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in actual])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.9
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()


def test_all_identical_wallets_form_a_single_segment(extract):
    extract.write(
        tokens=[token()],
        token_transfers=[
            make_transfer("2024-01-01", name, name, None) for name in "abc"
        ],
    )
    actual = predictions.wallet_segments(extract.spark, extract.folder).collect()
    assert len(actual) == 3 and len({row.segment for row in actual}) == 1


def test_exited_holders_score_higher_than_retained_holders(spark, sample_folder):
    actual = predictions.holder_exit_model(spark, sample_folder).collect()
    outcomes_sql = f"""
        WITH {LEDGER_CTE}, cut AS (SELECT max(date_utc) - 90 AS day FROM ledger)
        SELECT token, address, l.balance, latest.status_simple = 'Out'
        FROM ledger l JOIN cut ON l.date_utc <= day AND day < l.next_date JOIN latest USING (token, address)
        WHERE l.status_simple = 'In'"""
    assert_same_rows(
        [row[:-1] for row in actual], fetch_sql_rows(sample_folder, outcomes_sql)
    )

    assert all(0 <= row.exit_score <= 1 for row in actual)
    exited, retained = (
        np.array([row.exit_score for row in actual if row.exited == outcome])
        for outcome in (True, False)
    )
    assert (np.sign(exited[:, None] - retained).mean() + 1) / 2 >= 0.6


def test_features_do_not_leak_data_after_cutoff(spark, sample_folder):
    inputs = Inputs(spark, sample_folder)
    cutoff = date(2024, 6, 1)
    ledger_df = build_daily_ledger(inputs.listed_transfers(), inputs.tokens())
    with_future, without_future = (
        build_holder_features(df, inputs.tokens(), [cutoff], 90)
        .drop("exited")
        .collect()
        for df in (ledger_df, ledger_df.filter(F.expr(f"date_utc <= DATE '{cutoff}'")))
    )
    assert with_future
    assert_same_rows(with_future, without_future)


def test_exit_score_defaults_to_half_without_training_data(extract):
    rows = [
        make_transfer("2024-01-01", "M", "A", 500),
        make_transfer("2024-03-31", "A", None, 500),
    ]
    extract.write(tokens=[token()], token_transfers=rows)
    scored_df = predictions.holder_exit_model(extract.spark, extract.folder)
    assert_same_rows(scored_df.collect(), [("AAA", "A", 500.0, True, 0.5)])
