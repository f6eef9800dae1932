"""Queries that train models on wallet behaviour and return their predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import utc_date
from ledgerloom.models.entity_types import predict_entity_types
from ledgerloom.models.exits import get_backtest_cutoff, predict_exits
from ledgerloom.models.segments import segment_wallets
from ledgerloom.operators.ledger import build_daily_ledger
from ledgerloom.sources.inputs import Inputs


def entity_type_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each address's entity type using a model trained on analyst labels."""
    inputs = Inputs(spark, folder)
    return predict_entity_types(inputs.listed_transfers(), inputs.address_labels())


def wallet_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each wallet to one of five segments by activity frequency and duration."""
    return segment_wallets(Inputs(spark, folder).listed_transfers())


def holder_exit_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted and actual exits for holders as of 90 days before the last transfer."""
    inputs = Inputs(spark, folder)
    transfers = inputs.listed_transfers()
    tokens = inputs.tokens()
    last_transfer_date = transfers.agg(utc_date(F.max("epoch_s"))).first()[0]
    return predict_exits(
        build_daily_ledger(transfers, tokens),
        tokens,
        get_backtest_cutoff(last_transfer_date),
    )
