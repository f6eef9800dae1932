"""Graph queries over the network of transfers between addresses."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import entities, network
from ledgerloom.operators.ledger import compute_current_balances
from ledgerloom.sources.inputs import Inputs


def transfer_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find each token's connected components, which separate isolated address clusters from the main market."""
    return network.find_transfer_components(Inputs(spark, folder).listed_transfers())


def wallet_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Score each token's addresses with PageRank, weighted by transfer volume."""
    return network.compute_wallet_influence(Inputs(spark, folder).listed_transfers())


def funding_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each wallet's initial funding back to its root address in the available history."""
    return network.trace_funding_roots(Inputs(spark, folder).listed_transfers())


def whale_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of transfer hops from the nearest current whale to each reachable address."""
    inputs = Inputs(spark, folder)
    transfers = inputs.listed_transfers()
    return network.compute_whale_distance(
        transfers, compute_current_balances(transfers, inputs.tokens())
    )


def entity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each address to its likely owner and return that owner's total holdings per token."""
    inputs = Inputs(spark, folder)
    return entities.resolve_owners(inputs.listed_transfers(), inputs.tokens())
