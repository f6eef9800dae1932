"""Per-token transfer graph analysis. Nodes are addresses, and edges are transfers of a positive amount between them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.flows import filter_effective_transfers
from ledgerloom.operators.ledger import WALLET_KEY
from ledgerloom.scaling import graphs
from ledgerloom.scaling.joins import skew_join
from ledgerloom.scaling.numbering import Numbering
from ledgerloom.sources.scratch import materialize

DAMPING = 0.85
INFLUENCE_ITERATIONS = 20


def group_connected_addresses(
    links: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Group linked addresses into connected components. Each ``component`` is identified by its smallest address."""
    node_index = Numbering.of_links(links, within)
    components = graphs.connected_components(node_index.edges(links)).withColumnRenamed(
        "component", "group"
    )
    members = materialize(node_index.nodes.join(components, "node"))
    component_labels = members.groupBy("group").agg(
        F.min("address").alias("component"), F.count("*").alias("component_size")
    )
    return skew_join(members, materialize(component_labels), ["group"]).select(
        *within, "address", "component", "component_size"
    )


def find_transfer_components(transfers: DataFrame) -> DataFrame:
    """Find the weakly connected components of each token's transfer graph."""
    return group_connected_addresses(
        filter_effective_transfers(transfers), within=["token"]
    )


def compute_wallet_influence(
    transfers: DataFrame,
    damping: float = DAMPING,
    iterations: int = INFLUENCE_ITERATIONS,
) -> DataFrame:
    """Score each token's addresses by PageRank, weighting edges by transfer volume. Scores sum to 1 per token."""
    effective_transfers = filter_effective_transfers(transfers)
    node_index = Numbering.of_links(effective_transfers, within=["token"])
    edges = (
        node_index.edges(effective_transfers)
        .groupBy("src", "dst", "token")
        .agg(F.expr("sum(double(amount_raw)) AS weight"))
    )
    ranked = graphs.page_rank(
        node_index.nodes, materialize(edges), "token", damping, iterations
    )
    return ranked.select("token", "address", "score")


def trace_funding_roots(transfers: DataFrame) -> DataFrame:
    """Trace each wallet through its first ``funder`` back to the ``root`` address where its tokens first appear.

    A wallet that first sent in or before the block where it first received must have been funded elsewhere, so it is a
    root itself. Funder links therefore always lead to earlier blocks and cannot form a cycle.
    """
    wallet_events = filter_effective_transfers(transfers).selectExpr(
        "token",
        """stack(2, from_addr, block_number, NULL, to_addr, NULL, struct(block_number, tx_hash, from_addr))
           AS (address, sent_in, receipt)""",
    )
    funder_sql = "if(min(sent_in) <= min(receipt).block_number, NULL, min(receipt).from_addr) AS funder"
    node_index = Numbering(
        wallet_events.groupBy(*WALLET_KEY).agg(F.expr(funder_sql)), within=["token"]
    )

    parents = node_index.with_number(
        node_index.nodes.filter("funder IS NOT NULL"), "funder", "parent"
    )
    root_addresses = node_index.nodes.filter("funder IS NULL").selectExpr(
        "node AS root", "address AS origin"
    )
    node_roots = skew_join(graphs.find_roots(parents), root_addresses, ["root"])
    return node_index.nodes.join(node_roots, "node", "left").selectExpr(
        "token",
        "address",
        "funder",
        "coalesce(origin, address) AS root",
        "int(coalesce(depth, 0)) AS depth",
    )


def compute_whale_distance(transfers: DataFrame, wallets: DataFrame) -> DataFrame:
    """Compute the shortest-path ``hops`` from any current whale to each reachable address, and its ``nearest_whale``.

    ``wallets`` has one row per wallet, with its current wealth class.
    """
    node_index = Numbering(
        wallets.filter("address IS NOT NULL").select(*WALLET_KEY, "wealth_class"),
        within=["token"],
    )
    edges = materialize(
        node_index.edges(filter_effective_transfers(transfers))
        .select("src", "dst")
        .distinct()
    )
    whales = node_index.nodes.filter("wealth_class = 'Whale'").selectExpr(
        "node", "address AS source"
    )
    reachable = node_index.nodes.join(
        graphs.find_nearest_sources(edges, whales), "node"
    )
    return reachable.selectExpr(
        "token", "address", "int(hops) AS hops", "source AS nearest_whale"
    )
