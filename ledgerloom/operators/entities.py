"""Entity resolution: cluster addresses that appear to share an owner, across tokens.

The three heuristics follow Victor, "Address Clustering Heuristics for Ethereum" (2020), and favor precision over
recall. In particular, service addresses such as exchanges and routers are never linked, since that would merge all
their customers into one cluster.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import exact_sum, to_token_units
from ledgerloom.operators.flows import filter_effective_transfers
from ledgerloom.operators.network import group_connected_addresses
from ledgerloom.operators.registry import with_units
from ledgerloom.operators.wallets import wallet_totals
from ledgerloom.scaling.graphs import union_all
from ledgerloom.scaling.joins import skew_join
from ledgerloom.sources.scratch import materialize


@dataclass(frozen=True)
class OwnershipRules:
    """Thresholds for the address clustering heuristics."""

    service_counterparties: int = 100
    """An address with at least this many payers, payees or addresses it signed for is classified as a service."""

    service_share: float = 0.05
    """The service threshold as a share of all addresses. The resulting count always exceeds twice ``private_circle``."""

    private_circle: int = 5
    """Maximum number of addresses that fund one customer's deposit address, or that one private key signs for."""

    forwarding_days: int = 3
    """Maximum number of days a deposit address may take to forward the last amount it received."""

    swept_addresses: int = 2
    """Minimum number of addresses that must send their full balance to a collector to count as a sweep."""


DEFAULT_RULES = OwnershipRules()


def find_ownership_links(
    transfers: DataFrame, totals: DataFrame, rules: OwnershipRules = DEFAULT_RULES
) -> DataFrame:
    """Find ``(from_addr, to_addr, evidence)`` links between same-owner addresses. ``totals`` comes from ``wallet_totals``.

    - ``deposit``: an address promptly forwards everything it receives from a few non-service senders to services. It
      is treated as their deposit account, so the senders are a single customer.
    - ``sweep``: several addresses, making up at least half of a non-service collector's payers, sent it their full
      balance and paid no other address.
    - ``delegation``: a private key signs transfers out of a few other addresses. A single such call could be an
      ordinary purchase, so it must be repeated, or there must also be a payment between the two addresses.

    Each cluster is linked as a star graph centered on the deposit address, collector or signer, never pairwise.
    """
    payments = materialize(
        filter_effective_transfers(transfers).select("from_addr", "to_addr").distinct()
    )
    signer_links = materialize(_find_signer_links(transfers))

    degrees = materialize(
        _compute_degrees(payments, signed_for=signer_links.select("to_addr"))
    )
    share_threshold = max(
        math.ceil(rules.service_share * degrees.count()), 2 * rules.private_circle + 1
    )
    is_service = f"greatest(payees, payers, signed_for) >= {min(rules.service_counterparties, share_threshold)}"
    services = materialize(degrees.filter(is_service).select("address"))
    pass_through = materialize(
        _find_pass_through_addresses(totals, rules).join(degrees, "address")
    )
    private_payments = materialize(_exclude_addresses(payments, services))

    links_by_evidence = {
        "deposit": _find_deposit_links(private_payments, pass_through, rules),
        "sweep": _find_sweep_links(private_payments, pass_through, degrees, rules),
        "delegation": _find_delegation_links(
            _exclude_addresses(signer_links, services), private_payments, degrees, rules
        ),
    }
    return union_all(
        links.withColumn("evidence", F.lit(kind))
        for kind, links in links_by_evidence.items()
    )


def resolve_owners(
    transfers: DataFrame, tokens: DataFrame, rules: OwnershipRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per token and non-null address, with its owner and the owner's total balance of that token.

    ``owner`` is the smallest address in the cluster and ``owner_addresses`` is the cluster size. ``evidence`` lists the
    address's link types. An address with no links is its own owner.
    """
    totals = materialize(wallet_totals(transfers).filter("address IS NOT NULL"))
    links = materialize(find_ownership_links(transfers, totals, rules))

    evidence = (
        links.selectExpr("explode(array(from_addr, to_addr)) AS address", "evidence")
        .groupBy("address")
        .agg(F.expr("array_join(sort_array(collect_set(evidence)), ',') AS evidence"))
    )
    clusters = group_connected_addresses(links).join(evidence, "address")
    wallets = materialize(
        totals.join(clusters, "address", "left").selectExpr(
            "token",
            "address",
            "coalesce(component, address) AS owner",
            "coalesce(component_size, 1) AS owner_addresses",
            "coalesce(evidence, '') AS evidence",
            "balance_raw",
        )
    )
    owner_balances = wallets.groupBy("token", "owner").agg(
        exact_sum("balance_raw").alias("owner_balance_raw")
    )
    return with_units(
        skew_join(wallets, owner_balances, ["token", "owner"]), tokens
    ).select(
        "token",
        "address",
        "owner",
        "owner_addresses",
        "evidence",
        to_token_units("balance_raw").alias("balance"),
        to_token_units("owner_balance_raw").alias("owner_balance"),
    )


def _find_signer_links(transfers: DataFrame) -> DataFrame:
    """Link each sender to its delegated signers. Zero-amount transfers are excluded because anyone can sign them."""
    delegated = transfers.filter("caller != from_addr AND amount_raw > 0")
    is_repeated = F.expr("min(lower(tx_hash)) != max(lower(tx_hash)) AS repeated")
    return delegated.groupBy("from_addr", F.expr("caller AS to_addr")).agg(is_repeated)


def _find_deposit_links(
    private_payments: DataFrame, pass_through: DataFrame, rules: OwnershipRules
) -> DataFrame:
    private_degrees = _compute_degrees(private_payments).selectExpr(
        "address", "payees AS private_payees", "payers AS private_payers"
    )
    forwarders = pass_through.join(private_degrees, "address").filter(
        "prompt AND payees > 0 AND private_payees = 0"
    )
    deposit_addresses = forwarders.filter(
        f"private_payers = payers AND payers <= {rules.private_circle}"
    )
    return _filter_by_endpoint(private_payments, "to_addr", deposit_addresses)


def _find_sweep_links(
    private_payments: DataFrame,
    pass_through: DataFrame,
    degrees: DataFrame,
    rules: OwnershipRules,
) -> DataFrame:
    candidates = _filter_by_endpoint(
        private_payments, "from_addr", pass_through.filter("payees = 1")
    )
    receivers = (
        candidates.groupBy(F.expr("to_addr AS address"))
        .agg(F.expr("count(*) AS swept"))
        .join(degrees, "address")
    )
    return _filter_by_endpoint(
        candidates,
        "to_addr",
        receivers.filter(f"swept >= {rules.swept_addresses} AND 2 * swept >= payers"),
    )


def _find_delegation_links(
    private_signer_links: DataFrame,
    private_payments: DataFrame,
    degrees: DataFrame,
    rules: OwnershipRules,
) -> DataFrame:
    signers = degrees.filter(f"signed_for BETWEEN 1 AND {rules.private_circle}")
    symmetrize_sql = (
        "stack(2, from_addr, to_addr, to_addr, from_addr) AS (from_addr, to_addr)"
    )
    payment_pairs = private_payments.selectExpr(
        symmetrize_sql, "true AS paid"
    ).distinct()
    candidates = _filter_by_endpoint(private_signer_links, "to_addr", signers).join(
        payment_pairs, ["from_addr", "to_addr"], "left"
    )
    return candidates.filter("repeated OR paid").select("from_addr", "to_addr")


def _filter_by_endpoint(
    links: DataFrame, endpoint_col: str, addresses: DataFrame
) -> DataFrame:
    return skew_join(
        links,
        addresses.selectExpr(f"address AS {endpoint_col}"),
        [endpoint_col],
        "left_semi",
    )


def _exclude_addresses(links: DataFrame, addresses: DataFrame) -> DataFrame:
    for endpoint_col in ("from_addr", "to_addr"):
        links = skew_join(
            links,
            addresses.selectExpr(f"address AS {endpoint_col}"),
            [endpoint_col],
            "left_anti",
        )
    return links


def _compute_degrees(payments: DataFrame, **extra_sources: DataFrame) -> DataFrame:
    """Count each address's ``payees`` and ``payers``, and its occurrences in each extra single-column DataFrame."""
    endpoints = payments.selectExpr(
        "stack(2, from_addr, 'payees', to_addr, 'payers') AS (address, kind)"
    )
    extra_endpoints = (
        df.toDF("address").withColumn("kind", F.lit(kind))
        for kind, df in extra_sources.items()
    )
    count_exprs = (
        F.expr(f"count_if(kind = '{kind}') AS {kind}")
        for kind in ("payees", "payers", *extra_sources)
    )
    return union_all([endpoints, *extra_endpoints]).groupBy("address").agg(*count_exprs)


def _find_pass_through_addresses(totals: DataFrame, rules: OwnershipRules) -> DataFrame:
    """Find addresses whose outflow equals their inflow for every token. ``prompt`` flags those within ``forwarding_days``."""
    is_prompt = f"coalesce(datediff(last_out_date, last_in_date) <= {rules.forwarding_days}, false)"
    by_address = totals.filter("credits_raw != 0 OR debits_raw != 0").groupBy("address")
    flags = by_address.agg(
        F.expr("bool_and(balance_raw = 0) AS emptied"),
        F.expr(f"bool_and({is_prompt}) AS prompt"),
    )
    return flags.filter("emptied").drop("emptied")
