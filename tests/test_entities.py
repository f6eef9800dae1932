"""Test that entity resolution detects known ownership patterns and never merges a service's customers."""

from collections import defaultdict

from ledgerloom.operators.entities import OwnershipRules, resolve_owners
from tests.building import token, make_transfer

DAY, MUCH_LATER = "2024-01-01", "2024-03-01"


def test_resolves_known_owners_without_false_positives(extract):
    customers = ["alice 1", "alice 2", "bob", "carol", "dave", "erin", "frank", "grace"]
    rows = [make_transfer(DAY, "exchange", customer, 100) for customer in customers]
    rows += [
        # Two wallets send different tokens to the same deposit address.
        make_transfer(DAY, "alice 1", "alice deposit", 30),
        make_transfer(DAY, "alice deposit", "exchange", 30, caller="router"),
        make_transfer(DAY, "alice 2", "alice deposit", 4, token="BBB"),
        make_transfer(DAY, "alice deposit", "exchange", 4, token="BBB"),
        # Two wallets receive an airdrop and are swept into a collector wallet.
        *(make_transfer(DAY, "exchange", f"farm {n}", 10) for n in (1, 2)),
        *(make_transfer(DAY, f"farm {n}", "farm", 10) for n in (1, 2)),
        # A private key signs twice for the collector, which links it to the sweep cluster.
        *(
            make_transfer(DAY, "farm", "exchange", 1, caller="farm key")
            for _ in range(2)
        ),
        # A wallet funds another and signs for it.
        make_transfer(DAY, "frank", "frank vault", 9),
        make_transfer(DAY, "frank vault", "exchange", 1, caller="frank"),
        # An unrelated caller signs only once, but the row is duplicated.
        *[make_transfer(DAY, "erin", "exchange", 1, caller="carol")] * 2,
        # A shop forwards its revenue only much later, so its customers must not be merged.
        make_transfer(DAY, "bob", "shop", 5),
        make_transfer(DAY, "carol", "shop", 5),
        make_transfer(DAY, "dave", "shop", 5),
        # Two of its five customers happen to spend their entire balance.
        *(make_transfer(DAY, "exchange", f"tourist {n}", 5) for n in (1, 2)),
        *(make_transfer(DAY, f"tourist {n}", "shop", 5) for n in (1, 2)),
        make_transfer(MUCH_LATER, "shop", "exchange", 25),
        # Not ownership evidence: a router signs for everyone, and a zero-value transfer needs no approval.
        *(
            make_transfer(DAY, customer, "exchange", 1, caller="router")
            for customer in customers
        ),
        make_transfer(DAY, "dave", "erin", 0, caller="frank"),
        make_transfer(DAY, "grace", None, None),
        make_transfer(DAY, "grace", "grace", 3),
    ]
    extract.write(tokens=[token(), token("BBB")], token_transfers=rows)
    actual = resolve_owners(
        extract.transfers(), extract.tokens(), OwnershipRules(service_counterparties=8)
    ).collect()

    wallets = {
        (row["token"], row[side])
        for row in rows
        for side in ("from_addr", "to_addr")
        if row[side]
    }
    assert sorted((row.token, row.address) for row in actual) == sorted(wallets)

    addresses_by_owner = defaultdict(set)
    for row in actual:
        addresses_by_owner[row.owner].add(row.address)
    assert {
        owner: addresses
        for owner, addresses in addresses_by_owner.items()
        if len(addresses) > 1
    } == {
        "alice 1": {"alice 1", "alice 2", "alice deposit"},
        "farm": {"farm", "farm 1", "farm 2"},
        "frank": {"frank", "frank vault"},
    }

    details_by_address = {
        row.address: tuple(row)[3:] for row in actual if row.token == "AAA"
    }
    assert details_by_address["alice 2"] == (3, "deposit", 99.0, 168.0)
    assert details_by_address["farm"] == (4, "delegation,sweep", 18.0, 18.0)
    assert details_by_address["bob"] == (1, "", 94.0, 94.0)


def test_classifies_exchange_as_service_in_small_extract(extract):
    rows = [make_transfer(DAY, "exchange", f"customer {n}", 100) for n in range(20)]
    rows += [
        make_transfer(DAY, "customer 1", "deposit", 30),
        make_transfer(DAY, "deposit", "exchange", 30),
    ]
    extract.write(tokens=[token()], token_transfers=rows)
    linked_df = resolve_owners(extract.transfers(), extract.tokens()).filter(
        "evidence = 'deposit'"
    )
    assert {row.address for row in linked_df.collect()} == {"customer 1", "deposit"}
