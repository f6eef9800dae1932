"""A synthetic extract dominated by edge cases: ties, nulls, duplicates, hot keys and malformed text."""

import json
import random
from datetime import datetime, timedelta

from tests.building import (
    APPROVE,
    TRANSFER,
    Extract,
    address,
    make_call,
    make_calldata,
    make_cursor,
    page,
    make_explorer_record,
    make_success_body,
    token,
    make_transfer,
)

# Symbols that need escaping in a partition path, look numeric, are empty, or differ from a registered one only in case.
_SYMBOLS = ["AAA", "AAA", "AAA", "a/b=c 1%", "007", "aaa", ""]

_SIGNATURES = [
    *[TRANSFER] * 6,
    APPROVE,
    "\u00a0Approve\t(address a)",
    "TransferFrom(address From, address To, uint256 Amount) returns (bool)",
    "transfer(address _to, uint256 _value)",
    "transfer(address,uint256)",
    "mint(address to, uint256 amount)",
    "Burn (bool value, uint256 amount)",
    "transfer(address to, uint256 value, uint256 amount, bool to)",
    "transfer(uint256 amount, address recipient, uint256 value)",
    "transfer(address to, uint256 value",
    ' note(string "a", bytes4 b\\c, bool größe😀,) ',
    "many(" + ", ".join(f"uint8 argument_{n}" for n in range(40)) + ")",
    "set((address a, uint8 b) p,\nbool c)",
    "",
    None,
]
_CALLDATA_WORDS = [
    0,
    1,
    2,
    3,
    7,
    2**64,
    10**30,
    10**38,
    2**256 - 1,
    "z" * 64,
    "é" * 64,
    "F" * 64,
    "abc",
]
_MALFORMED_NUMBERS = [None, "", " 12", "0x1f", "12\n", "-1", "1.0", "١٢", "9" * 79]
_AMOUNTS = [None, -20, 0, 1, 9, 10, 10, 10, 9_999, 10_000, 10**6, 10**6, 10**35 + 1]


def write_random_inputs(extract: Extract, seed: int = 0) -> Extract:
    """Write all input tables with seeded random data."""
    rng = random.Random(seed)
    return extract.write(
        tokens=[
            token("AAA", address=address(0xA).upper()),
            token("a/b=c 1%", 1_234_567_891, 2, address=address(0xB)),
            token("007", 1_000, None, address=address(0xD)),
            token("IDLE", address=address(0xE)),
        ],
        ingest_cursors=[
            make_cursor(6_000, 11_000),
            make_cursor(0, 0, "007", initialized=False),
            make_cursor(1, 2, "aaa"),
        ],
        contract_creations=[
            (address(0xA), None, "0xAB"),
            (address(0xA), None, None),
            (address(0xD), None, "0xcd"),
        ],
        creation_txs=[
            ("0xab", "0X7D0"),
            ("0xab", "0x"),
            ("0xAB", "0xfa0"),
            ("0xcd", "0x0"),
            ("0xcd", None),
        ],
        fetch_requests=[
            (
                n,
                rng.choice(_SYMBOLS),
                _block(rng) - 3_000,
                _block(rng),
                rng.choice(["asc", "desc", "DESC"]),
                budget,
            )
            for n, budget in enumerate([0, 1, 2, 5, 20, 1_000] * 4)
        ],
        raw_transactions=_random_calls(rng, 250),
        bronze_calls=_random_calls(rng, 250),
        explorer_pages=[_random_page(rng) for _ in range(60)],
        token_transfers=_random_transfers(rng, 400),
        address_labels=[
            (address(rng.randrange(40)).upper(), rng.choice(["bot", "deposit", None]))
            for _ in range(40)
        ],
    )


def _block(rng: random.Random) -> int:
    return 4_096 if rng.random() < 0.3 else rng.randrange(40) * 410


def _random_timestamp(rng: random.Random) -> str:
    days = rng.choice([0, 0, 0, 1, 2, 3, 7, 8, 30, 31, 32, 125, 126, 220, 320])
    return (
        datetime(2023, 12, 30) + timedelta(days, seconds=rng.choice([0, 0, 1, 86_399]))
    ).isoformat()


def _random_calls(rng: random.Random, num_calls: int) -> list[dict]:
    rows = []
    for _ in range(num_calls):
        row = make_call(
            _block(rng),
            _random_timestamp(rng),
            token=rng.choice(_SYMBOLS),
            from_addr=rng.choice([address(1), address(0xAB).upper()]),
            function_name=rng.choice(_SIGNATURES),
            method_id=rng.choice(["0xA1", "0xa1", "0xb2", "", None]),
            input=rng.choice(
                [
                    make_calldata(
                        *rng.choices(_CALLDATA_WORDS, k=rng.choice([0, 1, 2, 3, 4, 4]))
                    )
                ]
                * 9
                + ["0x", None]
            ),
            value=rng.choice(["0", "0", "007", "1" + "0" * 50]),
            is_error=rng.choice(["0"] * 7 + ["1", "", None]),
        )
        if rng.random() < 0.4:
            row["tx_hash"] = rng.choice(["0xAA", "0xaa", "0xaa", "0xbb"])
        if rng.random() < 0.1:
            row[rng.choice(["to_addr", "block_hash"])] = None
        if rng.random() < 0.12:
            row[rng.choice(["block_number", "epoch_s", "value"])] = rng.choice(
                _MALFORMED_NUMBERS
            )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _random_page(rng: random.Random) -> dict:
    records = [
        make_explorer_record(row, **rng.choice([{}, {"feeCap": "1"}, {"FeeCap": None}]))
        for row in _random_calls(rng, 3)
    ]
    failure_bodies = [
        json.dumps({"status": "0", "message": "No transactions found", "result": []}),
        json.dumps({"status": "1", "message": "OK", "result": "[1]"}),
        json.dumps({"status": "0", "result": None}),
        make_success_body(*records)[:-1],
        make_success_body(*records) + " trailing",
        "[]",
        "",
        None,
    ]
    start_block = _block(rng)
    body = rng.choice(
        [make_success_body(*records)] * 10 + [make_success_body()] + failure_bodies
    )
    return page(
        body,
        start_block,
        start_block + rng.choice([-5, 0, 408, 409, 900]),
        token=rng.choice(_SYMBOLS),
    )


def _random_transfers(rng: random.Random, num_transfers: int) -> list[dict]:
    def random_address() -> str:
        return address(
            rng.choice(
                [1, 1, 2, rng.randrange(8), rng.randrange(60), rng.randrange(60)]
            )
        )

    rows = []
    for _ in range(num_transfers):
        receiver = random_address() if rng.random() < 0.93 else None
        row = make_transfer(
            _random_timestamp(rng),
            random_address(),
            receiver,
            rng.choice(_AMOUNTS),
            token=rng.choice(_SYMBOLS),
        )
        if rng.random() < 0.2:
            row["caller"] = random_address()
        if rng.random() < 0.2:
            row["tx_hash"] = rng.choice(["0xAA", "0xaa", "0xcc"])
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows
