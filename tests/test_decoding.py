"""Test calldata decoding and the jobs that write the silver layer. The malformed calldata is synthetic."""

import json

from ledgerloom import schemas
from ledgerloom.operators import cleaning, decoding
from ledgerloom.plans import merge
from tests.building import (
    CONTRACT_ADDRESS,
    TRANSFER,
    address,
    make_call,
    make_calldata,
    list_data_files,
    token,
    make_transfer,
)
from tests.comparing import assert_same_rows

ONE_TOKEN = 10**18
MAX_UINT256 = 2**256 - 1
RAW_POINTER = f"Raw/Pointer: 0x{96:064x}"

PARAMETER_CASES = [
    (
        f"{TRANSFER} returns (bool)",
        make_calldata(2, ONE_TOKEN, 9),
        {"to": address(2), "value": ONE_TOKEN},
    ),
    (
        "transfer(address,uint256)",
        make_calldata(2, 5),
        {"param_0": address(2), "param_1": 5},
    ),
    (
        TRANSFER,
        make_calldata(2, "ff"),
        {"to": address(2), "value": "Error: chunk too short (ff)"},
    ),
    ("f(int256 x)", make_calldata(MAX_UINT256), {"x": MAX_UINT256}),
    (
        "f(address[] a, uint256[] b)",
        make_calldata(64, 128),
        {"a": address(64), "b": 128},
    ),
    (
        "f(bool b, bool c, bytes4 s)",
        make_calldata(2, 0, 7),
        {"b": True, "c": False, "s": f"0x{7:064x}"},
    ),
    (
        "f(string s, bytes b, bytes32[] c)",
        make_calldata(96, 96, 96),
        dict.fromkeys("sbc", RAW_POINTER),
    ),
    (
        "f((address a, uint256 b) p, bool c)",
        make_calldata(1, 2, 1),
        {"a": address(1), "b": 2},
    ),
    (
        "f(uint8 x, bool y, address x)",
        make_calldata(1, 1, 2),
        {"x": address(2), "y": True},
    ),
    (
        'f( address payable "größe" ,)',
        make_calldata(1),
        {'"größe"': address(1), "param_1": "Error: chunk too short ()"},
    ),
    ("f(uint256 x)", make_calldata("z" * 64), {"x": "Failed to decode"}),
    *(
        (signature, make_calldata(1), {})
        for signature in ("f()", "f( )", "f(uint8 x", "f", "", None)
    ),
    *((TRANSFER, calldata, {}) for calldata in ("0xa9059cb", None)),
]

# Each case is (signature, calldata, (sender, receiver, amount in whole tokens, status)). The native value is 3.
TRANSFER_CASES = [
    (TRANSFER, make_calldata(2, ONE_TOKEN), (address(1), address(2), 1.0, "ok")),
    (
        "TransferFrom(address From, address To, uint256 Amount)",
        make_calldata(3, 2, 0),
        (address(3), address(2), 0.0, "ok"),
    ),
    (
        "transfer(address recipient, uint256 amount)",
        make_calldata(2, ONE_TOKEN),
        (address(1), CONTRACT_ADDRESS, 1.0, "fallback"),
    ),
    (
        "transfer(address _to, uint256 _value)",
        make_calldata(2, 5),
        (address(1), CONTRACT_ADDRESS, 3.0, "fallback"),
    ),
    (TRANSFER, None, (address(1), CONTRACT_ADDRESS, 3.0, "fallback")),
    (TRANSFER, make_calldata(2, "ff"), (address(1), address(2), 3.0, "short")),
    (
        f"{TRANSFER[:-1]}, uint8 amount)",
        make_calldata(2, "z" * 64, ONE_TOKEN),
        (address(1), address(2), 1.0, "invalid"),
    ),
    (
        TRANSFER,
        make_calldata(2, MAX_UINT256),
        (address(1), address(2), MAX_UINT256 / ONE_TOKEN, "overflow"),
    ),
]


def test_decodes_params_with_and_without_common_signature_lookup(extract):
    calls_df = extract.table(
        "function_name string, input string", [case[:2] for case in PARAMETER_CASES]
    )
    for common_signatures in (None, decoding.get_common_signatures(calls_df.limit(5))):
        decoded_rows = decoding.with_decoded_params(
            calls_df, common_signatures
        ).collect()
        assert [row.decoded_params for row in decoded_rows] == [
            json.dumps(case[2]) for case in PARAMETER_CASES
        ]


def test_dedup_keeps_first_valid_call_and_ignores_hash_case(extract):
    duplicates = [
        make_call("bad", tx_hash="0xab", ingest_seq=1),
        make_call(30, tx_hash="0xab", ingest_seq=3),
        make_call(20, tx_hash="0xAB", ingest_seq=2),
        make_call(40, tx_hash="0xab", ingest_seq=4, token="unlisted"),
    ]
    deduplicated_df = cleaning.get_unique_calls(
        extract.table(schemas.BRONZE, duplicates),
        extract.table(schemas.TOKENS, [token()]),
    )
    actual = deduplicated_df.select(
        "tx_hash", "block_number", "block_hash", "copies"
    ).collect()
    assert_same_rows(actual, [("0xab", 20, "0xB10C", 2)])


def test_upsert_moves_rows_between_month_partitions_and_is_idempotent(extract, lake):
    existing_rows = [
        make_transfer("2024-01-05", "a", "contract", 0, tx_hash="0xAA"),
        make_transfer("2024-01-05", "a", "contract", 0, tx_hash="0xaa"),
        make_transfer("2024-02-05", "a", "contract", 0, tx_hash="0xbb"),
        make_transfer("2024-02-06", "a", "b", 2, tx_hash="0xstays"),
        make_transfer("2024-04-01", "a", "b", 4, tx_hash="0xfar"),
    ]
    lake.transfers.append(extract.table(schemas.SILVER_TRANSFERS, existing_rows))
    april_files = list_data_files(f"{lake.transfers.path}/token=AAA/month=2024-04")
    updates = [
        make_transfer("2024-03-01", "a", "b", 3, tx_hash=tx_hash)
        for tx_hash in ("0xaa", "0xbb", "0xcc")
    ]
    updates = extract.table(schemas.SILVER_TRANSFERS, updates)

    origins = (
        merge.upsert_transfers(updates, lake).select("hash_key", "origin").collect()
    )
    assert dict(origins) == {"0xaa": "updated", "0xbb": "updated", "0xcc": "inserted"}
    expected = [
        ("0xstays", "2024-02"),
        ("0xfar", "2024-04"),
        *((tx_hash, "2024-03") for tx_hash, _ in origins),
    ]
    assert_same_rows(
        lake.transfers.read().select("tx_hash", "month").collect(), expected
    )

    merge.upsert_transfers(updates, lake)
    assert_same_rows(
        lake.transfers.read().select("tx_hash", "month").collect(), expected
    )
    assert (
        list_data_files(f"{lake.transfers.path}/token=AAA/month=2024-04") == april_files
    )
