"""Tests that shuffle size optimizations are lossless. All addresses and hashes are synthetic."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerloom import limits
from ledgerloom.scaling.joins import anti_join_keys
from ledgerloom.scaling.ordering import get_top_k_addresses
from ledgerloom.scaling.packing import pack_hex_columns, unpack_hex_columns
from tests.building import address, configured, capture_executed_plans
from tests.comparing import assert_same_rows

# Synthetic values, most of them intentionally malformed.
SAMPLE_STRINGS = [
    address(0xAB),
    "0xab",
    "0xAB",
    "0Xab",
    "0xa",
    "0x0a",
    "0x",
    "0xab\n",
    "0xabc\n",
    "0xé",
    "",
    "\x01",
    "有効",
]


def test_packing_round_trips_any_string_without_collisions(extract):
    rows = list(enumerate([*SAMPLE_STRINGS, None]))
    packed_df = pack_hex_columns(
        extract.table("n long, address string", rows)
    ).repartition(2)
    assert len(packed_df.filter("n = 0").first().address) == 21
    assert packed_df.select("address").distinct().count() == len(rows)
    assert sorted(map(tuple, unpack_hex_columns(packed_df).collect())) == rows


def test_top_k_breaks_ties_by_unpacked_address(extract):
    df = extract.table(
        "token string, address string, n long",
        [("AAA", text, 1) for text in (None, *SAMPLE_STRINGS)],
    )
    top_k_df = get_top_k_addresses(pack_hex_columns(df), "n", 20).orderBy("place")
    assert [row.address for row in top_k_df.collect()] == [
        *sorted(SAMPLE_STRINGS),
        None,
    ]


@pytest.mark.parametrize(
    ("broadcast_bytes", "by_hash"), [(0, False), (10_000, True), (2**20, False)]
)
def test_anti_join_drops_only_matching_keys_at_any_broadcast_threshold(
    spark, extract, broadcast_bytes, by_hash
):
    hashed_df = (
        spark.range(300_000)
        .selectExpr("sha2(string(id), 256) AS key")
        .selectExpr("key", "hash(key) AS hash")
    )
    keys_by_hash_df = hashed_df.groupBy("hash").agg(F.expr("collect_list(key) AS keys"))
    dropped_key, colliding_key = keys_by_hash_df.filter("size(keys) = 2").first()[
        "keys"
    ]
    hashes = [sha256(f"key {number}".encode()).hexdigest() for number in range(600)]
    expected = [(key,) for key in (*hashes[500:], hashes[500], colliding_key, None)]
    keys = [(key,) for key in (*hashes[:500], dropped_key)]
    df = extract.table("key string", expected + keys * 2)
    keys_df = extract.table("key string", [*keys, (None,)])
    with configured(spark, {limits.BROADCAST_BYTES: str(broadcast_bytes)}):
        unmatched_df = anti_join_keys(df, keys_df, ["key"])
        (plan,) = capture_executed_plans(
            spark, lambda: assert_same_rows(unmatched_df.collect(), expected)
        )
    assert ("key_hash" in plan) == by_hash
