"""Tests that physical plans include the optimizations needed for large tables."""

import re

import pytest

from ledgerloom import schemas
from ledgerloom.operators import pages
from ledgerloom.operators.cleaning import to_bronze
from ledgerloom.operators.registry import (
    Token,
    filter_registered_tokens,
    create_token_registry,
)
from ledgerloom.queries import decoding, wallets
from ledgerloom.scaling.ordering import get_top_k_addresses
from ledgerloom.sources.inputs import Inputs
from tests.building import make_transfer


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_unused_columns_are_pruned(spark, sample_folder, plan_of):
    plan = plan_of(wallets.holder_kpis(spark, sample_folder), "formatted")
    assert (
        "struct<token:string,from_addr:string,to_addr:string,amount_raw:decimal(38,0)>"
        in plan
    )
    assert "input:string" not in plan_of(
        decoding.function_distribution(spark, sample_folder), "formatted"
    )


def test_in_memory_registry_is_broadcast(spark, sample_folder, plan_of):
    tokens_df = create_token_registry(spark, [Token("AAA", "0xA", 10**37, None)])
    assert tuple(tokens_df.first()) == ("AAA", "0xa", 10**37, None)
    assert "Exchange hashpartitioning" not in plan_of(
        filter_registered_tokens(Inputs(spark, sample_folder).transfers(), tokens_df)
    )


def test_top_k_limit_is_applied_before_shuffle(spark, sample_folder, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 50, Partial",
        plan_of(wallets.top_holders(spark, sample_folder)),
    )


def test_large_top_k_is_limited_per_shard_first(extract, plan_of):
    df = extract.table(
        "token string, address string, n long",
        [("AAA", f"{n:04}", n // 2) for n in range(3000)],
    )
    top_k_df = get_top_k_addresses(df, "n", 1001)
    assert re.search(r"hashpartitioning\(token#\d+, shard", plan_of(top_k_df))
    expected = sorted(range(3000), key=lambda n: (-(n // 2), n))[:1001]
    assert [int(row.address) for row in top_k_df.orderBy("place").collect()] == expected


def test_filters_do_not_reparse_page_json(spark, sample_folder, plan_of):
    exploded_df = pages.explode_pages(
        pages.classify_pages(Inputs(spark, sample_folder).pages())
    )
    bronze_df = to_bronze(pages.select_page_records(exploded_df))
    assert plan_of(bronze_df).count("from_json(") == 3


def test_partition_reads_use_partition_pruning(extract, lake, plan_of):
    df = extract.table(
        schemas.SILVER_TRANSFERS, [make_transfer("2024-01-01", "a", "b", 1)]
    )
    lake.transfers.append(df)
    for pruned_df in (
        lake.transfers.read(["AAA"]),
        lake.transfers.read_partitions(lake.transfers.partitions_of(df)),
    ):
        assert re.search(r"PartitionFilters: \[.*AAA", plan_of(pruned_df, "formatted"))
