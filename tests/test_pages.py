"""Tests for parsing and ingesting explorer responses. The malformed response bodies are synthetic."""

import json
import os

from ledgerloom import schemas
from ledgerloom.operators import pages
from ledgerloom.plans.pages import ingest_landing_zone
from ledgerloom.sources.lake import get_landing_table
from tests.building import (
    APPROVE,
    make_call,
    list_data_files,
    page,
    make_explorer_record,
    make_success_body,
)
from tests.comparing import assert_same_rows

NO_TRANSACTIONS_RESPONSE = (
    '{"status": "0", "message": "No transactions found", "result": []}'
)

EXPECTED_OUTCOMES = {
    '\n{"result": [{}, 1, null],\n "status": "1"} ': ("ok", 3, None, None),
    make_success_body(): ("ok", 0, "OK", None),
    NO_TRANSACTIONS_RESPONSE: ("empty", 0, "No transactions found", None),
    '{"status": "0", "message": "NOTOK", "result": "slow \\"down\\""}': (
        "error",
        0,
        "NOTOK",
        'slow "down"',
    ),
    '{"status": "1", "result": "[{}]"}': ("error", 0, None, "[{}]"),
    '{"status": "1", "result": ""}': ("error", 0, None, ""),
    '{"status": "1", "result": {"a": 1}}': ("error", 0, None, None),
    '{"status": "0", "result": 7}': ("error", 0, None, None),
    '{"status": "0", "message": 1.50, "result": 7.5}': ("error", 0, "1.50", None),
    '{"status":"0","message":"NOTOK","x":1,"x":2,"result":"rate limit"}': (
        "error",
        0,
        "NOTOK",
        "rate limit",
    ),
    '{"status": "0", "result": ["a"]}': ("error", 0, None, None),
    '{"Status": "1", "result": []}': ("error", 0, None, None),
    "{}": ("error", 0, None, None),
}
MALFORMED_RESPONSES = [
    None,
    "",
    "null",
    '"text"',
    "<html></html>",
    f"[{make_success_body()}]",
    make_success_body()[:-1],
    make_success_body() + " more",
    make_success_body() + make_success_body(),
    f"{make_success_body()},{make_success_body()}",
    make_success_body() + "]}",
    "{'status': '1', 'result': []}",
    '{"status": "1", "result": [],}',
    '{"status": "1", "result": [{"a": tru}]}',
    '{"status": "1", "result": [], "x": NaN}',
    '{"status": "1", "result": [{"a": 01.5}]}',
    '{"status": "1", "result": [{1.5: 2}]}',
]


def classify_page_rows(extract, rows):
    return pages.classify_pages(extract.table(schemas.PAGES, rows))


def test_classifies_page_outcomes(extract):
    expected = EXPECTED_OUTCOMES | dict.fromkeys(
        MALFORMED_RESPONSES, ("unreadable", 0, None, None)
    )
    actual = (
        classify_page_rows(extract, map(page, expected))
        .select("outcome", "record_count", "message", "detail")
        .collect()
    )
    assert dict(zip(expected, map(tuple, actual))) == expected


def test_records_preserve_raw_values_and_unknown_fields(extract):
    body = make_success_body(
        {
            "hash": " 0xAb ",
            "blockNumber": 12,
            "value": 10**60,
            "to": None,
            "feeCap": "9",
            "Hash": None,
        },
        5,
    )
    records_df = pages.select_page_records(
        pages.explode_pages(
            classify_page_rows(extract, [page(body), page(NO_TRANSACTIONS_RESPONSE)])
        )
    )
    actual = records_df.select(
        "pos", "tx_hash", "block_number", "value", "to_addr", "extra_fields"
    ).collect()
    assert list(map(tuple, actual)) == [
        (0, " 0xAb ", "12", str(10**60), None, {"feeCap": "9", "Hash": None}),
        (1, None, None, None, None, None),
    ]


def test_numeric_literals_are_preserved_and_strings_are_not_parsed_as_records(extract):
    fields = r'"value": -0, "gas" : 1e3, "nonce":1.50, "input": "\\\": 1.0, [\"a\"]", "logs": ["a", 2.50, {"b": "1.0"}]'
    body = '{"status": "1", "result": [{%s}, %s]}' % (
        fields,
        json.dumps(json.dumps(make_explorer_record(make_call()))),
    )
    responses_df = classify_page_rows(extract, [page(body)])
    actual = (
        pages.explode_pages(responses_df)
        .select("value", "gas", "nonce", "input", "extra_fields.logs")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        ("-0", "1e3", "1.50", r'\": 1.0, ["a"]', '["a",2.50,{"b":"1.0"}]'),
        (None,) * 5,
    ]
    assert {
        row.absent for row in pages.profile_schema_drift(responses_df).collect()
    } == {0}


def test_ingestion_skips_processed_files(spark, extract, lake, tmp_path):
    landing_table = get_landing_table(spark, str(tmp_path / "the landing"))
    landing_table.append(
        extract.table(
            schemas.PAGES,
            [
                page(
                    make_success_body(make_explorer_record(make_call(1))), token="A/B %"
                )
            ],
        )
    )
    ingest_landing_zone(landing_table.path, lake)

    # Corrupt the file but keep its size and mtime so it still counts as processed. Reading it would fail the job.
    (processed_file,) = list_data_files(landing_table.path)
    original_stat = processed_file.stat()
    processed_file.write_bytes(b"?" * original_stat.st_size)
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    landing_table.append(
        extract.table(
            schemas.PAGES, [page(make_success_body(make_explorer_record(make_call(2))))]
        )
    )
    ingest_landing_zone(landing_table.path, lake)
    assert_same_rows(
        lake.bronze.read().select("token", "block_number").collect(),
        [("A/B %", "1"), ("AAA", "2")],
    )


def test_coverage_merges_adjacent_ranges_and_excludes_full_pages(extract):
    page_rows = [
        page(make_success_body(), 10, 19),
        page(NO_TRANSACTIONS_RESPONSE, 20, 20_000),
        page(make_success_body(), 15, 16),
        page(make_success_body(), 20_002, 20_002),
        page(make_success_body(*[{}] * pages.MAX_RECORDS_PER_PAGE), 20_003, 29_999),
        page("<html>", 20_003, 29_999),
        page(make_success_body(), 29_999, 20_003),
        page(make_success_body(), 30_000, 2**63 - 1),
    ]
    expected = [
        ("AAA", 10, 20_000, 3, 1),
        ("AAA", 20_002, 20_002, 1, 9_997),
        ("AAA", 30_000, 2**63 - 1, 1, None),
    ]
    assert_same_rows(
        pages.compute_block_coverage(classify_page_rows(extract, page_rows)).collect(),
        expected,
    )


def test_ingestion_is_idempotent_and_quarantines_invalid_pages_and_records(
    spark, lake, tmp_path
):
    valid_record = make_explorer_record(make_call(), feeCap="9")
    ok_page = page(
        make_success_body(
            valid_record,
            valid_record,
            make_explorer_record(make_call(function_name=APPROVE)),
            make_explorer_record(make_call("0x10")),
        )
    )
    page_rows = [
        ok_page,
        page(NO_TRANSACTIONS_RESPONSE),
        page("<html>", 5, 6),
        page('{"status": "0"}', 7, 8),
    ]
    partition_dir = tmp_path / "landing" / "token=AAA"
    partition_dir.mkdir(parents=True)
    lines = (
        json.dumps(row | {"fetched_at": row["fetched_at"].isoformat()})
        for row in page_rows
    )
    (partition_dir / "responses.json").write_text("\n".join(lines))

    for _ in range(2):
        ingest_landing_zone(
            get_landing_table(spark, str(partition_dir.parent)).path, lake
        )

    bronze_df = lake.bronze.read().select("pos", "month", "extra_fields")
    assert_same_rows(
        bronze_df.collect(), [(pos, "2024-01", {"feeCap": "9"}) for pos in (0, 1)]
    )
    assert_same_rows(
        lake.rejected_records.read().select("pos", "defects.reason").collect(),
        [(3, ["not_digits"])],
    )
    rejected_df = lake.rejected_pages.read().select(
        "outcome", "body", "start_block", "end_block"
    )
    assert_same_rows(
        rejected_df.collect(),
        [("unreadable", "<html>", 5, 6), ("error", '{"status": "0"}', 7, 8)],
    )
