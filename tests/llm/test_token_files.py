"""Test token files against the reference tokenizer's encoding of the full text."""

import os
import random
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from ledgerloom.llm import encoding, queries, token_files
from tests.llm.texts import make_documents_df, text

FRAGMENTS = [
    *"aAzJIÉßñİΣ1.,'!<|> \t\n\v\x1c\x00\x85\u00a0\u0307\u030c\u0301中😀",
    "'s",
    "'RE",
    "The",
    "<|endoftext|>",
]


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr(encoding, "_MOST_REMEMBERED", 500)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(1)
    encoder = encoding.Encoder(tokenizer.to_str())
    batches = [
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(800)]
        for _ in range(4)
    ]
    for texts in [*batches, [""], ["<|endoftext|>"], ["<|ENDOFTEXT|>", "A", "\u030c"]]:
        expected = [
            tokenizer.encode(content, add_special_tokens=False).ids for content in texts
        ]
        assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


def test_exports_edge_case_rows_in_doc_id_order(extract, tmp_path, as_if_huge):
    rows = [
        (-5, "First"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, text(1, 60_000)),
    ]
    rows += [*((i, text(i, 9)) for i in range(5, 60)), (None, "last")]
    actual = (
        queries.export_tokens(
            make_documents_df(extract, reversed(rows)), str(tmp_path / "ids")
        )
        .orderBy("start")
        .collect()
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    start = 0
    for doc_id, content in rows:
        ids = [*tokenizer.encode(content or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert list(map(tuple, actual)) == expected
    shards = [
        orc.read_table(path)["doc_id"].to_pylist()
        for path in sorted((tmp_path / "ids").glob("*.orc"))
    ]
    assert len(shards) > 1 and sum(shards, []) == [doc_id for doc_id, _ in rows]


def test_lookup_skips_stripes_and_row_groups(spark, extract, tmp_path):
    output_dir = str(tmp_path / "ids")
    docs_df = make_documents_df(extract, [(2 * i, text(i, 40)) for i in range(8000)])
    token_files.write_tokens(
        token_files.tokenize(docs_df, get_tokenizer_path(), 2).coalesce(1),
        output_dir,
        stripe_bytes=2**16,
    )
    assert (
        max(orc.ORCFile(path).nstripes for path in Path(output_dir).glob("*.orc")) > 1
    )

    def count_matched_and_scanned_rows(doc_id):
        tokens_df = token_files.find_tokens(spark, output_dir, [doc_id])
        matched_count = len(tokens_df.collect())
        scan = tokens_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return matched_count, scan.metrics().apply("numOutputRows").value()

    matched_count, scanned_count = count_matched_and_scanned_rows(5000)
    assert matched_count == 1 and scanned_count <= 1024
    # This ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_matched_and_scanned_rows(5001) == (0, 0)


def test_handles_empty_input(extract, tmp_path):
    assert (
        queries.export_tokens(
            make_documents_df(extract, []), str(tmp_path / "ids")
        ).collect()
        == []
    )
