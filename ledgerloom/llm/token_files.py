"""Store token ids in ORC files that support parallel reads by training jobs and point lookups of documents.

Each row is a document: ``doc_id``, its token ``ids``, their count ``n_tokens``, the ``shard`` (file) and the ``offset``
of its first token in that shard. ORC stores the ids with integer run-length encoding, in independently readable
stripes. Rows are sorted by ``doc_id`` across files, so its row index and Bloom filter let lookups skip most of the data.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import Batches, make_list_array, map_batches, slices
from ledgerloom.llm.corpus import (
    ROW_KEY,
    row_key,
    materialize_and_cleanup,
    text_or_empty,
)
from ledgerloom.llm.encoding import encoder_for
from ledgerloom.scaling.joins import broadcast_if_small

TOKEN_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)

_SLICE_BYTES = 4 * 2**20


def tokenize(docs: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Encode each text without truncation, append ``eos_id``, and return token file rows sorted by ``doc_id``.

    Only the driver reads the tokenizer file. A null or empty text encodes to just the EOS token. Null ids sort last.
    Rows with duplicate ids are all encoded and stay adjacent. Other columns are ignored, and empty input gives no rows.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_partition(batches: Batches) -> Iterator[dict]:
        shard_offset = 0
        for batch in slices(batches, size=_SLICE_BYTES):
            encoded = encoder_for(tokenizer_json.value).encode(batch["text"])
            raw_offsets = encoded.offsets.to_numpy().astype(np.int64)
            offsets = raw_offsets + np.arange(len(raw_offsets))
            yield {
                "doc_id": batch["doc_id"],
                "shard": np.full(
                    batch.num_rows, TaskContext.get().partitionId(), np.int32
                ),
                "offset": shard_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": make_list_array(
                    offsets,
                    np.insert(encoded.values.to_numpy(), raw_offsets[1:], eos_id),
                ),
            }
            shard_offset += int(offsets[-1])

    # Sort before encoding, because range partitioning evaluates its input a second time to sample the boundaries.
    # The last key acts as a salt, spreading a heavily duplicated row across several shards.
    texts = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty(),
        *row_key(),
        F.spark_partition_id().alias("part")
    )
    sorted_texts = texts.repartitionByRange(*ROW_KEY, "part").sortWithinPartitions(
        *ROW_KEY
    )
    return map_batches(sorted_texts, encode_partition, TOKEN_SCHEMA)


def write_tokens(
    tokens: DataFrame,
    path: str,
    stripe_bytes: int = 64 * 2**20,
    index_stride: int = 1000,
) -> None:
    """Write ``tokenize`` output to a new directory, with an index entry and Bloom filter per ``index_stride`` rows."""
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
        # A row holds thousands of token ids, so check the stripe size more often than ORC does by default.
        "orc.rows.between.memory.checks": 500,
    }
    tokens.write.options(**orc_options).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for all documents, where ``start`` is the global token offset."""
    tokens = spark.read.schema(TOKEN_SCHEMA).orc(path)
    shard_sizes = tokens.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offsets = materialize_and_cleanup(
        shard_sizes.select(
            "shard",
            (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("base"),
        )
    )
    return tokens.join(broadcast_if_small(shard_offsets), "shard").selectExpr(
        "doc_id", "base + offset start", "n_tokens", "ids"
    )


def find_tokens(spark: SparkSession, path: str, doc_ids: Sequence[int]) -> DataFrame:
    """Look up the stored rows for ``doc_ids``. Only the row groups that may contain them are decoded."""
    return (
        spark.read.schema(TOKEN_SCHEMA)
        .orc(path)
        .filter(F.col("doc_id").isin(list(doc_ids)))
    )
