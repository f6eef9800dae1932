"""Exact corpus-wide counts for text blocks that each look up about a million keys at once.

A join with one row per n-gram per document would shuffle many times the size of the corpus. Instead, each block
pre-aggregates its keys and sends one compressed request to each shard of the key space. The shard sums its requests and
responds to each with the totals in the same key order. A key is sent to its shard once per block regardless of its
frequency, and no count table is broadcast or collected.

With very many shards, requests would shrink to single keys. Blocks then send their requests to relays, each of which
merges the requests of several blocks over a wide key range and forwards them as if it were a block. This keeps the
number of requests proportional to the corpus size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import materialize_and_cleanup, stored_for_now
from ledgerloom.llm.words import counts_to_offsets, find_run_starts

COUNT_REQUEST_SCHEMA = "block bigint, shard bigint, keys binary, counts binary"

_COUNT_RESPONSE_SCHEMA = "block bigint, shard bigint, totals binary"
_MOST_PACKETS_FROM_ONE_BLOCK = 2**14


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd. Bytes are grouped by significance first, as those tend to be alike."""
    width = max(int(values.max(initial=0)).bit_length() + 7 >> 3, 1)
    planes = (
        np.ascontiguousarray(values, "<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :width]
        .T.tobytes()
    )
    return (
        bytes([width])
        + values.size.to_bytes(7, "little")
        + pa.compress(planes, "zstd", asbytes=True)
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into a flat int64 array."""
    width = packed[0]
    count = int.from_bytes(packed[1:8], "little")
    planes = np.frombuffer(
        pa.decompress(packed[8:], width * count, "zstd"), np.uint8
    ).reshape(width, count)
    values = np.zeros((count, 8), np.uint8)
    values[:, :width] = planes.T
    return values.view("<i8").ravel()


@dataclass(frozen=True)
class Exchange:
    """Routing plan for count requests. Each step splits key ranges ``fan_out`` ways; this one has ``shards`` shards."""

    fan_out: int
    shards: int
    further_steps: int

    @classmethod
    def between(cls, num_blocks: int) -> "Exchange":
        """Plan the shortest route for ``num_blocks`` full blocks that gives each task about one block's keys."""
        num_steps = max(
            math.ceil(math.log(num_blocks, _MOST_PACKETS_FROM_ONE_BLOCK)), 1
        )
        fan_out = math.ceil(num_blocks ** (1 / num_steps))
        return cls(fan_out, fan_out, num_steps - 1)

    def questions(self, block: int, keys: np.ndarray, counts: np.ndarray) -> list[dict]:
        """Build a block's per-shard requests from its distinct, ascending keys and one row of counts per key."""
        shard_ids = (keys >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)
        shard_starts = find_run_starts(shard_ids)
        return [
            {
                "block": block,
                "shard": shard,
                "keys": pack(shard_keys),
                "counts": pack(shard_counts),
            }
            for shard, shard_keys, shard_counts in zip(
                shard_ids[shard_starts].tolist(),
                np.split(keys, shard_starts[1:]),
                np.split(counts, shard_starts[1:]),
            )
        ]

    def with_answers(self, blocks: DataFrame, requests: DataFrame) -> DataFrame:
        """Add an ``answers`` column with the responses to each block's requests. Decode it with ``totals``."""
        answers = F.expr(
            "sort_array(collect_list(struct(shard, totals))).totals AS answers"
        )
        return blocks.join(
            self._answers(requests).repartition("block").groupBy("block").agg(answers),
            "block",
            "left",
        )

    def _answers(self, requests: DataFrame) -> DataFrame:
        if not self.further_steps:
            return materialize_and_cleanup(
                requests.groupBy("shard").applyInArrow(
                    _answer_count_requests, _COUNT_RESPONSE_SCHEMA
                )
            )

        next_step = Exchange(
            self.fan_out, self.shards * self.fan_out, self.further_steps - 1
        )

        def forward_requests(group: pa.Table) -> pa.Table:
            merged = _MergedCounts(group)
            return pa.Table.from_pylist(
                next_step.questions(
                    group["relay"][0].as_py(), merged.keys, merged.counts
                )
            )

        relays_per_shard = self.fan_out**self.further_steps
        relay_id = F.expr(
            f"shard * {relays_per_shard} + pmod(xxhash64(block), {relays_per_shard})"
        )
        with stored_for_now(requests.withColumn("relay", relay_id)) as routed:
            responses = next_step._answers(
                routed.groupBy("relay").applyInArrow(
                    forward_requests, COUNT_REQUEST_SCHEMA
                )
            )
            return materialize_and_cleanup(
                routed.groupBy("relay")
                .cogroup(responses.groupBy("block"))
                .applyInArrow(_relay_count_responses, _COUNT_RESPONSE_SCHEMA)
            )


def totals(responses: Sequence[bytes] | None, shape: tuple[int, int]) -> np.ndarray:
    """Decode a block's responses into corpus-wide counts, in the same shape as the counts it sent."""
    return np.concatenate(
        [np.zeros(0, np.int64), *map(unpack, responses or [])]
    ).reshape(shape)


class _MergedCounts:
    """A group of requests merged into distinct, ascending ``keys`` and their summed ``counts``."""

    def __init__(self, requests: pa.Table):
        self._senders = requests.select(["block", "shard"])
        keys, counts = (
            [unpack(packed.as_py()) for packed in requests[column]]
            for column in ("keys", "counts")
        )
        self._bounds = counts_to_offsets([len(request_keys) for request_keys in keys])
        keys = np.concatenate(keys).view(np.uint64)
        self._order = np.argsort(keys, kind="stable")
        run_starts = find_run_starts(keys[self._order])
        self._repeats = np.diff(run_starts, append=len(keys))
        self.keys = keys[self._order[run_starts]]
        self.counts = np.add.reduceat(
            np.concatenate(counts).reshape(len(keys), -1)[self._order], run_starts
        )

    def answers(self, counts: np.ndarray) -> pa.Table:
        """Build one response per request, holding the rows of ``counts`` for that request's keys."""
        in_request_order = np.empty((len(self._order), counts.shape[1]), np.int64)
        in_request_order[self._order] = np.repeat(counts, self._repeats, axis=0)
        packed = [
            pack(request_totals)
            for request_totals in np.split(in_request_order, self._bounds[1:-1])
        ]
        return self._senders.append_column("totals", pa.array(packed, pa.binary()))


def _answer_count_requests(requests: pa.Table) -> pa.Table:
    merged = _MergedCounts(requests)
    return merged.answers(merged.counts)


def _relay_count_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
    merged = _MergedCounts(requests)
    return merged.answers(
        totals(responses.sort_by("shard")["totals"].to_pylist(), merged.counts.shape)
    )
