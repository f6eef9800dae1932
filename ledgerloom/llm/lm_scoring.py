"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A target model is trained on the documents flagged as target, and a background model on all documents. Both use the
same order, smoothing and vocabulary: the words seen at least ``min_count`` times in the target. All other words map to
a single unknown token. Nothing is pruned or sampled.

Scoring is leave-one-out: each model excludes the counts of the document being scored, so no document is favoured for
being in the target.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import counting
from ledgerloom.llm.batches import Batches, map_batches, slices
from ledgerloom.llm.corpus import materialize_and_cleanup, stored_for_now, text_or_empty
from ledgerloom.llm.counting import Exchange, pack, unpack
from ledgerloom.llm.words import (
    NON_WHITESPACE_ALPHABET,
    Words,
    counts_to_offsets,
    concat_ranges,
    splitmix64,
)

# Sentence punctuation separates words. Other symbols stay part of the word, since they distinguish prose from junk.
_ALPHABET = bytes(
    0 if chr(byte) in ".,;:?\"'()" else byte for byte in NON_WHITESPACE_ALPHABET
)
_START, _END, _UNKNOWN, _ANY = splitmix64(np.arange(4))
# Words are dictionary-encoded as indices into the block's own vocabulary of hashes.
_BLOCK_SCHEMA = "doc_ids array<bigint>, is_target array<boolean>, lengths binary, vocabulary binary, words binary, size bigint"
_SCORE_SCHEMA = "doc_id bigint, n_tokens bigint, target_entropy double, background_entropy double, score double"


@dataclass(frozen=True)
class NgramModel:
    """Hyperparameters shared by the target and background models.

    An n-gram's probability is ``(count + strength * lower_order) / (context_count + strength)``, where ``lower_order``
    is the probability with the oldest context word dropped and ``context_count`` is how often the context occurs.
    Unigrams use add-one smoothing over the vocabulary.
    """

    order: int = 2
    min_count: int = 2
    strength: float = 1000.0


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    model: NgramModel = NgramModel(),
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return each row's mean loss in bits under both models, and ``score``: target loss minus background loss.

    Lower scores are closer to the target. ``n_tokens`` counts the words plus an end token, so null and empty texts
    have one token and still get a score. A null ``is_target`` is treated as false; with no target rows, all words are
    unknown. Rows with null or duplicate ids are counted and scored like any others. Other columns are ignored, and
    empty input returns no rows. Texts are processed in blocks of ``block_bytes``, and longer texts are not split; the
    block size does not affect results.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty(),
        is_target.eqNullSafe(True).alias("is_target"),
    )

    def encode_blocks(batches: Batches) -> Iterator[list[dict]]:
        return ([_encode_block(batch)] for batch in slices(batches, size=block_bytes))

    encoded = map_batches(texts, encode_blocks, _BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )
    with stored_for_now(encoded) as blocks:
        exchange = Exchange.between(
            1 + (blocks.agg(F.sum("size")).first()[0] or 0) // block_bytes
        )
        blocks = _mask_rare_words(blocks, model.min_count, exchange)
    vocab_size = round(blocks.agg(F.sum("known_words")).first()[0] or 0) + len(
        [_END, _UNKNOWN]
    )

    def count_ngrams(batches: Batches) -> Iterator[list[dict]]:
        for block in _iter_blocks(batches):
            yield _Ngrams(block, model.order).questions(exchange)

    def score_documents(batches: Batches) -> Iterator[dict]:
        for block in _iter_blocks(batches):
            yield _Ngrams(block, model.order).scores(model.strength, vocab_size)

    with_totals = exchange.with_answers(
        blocks, map_batches(blocks, count_ngrams, counting.COUNT_REQUEST_SCHEMA)
    )
    return map_batches(with_totals, score_documents, _SCORE_SCHEMA)


def _encode_block(batch: pa.RecordBatch) -> dict:
    words = Words(batch["text"], _ALPHABET)
    vocabulary, word_ids = np.unique(words.hashes(), return_inverse=True)
    return {
        "doc_ids": batch["doc_id"].to_pylist(),
        "is_target": batch["is_target"].to_pylist(),
        "lengths": pack(words.counts),
        "vocabulary": pack(vocabulary),
        "words": pack(word_ids),
        "size": len(words.data),
    }


def _iter_blocks(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    )


def _count_target_and_background(
    ids: np.ndarray, in_target: np.ndarray, size: int
) -> np.ndarray:
    """Count the occurrences of each id in the target and in the background, as two columns."""
    return np.column_stack(
        [np.bincount(ids[in_target], minlength=size), np.bincount(ids, minlength=size)]
    )


def _mask_rare_words(
    blocks: DataFrame, min_count: int, exchange: Exchange
) -> DataFrame:
    """Replace words seen fewer than ``min_count`` times in the target with the unknown token.

    ``known_words`` adds up a block's share of each known word's occurrences, so its total over all blocks is the
    number of distinct known words.
    """

    def get_local_counts(block: dict) -> tuple[np.ndarray, np.ndarray]:
        vocabulary = unpack(block["vocabulary"]).view(np.uint64)
        in_target = np.repeat(block["is_target"], unpack(block["lengths"]))
        return vocabulary, _count_target_and_background(
            unpack(block["words"]), in_target, len(vocabulary)
        )

    def count_words(batches: Batches) -> Iterator[list[dict]]:
        return (
            exchange.questions(block["block"], *get_local_counts(block))
            for block in _iter_blocks(batches)
        )

    def mark_unknown(batches: Batches) -> Iterator[list[dict]]:
        for block in _iter_blocks(batches):
            vocabulary, local_counts = get_local_counts(block)
            target_counts, background_counts = counting.totals(
                block["answers"], local_counts.shape
            ).T
            is_known = target_counts >= min_count
            vocab_share = float(
                np.sum(local_counts[is_known, 1] / background_counts[is_known])
            )
            yield [
                block
                | {
                    "vocabulary": pack(np.where(is_known, vocabulary, _UNKNOWN)),
                    "known_words": vocab_share,
                }
            ]

    with_totals = exchange.with_answers(
        blocks, map_batches(blocks, count_words, counting.COUNT_REQUEST_SCHEMA)
    )
    return materialize_and_cleanup(
        map_batches(
            with_totals,
            mark_unknown,
            f"{_BLOCK_SCHEMA}, block bigint, known_words double",
        )
    )


class _Ngrams:
    """The n-grams of every length up to ``order`` that end at each token of a block.

    Each text is padded with a start and an end token, and no n-gram extends back past the start token. The zero-length
    n-gram occurs at every token except the start, so its count is the corpus size.
    """

    def __init__(self, block: dict, order: int):
        self._block = block
        self._lengths = unpack(block["lengths"]) + 2
        self._documents = np.repeat(np.arange(len(self._lengths)), self._lengths)
        self._in_target = np.array(block["is_target"])[self._documents]
        self._depths = concat_ranges(0, self._lengths)

        tokens = np.where(self._depths == 0, _START, _END)
        word_positions = concat_ranges(
            counts_to_offsets(self._lengths)[:-1] + 1, self._lengths - 2
        )
        tokens[word_positions] = unpack(block["vocabulary"]).view(np.uint64)[
            unpack(block["words"])
        ]
        hashes = tokens
        ngrams_by_length = [np.unique(tokens, return_inverse=True)]
        for length in range(2, order + 1):
            hashes = splitmix64(splitmix64(np.roll(hashes, 1)) ^ tokens)
            ngrams_by_length.append(
                np.unique(hashes[self._depths >= length - 1], return_inverse=True)
            )
        ngrams_by_length.insert(
            0, (np.array([_ANY]), np.zeros(len(tokens) - len(self._lengths), np.int64))
        )
        self._keys = np.sort(
            np.concatenate([distinct for distinct, _ in ngrams_by_length])
        )
        self._numbers = [
            np.searchsorted(self._keys, distinct)[inverse]
            for distinct, inverse in ngrams_by_length
        ]

    def questions(self, exchange: Exchange) -> list[dict]:
        """Build the per-shard count requests for the block's n-grams."""
        counts = sum(
            _count_target_and_background(
                ngram_ids, self._in_target[self._has(length)], len(self._keys)
            )
            for length, ngram_ids in enumerate(self._numbers)
        )
        return exchange.questions(self._block["block"], self._keys, counts)

    def scores(self, strength: float, vocab_size: int) -> dict:
        """Score the block's documents and return the output columns."""
        totals = counting.totals(self._block["answers"], (len(self._keys), 2))
        counts = self._counts_elsewhere(totals, 1)
        probs = (counts + 1) / (self._counts_elsewhere(totals, 0) + vocab_size)
        for length in range(2, len(self._numbers)):
            context_counts = np.roll(counts, 1, axis=0) * self._has(length)[:, None]
            counts = self._counts_elsewhere(totals, length)
            probs = (counts + strength * probs) / (context_counts + strength)
        losses = -np.log2(probs) * self._has(0)[:, None]
        target, background = np.add.reduceat(
            losses, counts_to_offsets(self._lengths)[:-1]
        ).T / (self._lengths - 1)
        return {
            "doc_id": self._block["doc_ids"],
            "n_tokens": self._lengths - 1,
            "target_entropy": target,
            "background_entropy": background,
            "score": target - background,
        }

    def _has(self, length: int) -> np.ndarray:
        return self._depths >= (length - 1 if length else 1)

    def _counts_elsewhere(self, totals: np.ndarray, length: int) -> np.ndarray:
        """Return the target and background counts of each token's n-gram, excluding the token's own document."""
        ngram_ids = self._numbers[length]
        has_ngram = self._has(length)
        doc_ngram_keys = self._documents[has_ngram] * len(self._keys) + ngram_ids
        _, inverse, in_doc_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        leave_one_out = totals[ngram_ids]
        leave_one_out[:, 0] -= in_doc_counts[inverse] * self._in_target[has_ngram]
        leave_one_out[:, 1] -= in_doc_counts[inverse]
        counts = np.zeros((len(has_ngram), 2))
        counts[has_ngram] = leave_one_out
        return counts
