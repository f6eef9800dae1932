"""Detect benchmark passages in a corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Both sides keep the minimum-hash k-gram of every sliding window, so any shared run of at least one window produces a
common fingerprint. The sides are joined on fingerprint, and each match is extended word by word in both directions.
Hashes only generate candidates: every reported span is verified against the actual words.

Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. An item's windows are its runs of
``window`` words; a shorter item is a single window. Null and empty texts have no words, on either side. An item with a
null id still matches but is not listed, and rows that share an item id count as one item. Documents with null or
duplicate ids are evaluated on their own text. Other columns are ignored, and an empty benchmark matches nothing.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import (
    Batches,
    make_list_array,
    map_batches,
    slices,
    make_struct_array,
)
from ledgerloom.llm.corpus import (
    ROW_KEY,
    row_key,
    materialize_and_cleanup,
    text_or_empty,
    replicate_documents,
    with_span_ids,
)
from ledgerloom.llm.words import (
    ALPHANUMERIC_ALPHABET,
    Words,
    counts_to_offsets,
    find_run_starts,
    concat_ranges,
)
from ledgerloom.scaling.joins import skew_join

# `onward` holds the words from the start of the k-gram; `backward` holds the preceding words, nearest first.
_FINGERPRINTS_TYPE = "array<struct<fingerprint: bigint, place: bigint, onward: array<binary>, backward: array<binary>>>"
# A bitmap of benchmark fingerprints (at most 32 MiB) filters out nearly all corpus fingerprints before the join.
_MAX_BITMAP_WORDS = 2**22
_BITMAP_WORDS_PER_FINGERPRINT = 64


class _Scheme(NamedTuple):
    """Winnowing parameters that detect every shared run of ``span`` words and can extend it to ``reach`` words."""

    span: int
    reach: int

    @classmethod
    def for_item(cls, num_words: int, window: int) -> "_Scheme":
        """Choose an item's scheme. Short items of similar length share one, since each scheme costs a corpus pass."""
        if num_words >= window:
            return cls(window, window)
        span = 1 << (num_words.bit_length() - 1)
        return cls(span, min(2 * span, window) - 1)

    @property
    def gram(self) -> int:
        """The k-gram length in words. Longer k-grams give fewer chance matches but more fingerprints."""
        return min(self.span, self.span // 2 + 2)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, words_per_hit: int = 20
) -> DataFrame:
    """Return each row's ``n_words``, matched ``spans``, matched word count ``n_hit`` and matched benchmark ``items``.

    A span covers ``[first_word, end_word)``. Item ids are sorted as strings. A document is ``contaminated`` if at
    least ``1 / words_per_hit`` of its words are covered by benchmark windows.
    """
    benchmark_fingerprints = materialize_and_cleanup(
        _fingerprint_benchmark(benchmark, window)
    )
    doc_fingerprints = materialize_and_cleanup(
        _fingerprint_documents(docs, benchmark_fingerprints)
    )
    hits = _extend_matches(
        doc_fingerprints.select(*ROW_KEY, F.inline("fingerprints")),
        benchmark_fingerprints,
    )
    merged_hits = materialize_and_cleanup(_merge_hit_spans(hits))
    return skew_join(
        doc_fingerprints.drop("fingerprints"), merged_hits, ROW_KEY, "left"
    ).selectExpr(
        "doc_id",
        *ROW_KEY,
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(items, array()) AS items",
        f"coalesce({words_per_hit} * n_hit >= n_words, false) AS contaminated",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, words_per_hit: int = 20
) -> DataFrame:
    """Drop contaminated rows, preserving all columns."""
    rejected = find_contamination(docs, benchmark, window, words_per_hit).filter(
        "contaminated"
    )
    return replicate_documents(
        docs,
        rejected.groupBy(*ROW_KEY).agg(
            F.expr("count(*) AS rows"), F.expr("0 AS copies")
        ),
    )


def _winnow_kgrams(words: Words, scheme: _Scheme) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the k-grams a scheme selects. Hashes are salted per scheme."""
    _, selected = words.winnow(scheme.gram, scheme.span)
    starts = selected[find_run_starts(selected)]
    return starts, (
        words.span_hashes(starts, starts + scheme.gram) + np.uint64(scheme.span)
    ).view(np.int64)


def _attach_context(
    words: Words, kgrams: dict[_Scheme, tuple[np.ndarray, np.ndarray]]
) -> pa.ListArray:
    """Return each text's fingerprints, with all surrounding words that a window containing them could cover."""
    starts, hashes = (
        np.concatenate([np.zeros(0, np.int64), *(pair[i] for pair in kgrams.values())])
        for i in (0, 1)
    )
    schemes = np.array(
        [(scheme.reach, scheme.gram) for scheme in kgrams], np.int64
    ).reshape(-1, 2)
    order = np.argsort(starts, kind="stable")
    reach, gram = np.repeat(
        schemes, [len(pair[0]) for pair in kgrams.values()], axis=0
    )[order].T
    starts, text_indices = starts[order], words.text_of(starts[order])
    ahead = np.minimum(reach, words.bounds[text_indices + 1] - starts)
    behind = np.minimum(reach - gram, starts - words.bounds[text_indices])
    fingerprints = make_struct_array(
        fingerprint=hashes[order],
        place=starts - words.bounds[text_indices],
        onward=make_list_array(
            counts_to_offsets(ahead), words.spelled(concat_ranges(starts, ahead))
        ),
        backward=make_list_array(
            counts_to_offsets(behind),
            words.spelled(np.repeat(starts, behind) - concat_ranges(1, behind)),
        ),
    )
    return make_list_array(np.searchsorted(starts, words.bounds), fingerprints)


def _fingerprint_benchmark(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per fingerprint per item. The ``long`` column is the minimum match length in words."""

    def fingerprint_items(batches: Batches) -> Iterator[dict]:
        for batch in slices(batches):
            words = Words(batch["text"], ALPHANUMERIC_ALPHABET)
            schemes = [
                _Scheme.for_item(max(count, 1), window)
                for count in words.counts.tolist()
            ]
            spans, reaches = np.array(schemes).T
            kgrams = {}
            for scheme in set(schemes):
                starts, hashes = _winnow_kgrams(words, scheme)
                uses_scheme = spans[words.text_of(starts)] == scheme.span
                kgrams[scheme] = starts[uses_scheme], hashes[uses_scheme]
            yield {
                "item": batch["item"],
                "span": spans,
                "reach": reaches,
                "long": np.minimum(words.counts, window),
                "fingerprints": _attach_context(words, kgrams),
            }

    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), text_or_empty()
    ).distinct()
    schema = f"item string, span bigint, reach bigint, long bigint, fingerprints {_FINGERPRINTS_TYPE}"
    return map_batches(items, fingerprint_items, schema).selectExpr(
        "* EXCEPT (fingerprints)", "inline(fingerprints)"
    )


def _build_bitmap(fingerprints: DataFrame, num_fingerprints: int) -> np.ndarray:
    size = min(
        2 ** (num_fingerprints * _BITMAP_WORDS_PER_FINGERPRINT).bit_length(),
        _MAX_BITMAP_WORDS,
    )
    word = F.expr(f"shiftright(fingerprint, 6) & {size - 1}").alias("word")
    nonzero = (
        fingerprints.groupBy(word)
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(size, np.int64)
    bitmap[nonzero["word"].to_numpy()] = nonzero["bits"].to_numpy()
    return bitmap


def _fingerprint_documents(
    docs: DataFrame, benchmark_fingerprints: DataFrame
) -> DataFrame:
    """Return one row per document, keeping only the fingerprints that pass the benchmark's bitmap filter."""
    counts = {
        _Scheme(span, reach): count
        for span, reach, count in benchmark_fingerprints.groupBy("span", "reach")
        .count()
        .collect()
    }
    bitmap_bc = docs.sparkSession.sparkContext.broadcast(
        _build_bitmap(benchmark_fingerprints, sum(counts.values()))
    )

    def fingerprint_documents(batches: Batches) -> Iterator[dict]:
        bitmap = bitmap_bc.value
        for batch in slices(batches):
            words = Words(batch["text"], ALPHANUMERIC_ALPHABET)
            kgrams = {}
            for scheme in counts:
                starts, hashes = _winnow_kgrams(words, scheme)
                is_candidate = (
                    bitmap[(hashes >> 6) & (len(bitmap) - 1)] >> (hashes & 63)
                ) & 1 == 1
                kgrams[scheme] = starts[is_candidate], hashes[is_candidate]
            keys = {name: batch[name] for name in ("doc_id", *ROW_KEY)}
            yield {
                **keys,
                "n_words": words.counts,
                "fingerprints": _attach_context(words, kgrams),
            }

    texts = docs.select(F.col("doc_id").cast("long"), *row_key(), text_or_empty())
    schema = f"doc_id bigint, owner bigint, version bigint, n_words bigint, fingerprints {_FINGERPRINTS_TYPE}"
    return map_batches(texts, fingerprint_documents, schema)


def _extend_matches(
    doc_fingerprints: DataFrame, benchmark_fingerprints: DataFrame
) -> DataFrame:
    """Join on fingerprint, extend each match while the words are equal, and keep runs that cover a full window."""

    def common_prefix_length_sql(column: str) -> str:
        is_equal = f"zip_with({column}, item_{column}, (ours, theirs) -> coalesce(ours = theirs, false))"
        return f"(array_position(array_append({is_equal}, false), false) - 1)"

    items = benchmark_fingerprints.selectExpr(
        "fingerprint",
        "item",
        "long",
        "onward AS item_onward",
        "backward AS item_backward",
    )
    extended = skew_join(doc_fingerprints, items, ["fingerprint"]).selectExpr(
        *ROW_KEY,
        "item",
        "long",
        f"place - {common_prefix_length_sql('backward')} AS first_word",
        f"place + {common_prefix_length_sql('onward')} AS end_word",
    )
    return extended.filter("end_word - first_word >= long").drop("long").distinct()


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    hits_by_span = with_span_ids(hits, "first_word", "end_word").groupBy(
        *ROW_KEY, "span"
    )
    spans = hits_by_span.agg(
        F.expr("min(first_word) AS first_word"),
        F.expr("max(end_word) AS end_word"),
        F.expr("collect_set(item) items"),
    )
    return spans.groupBy(*ROW_KEY).agg(
        F.expr("sum(end_word - first_word) AS n_hit"),
        F.expr("sort_array(collect_list(struct(first_word, end_word))) AS spans"),
        F.expr("sort_array(array_distinct(flatten(collect_list(items)))) AS items"),
    )
