"""Exact deduplication by progressive refinement, using only DataFrame operations.

Texts are grouped by length, then by a hash of their prefix, and only the remaining duplicate candidates are hashed in
full. The text itself is never shuffled.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import materialize_and_cleanup, text_or_empty
from ledgerloom.scaling.joins import skew_join

# Candidate groups are broadcast as a bitmap of at most this many 64-bit words, regardless of corpus size.
_BITMAP_WORDS = 2**20


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def find_exact_duplicates(
    docs: DataFrame,
    fold_case: bool = True,
    prefix_chars: int = 256,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept)`` for every row, followed by the columns in ``carry``.

    Among identical texts, the one with the largest ``doc_id`` is kept. With ``fold_case``, ASCII case is ignored. Null
    text is treated as empty. A null id is kept only if its group has no non-null id. Duplicate rows each count towards
    ``group_size`` and get the same result. Texts of any length are compared in full. Other columns are ignored, and
    empty input returns no rows.
    """

    def normalize(text: Column) -> Column:
        return lower_ascii(text) if fold_case else text

    texts = docs.select(
        "doc_id",
        text_or_empty(),
        F.struct(F.lit(0).alias("_"), *carry).alias("carried"),
    )
    length = F.octet_length("text")
    prefix_hash = F.xxhash64(length, normalize(F.left("text", F.lit(prefix_chars))))
    keyed = texts.withColumns({"length": length, "beginning": prefix_hash})

    flagged = _flag_duplicate_candidates(
        keyed,
        _find_shared_prefixes(
            materialize_and_cleanup(keyed.select("length", "beginning"))
        ),
    )
    digest = F.when(F.col("survives"), F.unhex(F.sha2(normalize(F.col("text")), 256)))
    hashed = materialize_and_cleanup(
        flagged.select("doc_id", "carried", digest.alias("digest"))
    )

    candidates = hashed.filter("digest IS NOT NULL")
    groups = candidates.groupBy("digest").agg(
        F.expr("max(doc_id) AS keep_id"), F.expr("count(*) AS group_size")
    )
    grouped = skew_join(
        candidates,
        materialize_and_cleanup(groups.filter("group_size > 1")),
        ["digest"],
        "left",
    )
    keep_id = "if(group_size IS NULL, doc_id, keep_id)"
    return (
        grouped.unionByName(hashed.filter("digest IS NULL"), allowMissingColumns=True)
        .selectExpr(
            "doc_id",
            f"{keep_id} AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            f"doc_id <=> {keep_id} AS kept",
            "carried.*",
        )
        .drop("_")
    )


def _find_shared_prefixes(blocking_keys: DataFrame) -> DataFrame:
    """Run the first two refinements: find repeated lengths, then repeated prefix hashes among those rows."""
    lengths = materialize_and_cleanup(
        blocking_keys.groupBy("length").count().filter("count > 1")
    )
    return (
        skew_join(blocking_keys, lengths, ["length"], "left_semi")
        .groupBy("beginning")
        .count()
        .filter("count > 1")
    )


def _flag_duplicate_candidates(
    keyed: DataFrame, shared_prefixes: DataFrame
) -> DataFrame:
    """Add the ``survives`` flag. A bitmap false positive only costs a full hash, which shows the text is unique."""
    word = F.expr(f"pmod(shiftright(beginning, 6), {_BITMAP_WORDS})").alias("word")
    bit_mask = "shiftleft(1L, int(beginning & 63))"
    bitmap = shared_prefixes.groupBy(word).agg(F.expr(f"bit_or({bit_mask}) AS bits"))
    joined = keyed.select("*", word).join(
        F.broadcast(materialize_and_cleanup(bitmap)), "word", "left"
    )
    return joined.withColumn("survives", F.expr(f"coalesce(bits & {bit_mask}, 0) != 0"))
