"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated and split into fixed-length blocks. The schedule assigns the slots
of the training stream to sources using the van der Corput sequence, so every contiguous range of the stream
approximates the target mix. A source's n-th slot gets its n-th block.

Null text has zero words, and documents without words are never sampled. A null source or ``doc_id`` is treated like
any other value. Rows with the same id and text count as one document, attributed to the first source in sort order. A
text longer than one block spans several. Other columns are ignored, and empty input produces empty results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import (
    ROW_KEY,
    row_key,
    materialize_and_cleanup,
    text_or_empty,
    replicate_documents,
)
from ledgerloom.scaling.joins import skew_join
from ledgerloom.scaling.ordering import with_exclusive_prefix_sums

_WORD = r"[^\x20\x09-\x0D]+"


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's ``source`` and ``size`` in words. This is the only step that reads the text."""
    word_count = F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("long")
    sizes = docs.select("doc_id", *row_key(), "source", word_count.alias("size"))
    return materialize_and_cleanup(
        sizes.groupBy("doc_id", *ROW_KEY, "size").agg(
            F.expr("min(source) source"), F.expr("count(*) rows")
        )
    )


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, cycling through ``pattern`` over the sources sorted by name, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(
        F.lit([float(weight) for weight in pattern]), source_index % len(pattern)
    )
    return sizes.select("source").distinct().withColumn("weight", weight)


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, fraction: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Return ``(source, documents, source_size, target)``, where ``target`` is the number of words to sample.

    A budget of ``fraction`` of all words is allocated by weight. Each source is capped at ``max_epochs`` times its
    size, and the excess is redistributed to the others by weight. Sources without a positive weight get a zero target.
    """
    source_totals = sizes.groupBy("source").agg(
        F.expr("count(*) AS documents"), F.expr("sum(size) AS source_size")
    )
    source_weights = weights.groupBy(F.col("source").alias("named")).agg(
        F.expr("double(sum(weight)) AS weight")
    )
    sources = source_totals.join(
        source_weights, F.expr("source <=> named"), "left"
    ).selectExpr(
        "* EXCEPT (named, weight)",
        "greatest(weight, 0) AS weight",
        f"if(weight > 0, source_size * {max_epochs}, 0) AS capacity",
    )
    # Water-filling: sources reach capacity in this order. Each candidate level is a lower bound, so take the maximum.
    saturation_order = Window.orderBy(F.expr("try_divide(capacity, weight)"), "source")
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = saturation_order.rowsBetween(Window.unboundedPreceding, 0)
    saturated_capacity = F.sum("capacity").over(running_window) - F.col("capacity")
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(running_window)
        + F.col("weight")
    )
    budget = F.sum("source_size").over(full_window) * fraction
    levels = sources.withColumn(
        "level", F.try_divide(budget - saturated_capacity, remaining_weight)
    )
    target = F.least(
        F.col("capacity"),
        F.col("weight") * F.coalesce(F.max("level").over(full_window), F.lit(0.0)),
    )
    return materialize_and_cleanup(
        levels.select("source", "documents", "source_size", target.alias("target"))
    )


def mix_sources(
    sizes: DataFrame, targets: DataFrame, block_words: int = 2048, seed: int = 0
) -> DataFrame:
    """Build the training stream, with one row per document chunk in a block. ``slot`` and ``position`` define its order.

    A chunk covers ``words`` words starting at ``first_word``, in the given ``epoch`` of the document. Each source
    meets its target to the nearest word, so its last block may be partial. The stream is deterministic for a given
    seed on any cluster.
    """
    quotas = _compute_quotas(targets, block_words)
    chunks = _split_into_blocks(sizes, quotas, block_words, seed)
    return chunks.join(_schedule_blocks(quotas), ["lane", "block"]).select(
        "slot", "position", "source", "doc_id", *ROW_KEY, "epoch", "first_word", "words"
    )


def count_sampled_words(
    sizes: DataFrame, targets: DataFrame, stream: DataFrame
) -> DataFrame:
    """Return each document with its source's size and target, and its sampled word count ``taken``, including repeats."""
    sampled_counts = stream.groupBy(*ROW_KEY).agg(F.sum("words").alias("taken"))
    with_targets = skew_join(
        sizes, targets.drop("documents"), ["source"], null_safe=True
    )
    return with_targets.join(sampled_counts, ROW_KEY, "left").fillna({"taken": 0})


def resample_documents(docs: DataFrame, sampled_counts: DataFrame) -> DataFrame:
    """Return one full copy of a document for each time the mix samples at least half of it."""
    return replicate_documents(
        docs,
        sampled_counts.withColumn(
            "copies", F.expr("coalesce(bigint(round(try_divide(taken, size))), 0)")
        ),
    )


def _compute_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Assign each source a contiguous range of points, one per block. The range start, ``lane``, identifies the source."""
    quotas = targets.withColumn("quota", F.expr("bigint(round(target))")).filter(
        "quota > 0"
    )
    block_counts = quotas.withColumn(
        "blocks", F.expr(f"(quota - 1) DIV {block_words} + 1")
    )
    return materialize_and_cleanup(
        block_counts.withColumn(
            "lane", F.sum("blocks").over(Window.orderBy("source")) - F.col("blocks")
        )
    )


def _schedule_blocks(quotas: DataFrame) -> DataFrame:
    """Return ``(slot, lane, block)``, mapping each slot to a source and one of its blocks.

    A slot's van der Corput point is its bit-reversed index. The first 2^n slots cover every point exactly once, so
    each source gets exactly one slot per block. Slots whose point is outside every source's range are skipped.
    """
    num_points = quotas.agg(F.sum("blocks")).first()[0] or 1
    bits = max((num_points - 1).bit_length(), 1)
    half_bits = bits // 2
    slots = quotas.sparkSession.range(2**bits).selectExpr(
        "id AS slot",
        f"bigint(conv(reverse(lpad(bin(id), {bits}, '0')), 2, 10)) AS point",
    )
    # Bin the points into about sqrt(num_points) cells to turn the range join into an equi-join.
    cells = quotas.selectExpr(
        "lane",
        "blocks",
        f"explode(sequence(shiftright(lane, {half_bits}), shiftright(lane + blocks - 1, {half_bits}))) AS cell",
    )
    assigned_slots = (
        slots.withColumn("cell", F.shiftright("point", half_bits))
        .join(cells, "cell")
        .filter("point >= lane AND point < lane + blocks")
        .selectExpr(
            "slot", "lane", f"shiftright(slot, {half_bits}) AS bucket", "1L AS one"
        )
    )
    return with_exclusive_prefix_sums(
        assigned_slots, ["lane"], "bucket", "slot", {"block": "one"}
    ).select("slot", "lane", "block")


def _split_into_blocks(
    sizes: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Reshuffle each source for every epoch it needs, and split it into blocks up to its quota.

    A source of n documents is sorted in about sqrt(n) hash buckets, so no task sorts more than about sqrt(n) of its rows.
    """
    doc_epochs = skew_join(
        sizes.filter("size > 0"), quotas, ["source"], null_safe=True
    ).withColumn(
        "epoch", F.expr("explode(sequence(0, int((quota - 1) DIV source_size)))")
    )
    shuffled = doc_epochs.withColumn(
        "lot", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "epoch", *ROW_KEY), 32)
    ).withColumn("bucket", F.expr("shiftright(lot * ceil(sqrt(documents)), 32)"))
    with_offsets = (
        with_exclusive_prefix_sums(
            shuffled,
            ["lane", "epoch"],
            "bucket",
            F.struct("lot", *ROW_KEY),
            {"before": "size"},
        )
        .withColumn("begin", F.expr("epoch * source_size + before"))
        .withColumn("stop", F.expr("least(begin + size, quota)"))
        .filter("begin < stop")
    )
    return (
        with_offsets.withColumn(
            "block",
            F.expr(
                f"explode(sequence(begin DIV {block_words}, (stop - 1) DIV {block_words}))"
            ),
        )
        .withColumn("cut", F.expr(f"greatest(begin, block * {block_words})"))
        .withColumns(
            {
                "position": F.expr(f"cut % {block_words}"),
                "first_word": F.expr("cut - begin"),
                "words": F.expr(f"least(stop, (block + 1) * {block_words}) - cut"),
            }
        )
    )
