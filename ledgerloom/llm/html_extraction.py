"""Extract the main text of web pages as a maximum-scoring subsequence (Pasternack and Roth, 2009).

A page is a sequence of words and tags. Words score positive and tags negative, using weights learned from labelled
pages, and a single linear scan finds the contiguous region with the highest total.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import Batches, map_batches, slices
from ledgerloom.llm.corpus import text_or_empty
from ledgerloom.llm.markup import Token, tokenize_html

# A token's zone: inside or outside the page's article landmark, or on a page that has no landmark.
INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"

Weights = Mapping[tuple[str, str], float]

# Prior log-odds of being content in each zone, as (word, tag).
_PRIOR_LOG_ODDS = {INSIDE: (4.0, 0.0), OUTSIDE: (-4.0, -4.0), UNMARKED: (1.0, -3.0)}
# On unmarked pages, link text is likely navigation, and tags that occur within body text get only a small penalty.
_UNMARKED_PRIOR_LOG_ODDS = {"a": -1.0, "<furniture>": -1.0} | dict.fromkeys(
    "<p> <inline> <h1> <h2> <h3> <h4> <h5> <h6> <blockquote> <pre>".split(), -0.1
)
_PRIOR_TOKENS = 20
_MIN_WEIGHT = 0.001
_OVERLONG_CHAR_REF = re.compile(r"&#0*+(\d{0,8}+)\d*+(?<=\d{9})")


def learn_weights(
    pages: DataFrame, content_col: str | None = None
) -> dict[tuple[str, str], float]:
    """Learn a weight per zone and feature: its smoothed log-odds of falling within a labelled page's content.

    ``content_col`` names a column with the ground-truth main text of some pages. A page without it is labelled by its
    own ``<article>`` or ``<main>`` element, and skipped if it has neither. Labelled pages also train the weights for
    unmarked pages. Features come from a fixed list, so only a few hundred counts are collected to the driver.
    """

    def count_features(batches: Batches) -> Iterator[list[dict]]:
        counts = Counter()
        for batch in slices(batches, "html"):
            for html, text in zip(
                batch["html"].to_pylist(), batch["content"].to_pylist()
            ):
                tokens = tokenize_html(html)
                zones = _assign_zones(tokens)
                if region := _find_labelled_region(tokens, zones, text):
                    for i, (token, zone) in enumerate(zip(tokens, zones)):
                        counts[zone, token.feature, i in region] += token.count
        yield [
            {
                "zone": output_zone,
                "feature": feature,
                "within": count * is_content,
                "total": count,
            }
            for (zone, feature, is_content), count in counts.items()
            for output_zone in {zone, UNMARKED}
        ]

    labelled = pages.select(
        text_or_empty("html"),
        (F.col(content_col) if content_col else F.lit(None)).cast("string"),
    )
    schema = "zone string, feature string, within bigint, total bigint"
    counts = (
        map_batches(labelled.toDF("html", "content"), count_features, schema)
        .groupBy("zone", "feature")
        .sum()
    )
    return {
        (zone, feature): _compute_weight(zone, feature, positives, total)
        for zone, feature, positives, total in counts.collect()
    }


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Return ``(page_id, url, text)`` for every row, where ``text`` has one line per block of the page's best region.

    Character references are decoded and whitespace within a block is collapsed. Menus, ads, forms, comments and other
    boilerplate are removed even inside the region. Null, empty and boilerplate-only pages produce an empty string.
    Pages are never truncated. Null and duplicate ids and URLs pass through, other columns are ignored, and empty input
    returns no rows.
    """

    def extract(batches: Batches) -> Iterator[dict]:
        for batch in slices(batches, "html"):
            texts = [
                extract_page_text(html, weights) for html in batch["html"].to_pylist()
            ]
            yield {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html"),
    )
    return map_batches(rows, extract, "page_id bigint, url string, text string")


def extract_page_text(html: str, weights: Weights) -> str:
    """Extract the main text of a single page."""
    tokens = tokenize_html(html)
    scores = [
        token.count
        * (weights.get((zone, token.feature)) or _compute_weight(zone, token.feature))
        for token, zone in zip(tokens, _assign_zones(tokens))
    ]
    return "\n".join(
        text for _, text in _iter_text_blocks(tokens, find_best_region(scores))
    )


def find_best_region(scores: Sequence[float]) -> range:
    """Return the index range of the maximum-sum subarray (Kadane's algorithm). Ties go to the earliest region."""
    best_region = range(0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = i, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_region = range(start, i + 1)
            best_sum = current_sum
    return best_region


def _compute_weight(
    zone: str, feature: str, positives: int = 0, total: int = 0
) -> float:
    is_tag = feature.startswith("<")
    overrides = _UNMARKED_PRIOR_LOG_ODDS if zone == UNMARKED else {}
    prior = 1 / (1 + math.exp(-overrides.get(feature, _PRIOR_LOG_ODDS[zone][is_tag])))
    log_odds = math.log(
        (positives + _PRIOR_TOKENS * prior)
        / (total - positives + _PRIOR_TOKENS * (1 - prior))
    )
    return min(log_odds, -_MIN_WEIGHT) if is_tag else max(log_odds, _MIN_WEIGHT)


def _assign_zones(tokens: Sequence[Token]) -> list[str]:
    """Return each token's zone. A link-only article is a teaser for another page and does not count as a landmark."""
    landmark = max(
        (token.landmark for token in tokens if token.landmark and token.is_prose),
        default=0,
    )
    return [
        UNMARKED if not landmark else INSIDE if token.landmark >= landmark else OUTSIDE
        for token in tokens
    ]


def _find_labelled_region(
    tokens: Sequence[Token], zones: Sequence[str], content: str | None
) -> range:
    """Return the range from the first to the last token of the labelled content, or an empty range if unlabelled."""
    if content is None:
        indices = [i for i, zone in enumerate(zones) if zone == INSIDE]
    else:
        lines = {" ".join(line.split()) for line in content.splitlines()}
        indices = [
            i
            for block, text in _iter_text_blocks(tokens, range(len(tokens)))
            if text in lines
            for i in block
        ]
    return range(indices[0], indices[-1] + 1) if indices else range(0)


def _iter_text_blocks(
    tokens: Sequence[Token], region: range
) -> Iterator[tuple[range, str]]:
    """Yield the token range and text of each non-empty block in a region."""
    start = region.start
    for end in [*(i for i in region if tokens[i].ends_block), region.stop]:
        if text := " ".join(
            "".join(_unescape_html(token.text) for token in tokens[start:end]).split()
        ):
            yield range(start, end), text
        start = end + 1


def _unescape_html(text: str) -> str:
    """Decode character references, first truncating very long numbers to stay within Python's int conversion limit."""
    return unescape(_OVERLONG_CHAR_REF.sub(r"&#0\1", text)) if "&" in text else text
