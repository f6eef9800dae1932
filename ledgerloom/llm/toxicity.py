"""Toxicity classification using a subsequence string-kernel SVM with Nyström landmarks.

The SVM is trained on labelled sentences. One insult makes a sentence toxic regardless of its length, so a sentence's
margin is its maximum word margin, as in the multiple-instance SVM of Andrews, Tsochantaridis and Hofmann (2002).
A text's score is computed from its top two margins. The kernel tolerates inserted or doubled letters, and the most
common insults are augmented with an inserted character, so that such obfuscated spellings are classified as toxic.
Punctuation within a word is ignored, and spaced-out letters are collapsed into one word.

Some insults consist of harmless words. Word pairs that distinguish the toxic examples not explained by any single word
become phrases. A phrase found in a sentence, even with two other words in between, is passed to the kernel as a word.

Scores depend only on the text. Null and empty texts get the score of a harmless word, and long texts are not truncated.
Ids and other columns do not affect scoring, and empty input gives no rows.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from heapq import nsmallest
from itertools import compress
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import prepare_workers, release_memory, slices
from ledgerloom.llm.corpus import materialize_and_cleanup, text_or_empty
from ledgerloom.llm.margins import (
    TopMarginScorer,
    collapse_spaced_letters,
    split_sentences,
    two_highest,
)
from ledgerloom.llm.phrases import PhraseMatcher, find_discriminative_pairs
from ledgerloom.llm.string_kernel import FEATURE_BITS, KernelMachine, SubsequenceKernel
from ledgerloom.llm.words import counts_to_offsets, find_run_starts

# False positive rates on clean texts that set the initial margin thresholds for candidate words and toxic words.
_SUSPECT_SHARE, _TOXIC_SHARE = 0.25, 0.001
# A discriminative word has a p-value below e^-15 for its count in toxic texts, and is over 20 times as frequent there.
_TELLING_SURPRISE, _TELLING_RATIO = 15, 20
_TRAINING_PASSES = 4
_HARD_EXAMPLES_PER_PASS = 800
_MAX_TOXIC_WORDS = 2000
_MAX_OBFUSCATED_WORDS = 64
_SVM_COST = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM, its phrase matcher, and the logistic calibration from a text's top two margins to a score in [0, 1]."""

    machine: KernelMachine
    phrases: PhraseMatcher
    slopes: np.ndarray
    intercept: float

    def scores(self, batches: Iterable[Sequence[str]]) -> Iterator[np.ndarray]:
        """Yield the scores for each batch of texts."""
        scorer = TopMarginScorer(self.machine, self.phrases)
        for texts in batches:
            yield _sigmoid(
                _clip_to_margin(scorer.of(texts), self.machine) @ self.slopes
                + self.intercept
            )

    def score_column(self, spark: SparkSession, column: str = "text") -> Column:
        """Return a column expression that scores a text column."""
        prepare_workers(spark)

        @F.arrow_udf("double")
        def toxicity(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            batches = slices(pa.record_batch({"text": texts}) for texts in arrays)
            yield from map(
                pa.array, self.scores(batch["text"].to_pylist() for batch in batches)
            )
            release_memory()

        # Mark the expensive UDF as nondeterministic so that Spark does not re-evaluate it for each use of its result.
        return toxicity.asNondeterministic()(text_or_empty(column))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.filter(model.score_column(docs.sparkSession) < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 3000,
    sample_bytes: int = 8 * 2**20,
    landmarks: int = 768,
) -> ToxicityModel:
    """Train on documents or single sentences that ``labels`` marks as ``toxic`` 1 or 0.

    Each class is sampled by hash, up to ``sample_rows`` whole texts and ``sample_bytes``. Null ids, labels and texts
    are skipped, an id with conflicting labels is treated as toxic, and texts are deduplicated. If either class has no
    examples, every text scores 0.
    """
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) > 0 AS is_toxic"))
    )
    matched = materialize_and_cleanup(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    toxic, clean = (
        matched.filter(cond).orderBy(F.xxhash64("doc_id"))
        for cond in ("is_toxic", "NOT is_toxic")
    )
    sampled_labels = toxic.limit(sample_rows).union(clean.limit(sample_rows))
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "is_toxic")
        .distinct()
    )

    window = Window.partitionBy("is_toxic").orderBy(F.xxhash64("text"))
    in_budget = (F.sum(F.octet_length("text")).over(window) <= sample_bytes) & (
        F.row_number().over(window) <= sample_rows
    )
    sample = (
        texts.filter(F.octet_length("text") <= sample_bytes)
        .withColumn("fits", in_budget)
        .filter("fits")
        .drop("fits")
    )
    return fit_toxicity(sorted(sample.collect()), landmarks)


def fit_toxicity(
    examples: Iterable[tuple[str, bool]],
    landmarks: int = 768,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Train on ``(text, is_toxic)`` pairs in memory.

    All sentences of a clean text are labelled clean. In a toxic text, the top-scoring sentence is labelled toxic, as is
    any other flagged by the previous pass. A toxic text with no candidate word is ignored, as it may be mislabelled.
    Each pass trains on the top-scoring word of each sentence, and retains the hard negatives mined in earlier passes.
    """
    examples = list(_skip_near_duplicates(examples))
    sentences = _LabelledSentences(examples, PhraseMatcher())
    if sentences.is_toxic.all() or not sentences.is_toxic.any():
        return ToxicityModel(
            KernelMachine(kernel, [], np.zeros(0), 0.0),
            PhraseMatcher(),
            np.zeros(2),
            -np.inf,
        )
    if phrases := sentences.telling_phrases():
        sentences = _LabelledSentences(examples, phrases)

    margins, negatives = sentences.suspicion(kernel), np.zeros(0, np.int64)
    is_discriminative = sentences.telling_words()
    is_candidate, is_flagged = (
        is_discriminative | sentences.standing_out(margins, fpr)
        for fpr in (_SUSPECT_SHARE, _TOXIC_SHARE)
    )
    for _ in range(_TRAINING_PASSES):
        toxic_ids, counts = sentences.toxic_words(margins, is_candidate, is_flagged)
        clean_ids = np.setdiff1d(sentences.clean_words(margins), negatives)
        negatives = np.append(
            negatives,
            clean_ids[
                np.argsort(-margins[clean_ids], kind="stable")[:_HARD_EXAMPLES_PER_PASS]
            ],
        )
        ranked_negatives = negatives[np.argsort(-margins[negatives], kind="stable")]
        positives, weights = _augment_with_obfuscations(
            sentences.spelled(toxic_ids), counts, is_discriminative[toxic_ids]
        )
        svm = KernelMachine.fit(
            kernel,
            sentences.spelled(
                np.concatenate([toxic_ids[: landmarks * 2 // 3], ranked_negatives])[
                    :landmarks
                ]
            ),
            positives + sentences.spelled(negatives),
            np.repeat([1.0, -1.0], [len(positives), len(negatives)]),
            _SVM_COST * np.concatenate([weights, sentences.clean_texts[negatives]]),
        )
        margins = kernel.project(sentences.vocabulary, svm.weights()) + svm.bias
        is_flagged = margins > 0
    calibration = _fit_platt_scaling(
        _clip_to_margin(sentences.two_highest(margins - svm.bias), svm),
        sentences.is_toxic,
    )
    return ToxicityModel(svm, phrases, *calibration)


class _LabelledSentences:
    """The sentences of labelled texts, encoded as sequences of word ids. Matched phrases count as additional words."""

    def __init__(self, examples: Iterable[tuple[str, bool]], phrases: PhraseMatcher):
        word_to_id: dict[str, int] = {}
        words, lengths, counts, labels = [], [], [], []
        for text, is_toxic in examples:
            if sentences := [
                sentence + phrases.within(sentence)
                for sentence in split_sentences(text)
            ]:
                words.append(
                    np.array(
                        [
                            word_to_id.setdefault(word, len(word_to_id))
                            for sentence in sentences
                            for word in sentence
                        ]
                    )
                )
                lengths.extend(map(len, sentences))
                counts.append(len(sentences))
                labels.append(is_toxic)
        self.vocabulary = collapse_spaced_letters(word_to_id)
        self._is_phrase = np.array([word in phrases for word in word_to_id], bool)
        self.is_toxic = np.array(labels, bool)
        self.clean_texts, self._toxic_texts = doc_frequencies = np.zeros(
            (2, len(word_to_id))
        )
        for word_ids, is_toxic in zip(words, labels):
            doc_frequencies[int(is_toxic), word_ids] += 1
        self._words = np.concatenate([np.zeros(0, np.int64), *words])
        self._bounds = counts_to_offsets(lengths)
        self._counts = counts
        self._text_starts = self._bounds[counts_to_offsets(counts)[:-1]]
        self._in_toxic_text = np.repeat(self.is_toxic, counts)

    def spelled(self, words: np.ndarray) -> list[str]:
        """Map word ids to their vocabulary strings."""
        return [self.vocabulary[word_id] for word_id in words]

    def suspicion(self, kernel: SubsequenceKernel) -> np.ndarray:
        """Estimate each word's initial margin from how overrepresented its subsequences are in toxic texts."""
        counts = np.zeros((2, 2**FEATURE_BITS), np.float32)
        offset = 0
        for batch in kernel.in_parts(self.vocabulary):
            for class_counts, doc_frequencies in zip(
                counts, (self._toxic_texts, self.clean_texts)
            ):
                np.add.at(
                    class_counts,
                    batch.columns,
                    doc_frequencies[offset + batch.rows].astype(np.float32),
                )
            offset += batch.count
        expected = (counts[1] + 1) * np.float32(
            self._toxic_texts.sum() / self.clean_texts.sum()
        )
        log_ratios = np.maximum(np.log((counts[0] + 1) / (expected + 2)), 0)
        l1_norms = kernel.project(self.vocabulary, np.ones_like(log_ratios))
        return kernel.project(self.vocabulary, log_ratios**2) / np.maximum(l1_norms, 1)

    def telling_words(self) -> np.ndarray:
        """Flag phrases and whole words significantly overrepresented in toxic texts, whatever their subsequences."""
        odds = self._toxic_texts.sum() / self.clean_texts.sum()
        surprisal = self._toxic_texts * np.log1p(1 / odds)
        is_overrepresented = (
            self._toxic_texts > _TELLING_RATIO * odds * self.clean_texts
        )
        return self._is_phrase | (surprisal > _TELLING_SURPRISE) & is_overrepresented

    def telling_phrases(self) -> PhraseMatcher:
        """Find word pairs that distinguish toxic texts with no discriminative word from clean texts."""
        lengths = np.split(np.diff(self._bounds), counts_to_offsets(self._counts)[1:-1])
        texts = list(zip(np.split(self._words, self._text_starts[1:]), lengths))
        unexplained = self.is_toxic & ~self._highest(self.telling_words())
        pairs = find_discriminative_pairs(
            list(compress(texts, unexplained)), list(compress(texts, ~self.is_toxic))
        )
        return PhraseMatcher(map(self.spelled, pairs))

    def standing_out(
        self, margins: np.ndarray, false_positive_rate: float
    ) -> np.ndarray:
        """Flag words whose margin exceeds the ``1 - false_positive_rate`` quantile of clean texts' maximum margins."""
        return margins > np.quantile(
            self._highest(margins)[~self.is_toxic], 1 - false_positive_rate
        )

    def toxic_words(
        self, margins: np.ndarray, is_candidate: np.ndarray, is_flagged: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-scoring words of toxic-labelled sentences and their sentence counts, most frequent first."""
        scores = np.where(is_candidate, margins, -np.inf)
        top_words = self._worst_words(scores)
        is_text_max = scores[top_words] == np.repeat(
            self._highest(scores), self._counts
        )
        is_positive = (
            self._in_toxic_text
            & is_candidate[top_words]
            & (is_text_max | is_flagged[top_words])
        )
        words, counts = np.unique(top_words[is_positive], return_counts=True)
        order = np.argsort(-counts, kind="stable")[:_MAX_TOXIC_WORDS]
        return words[order], counts[order]

    def clean_words(self, margins: np.ndarray) -> np.ndarray:
        """Return the top-scoring word of each sentence labelled clean."""
        return self._worst_words(margins)[~self._in_toxic_text]

    def two_highest(self, values: np.ndarray) -> np.ndarray:
        """Return the two highest values among the words of each text."""
        return two_highest(
            values[self._words], np.diff(self._text_starts, append=len(self._words))
        )

    def _highest(self, margins: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(margins[self._words], self._text_starts)

    def _worst_words(self, margins: np.ndarray) -> np.ndarray:
        values = margins[self._words]
        sentence_max = np.repeat(
            np.maximum.reduceat(values, self._bounds[:-1]), np.diff(self._bounds)
        )
        positions = np.flatnonzero(values == sentence_max)
        return self._words[
            positions[
                find_run_starts(np.searchsorted(self._bounds, positions, "right"))
            ]
        ]


def _augment_with_obfuscations(
    words: list[str], counts: np.ndarray, is_confident: np.ndarray
) -> tuple[list[str], list[float]]:
    """Add virtual examples (Schölkopf, Burges and Vapnik, 1996), and return all spellings with their sample weights.

    The first high-confidence toxic words get one variant per interior position, with an out-of-vocabulary character
    inserted there. Weights are sentence counts, and a word's variants split its count evenly.
    """
    spellings, weights = list(words), counts.tolist()
    for index in np.flatnonzero(is_confident)[:_MAX_OBFUSCATED_WORDS]:
        word = words[index]
        for position in range(1, len(word)):
            spellings.append(f"{word[:position]}_{word[position:]}")
            weights.append(weights[index] / (len(word) - 1))
    return spellings, weights


def _clip_to_margin(raw_scores: np.ndarray, svm: KernelMachine) -> np.ndarray:
    """Cap scores at the SVM margin, so that a plain insult does not outweigh an obfuscated one."""
    return np.minimum(raw_scores, 1 - svm.bias)


def _skip_near_duplicates(
    examples: Iterable[tuple[str, bool]],
) -> Iterator[tuple[str, bool]]:
    """Skip near duplicates of earlier texts, which would make rare harmless words look typical of their class."""
    seen: set[int] = set()
    for text, is_toxic in examples:
        words = text.encode().split()
        sketch = nsmallest(
            16,
            {crc32(b" ".join(words[i : i + 3]), is_toxic) for i in range(len(words))},
        )
        if len(sketch) < 16 or len(seen.intersection(sketch)) < 8:
            yield text, is_toxic
        seen.update(sketch)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_platt_scaling(
    top_margins: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the slopes and intercept for Platt scaling (1999). Label smoothing keeps them finite."""
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([top_margins, np.ones(len(top_margins))])
    params = np.zeros(3)
    # Regularise so that the top margin dominates, unless the examples show that single hits are often harmless.
    penalty = np.diag([3.0, 0.1, 0.001])
    for _ in range(100):
        probabilities = _sigmoid(features @ params)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + penalty
        step = np.linalg.solve(
            hessian, features.T @ (targets - probabilities) - penalty @ params
        )
        params += step / max(np.abs(step).max(), 1)
    return params[:2], float(params[2])
