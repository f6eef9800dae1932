"""Test the string kernel and the toxicity model. The insulting sentences are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ledgerloom.llm import margins, toxicity
from ledgerloom.llm.phrases import PhraseMatcher
from ledgerloom.llm.string_kernel import SubsequenceKernel
from tests.llm.texts import make_documents_df, generate_words, text

INSULTS = ["nitwit", "blockhead", "dimbulb"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_sentence(seed, insult=None):
    words = generate_words(seed, 12)
    words[seed % 12] = insult or words[0]
    return " ".join(words) + "."


def make_labeled_examples(count=240):
    return [
        (
            make_sentence(seed, INSULTS[seed % 3] if seed % 4 == 0 else None),
            seed % 4 == 0,
        )
        for seed in range(count)
    ]


def scores(model, *texts):
    return next(model.scores([texts]))


@pytest.fixture(scope="module")
def model():
    mislabeled = [(make_sentence(900), True), (make_sentence(901, "nitwit"), False)]
    return toxicity.fit_toxicity(make_labeled_examples() + mislabeled, landmarks=64)


def test_kernel_matches_brute_force_gapped_subsequences():
    kernel = SubsequenceKernel()
    rng = random.Random(1)
    strings = [
        "",
        "a",
        *("".join(rng.choices("abñ", k=length)) for length in range(2, 12)),
    ]

    def compute_features(string):
        padded, weights = f"^{string}$", Counter()
        for positions in combinations(range(len(padded)), kernel.length):
            if (
                gaps := positions[-1] - positions[0] + 1 - kernel.length
            ) <= kernel.most_gaps:
                weights["".join(padded[position] for position in positions)] += (
                    kernel.decay**gaps
                )
        return {
            subseq: weight / math.hypot(*weights.values())
            for subseq, weight in weights.items()
        }

    vectors = list(map(compute_features, strings))
    expected = [
        [
            sum(left[subseq] * right.get(subseq, 0) for subseq in left)
            for right in vectors
        ]
        for left in vectors
    ]
    assert kernel.matrix(strings, strings) == pytest.approx(np.array(expected))


def test_primal_weights_match_landmark_margins(model):
    svm = model.machine
    words = [*INSULTS, *generate_words(1, 20)]
    landmark_margins = svm.kernel.matrix(words, svm.landmarks) @ svm.coefficients
    assert svm.kernel.project(words, svm.weights()) == pytest.approx(
        landmark_margins, abs=1e-4
    )


def test_classifies_unseen_sentences_and_obfuscated_insults(model):
    obfuscated = [
        *INSULTS,
        "NITWIT!",
        "blockxhead",
        "dimmbulb",
        "block-head",
        "n.i.t.w.i.t",
        "d i m b u l b",
    ]
    assert (
        scores(
            model,
            *(
                make_sentence(1000 + seed, insult)
                for seed, insult in enumerate(obfuscated)
            ),
        ).min()
        >= 0.3
    )
    assert (
        scores(model, *(make_sentence(seed) for seed in range(1000, 1200))).max() < 0.3
    )


def test_detects_insults_with_inserted_character(model):
    obfuscated = [
        insult[:i] + "q" + insult[i:]
        for insult in INSULTS
        for i in range(1, len(insult))
    ]
    assert (
        scores(
            model,
            *(
                make_sentence(1000 + seed, insult)
                for seed, insult in enumerate(obfuscated)
            ),
        ).min()
        >= 0.3
    )


@pytest.mark.parametrize("slots", [4, 2**12])
def test_cached_margins_match_uncached_per_text_margins(model, monkeypatch, slots):
    monkeypatch.setattr(margins, "_SLOTS", slots)
    svm = model.machine
    matcher = PhraseMatcher([("nit", "wit")])
    rng = random.Random(2)
    fragments = [
        *INSULTS,
        "Nit ",
        "wit ",
        "n i t ",
        "d i m b",
        "É",
        "x" * 33,
        *"a.—_\n\u00a0\x00\x1c",
        *" " * 8,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(600)]

    def compute_expected_margins(content):
        matched_phrases = [
            phrase
            for words in margins.split_sentences(content)
            for phrase in matcher.within(words)
        ]
        words = margins.collapse_spaced_letters(
            margins.words_of(content) + matched_phrases
        )
        return sorted([0, 0, *svm.kernel.project(words, weights)])[-2:]

    scorer = margins.TopMarginScorer(svm, matcher)
    weights = svm.weights()
    actual = np.vstack(
        [scorer.of(batch) for batch in ([], texts[:1], texts[1:300], texts[300:])]
    )
    assert actual == pytest.approx(
        np.array(list(map(compute_expected_margins, texts))), abs=1e-5
    )


def test_detects_toxic_phrases_of_benign_words():
    cases = [
        ("drop dead", True),
        ("get lost", True),
        *((word, False) for word in ("drop", "dead", "get", "lost")),
    ]
    phrase_examples = [
        (make_sentence(seed, cases[seed % 6][0]), cases[seed % 6][1])
        for seed in range(2000, 2180)
    ]
    model = toxicity.fit_toxicity(
        make_labeled_examples() + phrase_examples, landmarks=64
    )
    toxic = [
        "drop dead",
        "Get LOST!",
        "drop quite dead",
        "get well and lost",
        "drop-dead",
        "getxlost",
        "nitwit",
    ]
    clean = [
        "drop",
        "lost",
        "dead drop",
        "get dead",
        "a drop. Dead leaves",
        "get one two three lost",
    ]
    assert (
        scores(
            model,
            *(make_sentence(3000 + seed, phrase) for seed, phrase in enumerate(toxic)),
        ).min()
        >= 0.3
    )
    assert (
        scores(
            model,
            *(make_sentence(3000 + seed, phrase) for seed, phrase in enumerate(clean)),
        ).max()
        < 0.3
    )


def test_learns_no_phrases_from_label_noise():
    mislabeled = [(text(seed, 400), seed % 5 == 0) for seed in range(5000, 5300)]
    assert not toxicity.fit_toxicity(
        make_labeled_examples() + mislabeled, landmarks=64
    ).phrases


def test_handles_edge_case_rows(extract, model):
    long_text = text(1, 60_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "?"),
        (3, long_text),
        (3, long_text),
        (4, "x" * 100_000),
    ]
    docs_df = make_documents_df(
        extract, [*clean_rows, (5, f"{long_text} blockhead"), (None, "dimbulb")]
    )
    filtered_df = toxicity.drop_toxic(docs_df, model, 0.3)
    assert filtered_df.columns == docs_df.columns
    assert Counter((row.doc_id, row.text) for row in filtered_df.collect()) == Counter(
        clean_rows
    )
    assert (
        toxicity.drop_toxic(make_documents_df(extract, []), model, 0.3).collect() == []
    )


def test_training_sample_respects_row_and_byte_limits(extract, monkeypatch):
    rows = list(enumerate(make_labeled_examples()))
    docs_df = make_documents_df(
        extract,
        [
            *((doc_id, content) for doc_id, (content, _) in rows),
            (0, None),
            (4, "x " * 9000),
        ],
    )
    label_rows = [(doc_id, int(toxic)) for doc_id, (_, toxic) in rows]
    labels_df = extract.table(
        LABELS_SCHEMA, [*label_rows, (None, 1), (1, None), (0, 0)]
    )
    monkeypatch.setattr(toxicity, "fit_toxicity", lambda sample, _: sample)
    class_counts = Counter(
        row.is_toxic
        for row in toxicity.train_toxicity(docs_df, labels_df, sample_rows=20)
    )
    assert class_counts == {True: 20, False: 20}
    byte_limited_sample = toxicity.train_toxicity(docs_df, labels_df, sample_bytes=1000)
    assert 1600 < sum(len(row.text.encode()) for row in byte_limited_sample) <= 2000


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1), (2, 0)], 0.5)]
)
def test_uninformative_training_data_yields_constant_score(extract, labels, score):
    docs_df = make_documents_df(extract, [(1, "the same words"), (2, "the same words")])
    model = toxicity.train_toxicity(docs_df, extract.table(LABELS_SCHEMA, labels))
    assert scores(model, "", "nitwit") == pytest.approx([score, score])
