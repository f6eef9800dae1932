"""Encode texts as token ids with the ``tokenizers`` library, caching the ids of each distinct word."""

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerloom.llm.batches import make_list_array, get_text_buffers

# Capacity of each worker's token id cache, in words. An entry takes about 35 bytes.
_MOST_REMEMBERED = 500_000
_WORDS_PER_BATCH = 20_000

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
# Mixes case, spacing and punctuation to detect tokenizers whose output depends on more than individual words.
_PROBE_TEXT = " The  Élan of camelCase,\tit's 12.50\r\nor more...\v\fStraße. Ñandú,é (x).\n\nEnd "


class Encoder:
    """Produces the same ids as ``Tokenizer.encode`` with ``add_special_tokens=False``.

    If the tokenizer ignores case and spacing and separates letters from punctuation, texts are split into words whose
    ids are cached, which is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._spelling = {code: self._spelled(chr(code)) for code in range(256)}
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._by_words = self._encode_words(
            pa.array([_PROBE_TEXT])
        ) == self._encode_whole([_PROBE_TEXT])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._by_words:
            return self._encode_whole(texts.to_pylist())
        if not self._added:
            return self._encode_words(texts)
        # Added tokens are matched against the raw text, before case and spacing are normalized.
        has_added = pc.match_substring_regex(
            texts, "|".join(map(re.escape, self._added)), ignore_case=True
        )
        fallback_ids = self._encode_whole(texts.filter(has_added).to_pylist())
        if not len(fallback_ids):
            return self._encode_words(texts)
        all_ids = pa.concat_arrays(
            [self._encode_words(texts.filter(pc.invert(has_added))), fallback_ids]
        )
        return all_ids.take(pc.sort_indices(pc.sort_indices(has_added)))

    def _encode_whole(self, texts: list[str]) -> pa.ListArray:
        return pa.array(
            [np.array(self._encode_one(text), np.int32) for text in texts],
            _TOKEN_IDS_TYPE,
        )

    def _encode_one(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, texts: pa.Array) -> pa.ListArray:
        words, offsets = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return make_list_array(ids.offsets.to_numpy()[offsets], ids.values)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the ids of distinct words. A full cache evicts its newer half, as common words are cached early."""
        if len(self._words) > _MOST_REMEMBERED:
            self._words, self._ids = (
                self._words[: _MOST_REMEMBERED // 2],
                self._ids[: _MOST_REMEMBERED // 2],
            )
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        chunks = [
            self._encode_new(misses[i : i + _WORDS_PER_BATCH])
            for i in range(0, len(misses), _WORDS_PER_BATCH)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, *chunks])
        return self._ids.take(cache_indices)

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words. A word of Latin letters is a single pre-token, so it goes directly to the model."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        is_latin = _LATIN_WORD.fullmatch
        ids = [
            (
                [token.id for token in tokenize(word.translate(char_map))]
                if is_latin(word)
                else self._encode_one(word)
            )
            for word in words.to_numpy(zero_copy_only=False)
        ]
        return pa.array(ids, _TOKEN_IDS_TYPE)

    def _spelled(self, character: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a single character."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = (
            normalizer.normalize_str(character) if normalizer is not None else character
        )
        return (
            "".join(piece for piece, _ in splitter.pre_tokenize_str(text))
            if splitter is not None
            else text
        )


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON, cached across tasks in the same Python worker."""
    return Encoder(tokenizer_json)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space, and between a letter and a period or comma. Return the pieces and per-text offsets.

    Uppercase letters are lowercased unless a combining mark could follow, since it may compose with only one case.
    """
    raw_bytes, text_starts = get_text_buffers(texts)
    data = np.frombuffer(
        bytearray(raw_bytes.tobytes().translate(_WHITESPACE_TO_SPACE) + b" "), np.uint8
    )
    uppercase = np.flatnonzero(data - ord("A") < 26)
    data[uppercase[data[uppercase + 1] <= 0xC3]] += ord("a") - ord("A")
    is_boundary = data == ord(" ")
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punctuation[data[punctuation - 1] - ord("a") < 26]] = True
    is_boundary[text_starts] = True
    starts = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.string(), len(starts) - 1, buffers
    ), np.searchsorted(starts, text_starts)
