"""Tokenize batches of texts within a task, caching the token ids of each distinct word."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tableferry.llm.words import TokenizedTexts

_IDS = pa.list_(pa.uint32())
_MOST_KNOWN_WORDS = 1_500_000
_WORDS_PER_CALL = 256
# Never occurs inside a word, so it can delimit the words encoded in a single call.
_SEPARATOR = "\n"
# Detects tokenizers that preserve whitespace or merge tokens across it.
_PROBE = " One two,\tof the  3 4\n\nfive's\x0b's\x0c\r\n. . é ́ in New York "

# CLIP's normalization and split steps. On _LETTERS, their only effect is to lowercase them and
# split off any trailing punctuation in _MARKS.
_CLIP_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CLIP_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_MARKS = '!"#$%&()*+,-./:;<=>?@[]^_`{|}~'
_STEM, _WORD_END = f"^[{_LETTERS}]+$", "</w>"


class Encoder:
    """Encode texts to the same ids as the tokenizer, without special tokens or truncation.

    If the tokenizer drops whitespace, a text's ids are the concatenated ids of its words. Most
    words are then served from a bounded cache, which is several times faster. If it also lowercases
    and splits off punctuation, ``Word``, ``word,`` and ``word.`` share one cache entry.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.highest_id = max(self._tokenizer.get_vocab().values())
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _IDS)
        self._separator_id = self._stems = None
        if self._drops_white_space():
            if _StemEncoder.suits(self._tokenizer):
                self._stems = _StemEncoder(self._tokenizer)
            self._tokenizer.add_special_tokens([_SEPARATOR])
            self._separator_id = self._tokenizer.token_to_id(_SEPARATOR)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._separator_id is None:
            return pa.array(map(self._encode_text, texts.to_pylist()), _IDS)
        words = TokenizedTexts(texts)
        vocab, indices = words.vocabulary()
        look_up = self._look_up_in_parts if self._stems else self._look_up
        return _concat_lists(
            look_up(vocab.cast(self._words.type)).take(indices), words.offsets
        )

    def _drops_white_space(self) -> bool:
        per_word_ids = [
            token_id for word in _PROBE.split() for token_id in self._encode_text(word)
        ]
        has_space_token = any(
            token.split() != [token] for token in self._tokenizer.get_vocab()
        )
        return self._encode_text(_PROBE) == per_word_ids and not has_space_token

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        joined = _SEPARATOR.join(["", *words.to_numpy(zero_copy_only=False), ""])
        ids = np.array(self._encode_text(joined), np.uint32)
        separator_indices = np.flatnonzero(ids == self._separator_id)
        offsets = (separator_indices - np.arange(len(separator_indices))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, ids[ids != self._separator_id])

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        is_stem = np.zeros(len(words), bool)
        if self._stems:
            is_stem = pc.match_substring_regex(words, _STEM).to_numpy(
                zero_copy_only=False
            )
        ids = [
            self._encode_words(batch) for batch in _batch_words(words.filter(~is_stem))
        ]
        ids += [
            self._stems.encode(batch) for batch in _batch_words(words.filter(is_stem))
        ]
        inverse_indices = np.argsort(np.argsort(is_stem, kind="stable"), kind="stable")
        return pa.chunked_array(ids, _IDS).combine_chunks().take(inverse_indices)

    def _look_up_in_parts(self, words: pa.Array) -> pa.ListArray:
        parts = _split_stems_and_suffixes(words).dictionary_encode()
        part_ids = self._look_up(parts.dictionary).take(parts.indices)
        return _concat_lists(part_ids, np.arange(0, len(parts) + 1, 2))

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        if len(self._words) > _MOST_KNOWN_WORDS:
            # Frequent words tend to be cached early, so evict the newer half.
            older_half = slice(_MOST_KNOWN_WORDS // 2)
            self._words, self._ids = self._words[older_half], self._ids[older_half]
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words, self._ids = (
            pa.concat_arrays([self._words, cache_misses]),
            pa.concat_arrays([self._ids, self._encode_new(cache_misses)]),
        )
        return self._ids.take(cache_indices)


class _StemEncoder:
    """Fast tokenizer for lowercase stems that skips expensive steps with no effect on them."""

    def __init__(self, base: Tokenizer):
        self._tokenizer = Tokenizer(base.model)
        steps = [pre_tokenizers.CharDelimiterSplit(" "), base.pre_tokenizer[1]]
        self._tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[[*vocab.values()]] = [
            token.endswith(_WORD_END) for token in vocab
        ]

    @staticmethod
    def suits(base: Tokenizer) -> bool:
        """Return whether ``base`` preprocesses like CLIP and marks the last token of every stem."""
        config = json.loads(base.to_str())
        steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        word_re = re.compile(f"[{_LETTERS}]*[{re.escape(_MARKS)}]*")
        letter_tokens = base.encode(" ".join(_LETTERS), add_special_tokens=False).tokens
        return (
            (config["normalizer"] or {}).get("normalizers") == _CLIP_NORMALIZERS
            and [step["type"] for step in steps] == ["Split", "ByteLevel"]
            and steps[0] == _CLIP_SPLIT
            and not any(
                word_re.fullmatch(token["content"]) for token in config["added_tokens"]
            )
            and sum(token.endswith(_WORD_END) for token in letter_tokens)
            == len(_LETTERS)
        )

    def encode(self, stems: pa.Array) -> pa.ListArray:
        joined = " ".join(stems.to_numpy(zero_copy_only=False))
        ids = np.array(self._tokenizer.encode_batch_fast([joined])[0].ids, np.uint32)
        offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, ids)


def _split_stems_and_suffixes(words: pa.Array) -> pa.Array:
    """Split each word into (lowercased stem, trailing punctuation), or ("", word) if no stem."""
    stems = pc.ascii_rtrim(words, _MARKS)
    has_stem = pc.match_substring_regex(stems, _STEM)
    words = pc.if_else(has_stem, pc.utf8_lower(words), words)
    offsets = np.append(0, np.cumsum(pc.binary_length(words).to_numpy())).repeat(2)[:-1]
    offsets[1::2] += pc.if_else(has_stem, pc.binary_length(stems), 0).to_numpy()
    return pa.LargeStringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), words.buffers()[2]
    )


def _batch_words(words: pa.Array) -> Iterator[pa.Array]:
    return (
        words[i : i + _WORDS_PER_CALL] for i in range(0, len(words), _WORDS_PER_CALL)
    )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
