"""Encoding batches of texts with a ``tokenizers`` vocabulary, inside a task."""

import re
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ordermill.llm.arrays import lengths_to_offsets

CACHE_BYTES = 64 << 20
_BYTES_PER_ENTRY = 160
_WORDS_PER_CALL = 256
# The bytes that may begin a white space character in UTF-8, and marks that often trail a word.
_SPACE_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
_PUNCTUATION = ".,;:!?"


class TextEncoder:
    """Gives the ids that the tokenizer gives for whole texts, without added special tokens.

    A byte-level tokenizer never merges across the white space before a word, nor a letter with a following mark.
    Texts are therefore cut there, and each distinct piece is encoded once, which is several times faster. Any other
    tokenizer gets the texts uncut.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        added = (
            token.content.encode()[0]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._begins_word = ~np.isin(np.arange(256), [*_SPACE_BYTES, *added])
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets at which each text starts and the last one ends."""
        if self._token_bytes is None:
            return self._encode_each(texts.to_pylist())
        pieces, text_offsets = _pretokenize(texts, self._begins_word)
        coded = pieces.dictionary_encode()
        data, offsets = _flatten_bytes(
            self._ids_of(coded.dictionary).take(coded.indices)
        )
        return data.view(np.uint32), offsets[text_offsets] // 4

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            [*map(len, ids)]
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """The ids of each distinct piece, as bytes."""
        if self._known_bytes > CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        texts = pieces.to_numpy(zero_copy_only=False)
        found = np.fromiter(map(self._known.get, texts), object, len(texts))
        new = np.equal(found, None)
        data, starts = _flatten_bytes(pieces)
        sizes = np.diff(starts)
        second_bytes = data.take(starts[:-1] + 1, mode="clip")
        is_word = (
            (sizes > 1) & (data[starts[:-1]] == 0x20) & self._begins_word[second_bytes]
        )

        # Words that bring their own space can stand in a row, and the tokens' lengths tell where each one ends.
        ids, _ = self._encode_each(
            ["".join(row) for row in batched(texts[new & is_word], _WORDS_PER_CALL)]
        )
        word_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(sizes[new & is_word]),
        )
        found[new & is_word] = _ids_to_bytes(ids, word_offsets)
        found[new & ~is_word] = _ids_to_bytes(
            *self._encode_each(texts[new & ~is_word].tolist())
        )
        self._known.update(zip(texts[new], found[new]))
        self._known_bytes += (_BYTES_PER_ENTRY + 3 * sizes[new]).sum()
        return pa.array(found, pa.large_binary())


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """The bytes of text that each id stands for, if the tokenizer is one whose texts may be cut."""
    splitter = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    if (
        tokenizer.normalizer
        or not isinstance(splitter, ByteLevel)
        or splitter.add_prefix_space
    ):
        return None
    affixed = any(
        getattr(tokenizer.model, name, None)
        for name in ("continuing_subword_prefix", "end_of_word_suffix")
    )
    added = tokenizer.get_added_tokens_decoder().values()
    plain = (
        re.fullmatch(r"[\w<|>/\[\]]+", t.content, re.ASCII)
        and not (t.lstrip or t.rstrip)
        for t in added
    )
    if (
        affixed
        or not splitter.use_regex
        or not all(plain)
        or not vocabulary.keys() >= set(ByteLevel.alphabet())
    ):
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = [*map(len, vocabulary)]
    return lengths


def _ids_to_bytes(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).to_numpy(
        zero_copy_only=False
    )


def _flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _pretokenize(
    texts: pa.Array, begins_word: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts, and each text's offset among them.

    A space goes with the word after it; a tab or line break before a word is a piece by itself.
    """
    data, text_starts = _flatten_bytes(texts)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[text_starts] = True
    spaces = np.flatnonzero(
        (data[:-1] == 0x20) | ((data[:-1] >= 0x09) & (data[:-1] <= 0x0D))
    )
    before_words = spaces[begins_word[data[spaces + 1]] & ~is_cut[spaces + 1]]
    marks = (
        np.flatnonzero(np.isin(np.arange(256), list(_PUNCTUATION.encode()))[data[1:]])
        + 1
    )
    after_letters = marks[
        ((data[marks - 1] | 0x20) >= ord("a")) & ((data[marks - 1] | 0x20) <= ord("z"))
    ]
    for cuts in (
        before_words,
        before_words[data[before_words] != 0x20] + 1,
        after_letters,
    ):
        is_cut[cuts] = True
    cuts = np.flatnonzero(is_cut)
    pieces = pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(cuts, text_starts)
