"""Batch tokenization using a tokenizer file from the `tokenizers` library."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from wardflow.llm.batches import offsets

_DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
_MAX_CACHE_BYTES = 24 << 20
_WORDS_PER_CALL = 64


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer from `path`, defaulting to the byte-level one in `$TOKENIZER_DIR`.

    The tokenizer is serialized with the job, so the file is only needed on the driver.
    """
    tokenizer = Tokenizer.from_file(
        path or f"{os.environ['TOKENIZER_DIR']}/{_DEFAULT_TOKENIZER_FILE}"
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    """Return whether the two sides of a `_word_starts` boundary always tokenize independently."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.content.isascii()
            and not _word_starts(np.frombuffer(token.content.encode(), np.uint8)).any()
            and not (
                " " in token.content
                or token.lstrip
                or token.rstrip
                or token.single_word
            )
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where a byte-level tokenizer always splits.

    The mask includes the end offset. A split is guaranteed at a space that follows visible ASCII
    or a two-byte character from U+00C0 up (none of which is whitespace), and at a comma or full
    stop that follows a letter from a to z.
    """
    after_word, after_letter = np.zeros((2, len(data) + 1), bool)
    after_word[1:] = (data > ord(" ")) & (data <= ord("~"))
    after_word[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    after_letter[1:] = (data >= ord("a")) & (data <= ord("z"))
    padded = np.append(data, np.uint8(0))
    is_punctuation = (padded == ord(",")) | (padded == ord("."))
    return after_word & (padded == ord(" ")) | after_letter & is_punctuation


def _to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string())
    _, byte_offsets, data = texts.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )


def _to_string_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(byte_offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(byte_offsets) - 1, *buffers)


class CachingEncoder:
    """An encoder that matches `Tokenizer.encode` without special tokens, several times faster.

    Byte-level tokenizers encode each word independently, so token ids are cached per word. Other
    tokenizers bypass the cache.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._by_word = _splits_at_words(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[[*vocabulary.values()]] = [*map(len, vocabulary)]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and per-text offsets."""
        if not self._by_word:
            return self._call_tokenizer(texts)
        data, text_offsets = _to_bytes_and_offsets(texts)
        is_boundary = _word_starts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _to_string_array(data, word_offsets).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        ids = self._ids.take(cache_indices[words.indices.to_numpy()])
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[first_word_indices]

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.int32()))

    def _call_tokenizer(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per call so that the tokenizer uses only this task's core.
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), offsets(map(len, ids))

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct `words`, encoding and caching any misses."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        return cache_indices

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, batching words that the tokenizer is certain to split."""
        data, word_offsets = _to_bytes_and_offsets(words)
        is_batch_boundary = ~_word_starts(data)[word_offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        ids, _ = self._call_tokenizer(
            _to_string_array(data, word_offsets[is_batch_boundary])
        )
        token_ends = np.cumsum(self._token_bytes[ids])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, word_offsets, "right"), ids
        )
