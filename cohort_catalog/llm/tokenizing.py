"""Tokenize text with the `tokenizers` library, caching the token ids of each distinct word."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cohort_catalog.llm.tasks import text_bytes

ID_TYPE = np.dtype("<u4")
MAX_MEMO_BYTES = 64 * 2**20

_ID_LIST_TYPE = pa.large_list(pa.uint32())
_WORDS_PER_CALL = 2048
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_IS_LETTER = np.array([byte < 0x80 and chr(byte).isalpha() for byte in range(256)])
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&)*,.:;?'))
_PROBE_TEXT = " It's 12 345 cafés,or bars?! So.\nIn New York:\n\n  a\tb ; 'll \r\n(c) \u00a0 e\u0301 \u0301 ΟΣ 你好 。\n "


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer, which is sent to the executors, and its end-of-document token id.

    With `specials_as_text`, special token strings in the input are encoded as ordinary text.
    """

    definition: str = field(repr=False)
    end_id: int = 0
    specials_as_text: bool = False

    @classmethod
    def load(
        cls,
        name: str,
        folder: str | None = None,
        end_id: int = 0,
        specials_as_text: bool = False,
    ) -> Vocabulary:
        """Load a `tokenizers` JSON file from `folder`, which defaults to `$TOKENIZER_DIR`."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id, specials_as_text)

    @property
    def id_bits(self) -> int:
        """The minimum bit width that fits every token id."""
        return max(
            1, self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        ).bit_length()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with `end_id` after each text, and each text's start offset plus the end offset."""
        ids, offsets = _encoder(self.definition, self.specials_as_text).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def ids_to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `ids` at `offsets` and encode each slice as a binary value of little-endian uint32."""
    return _array_from_offsets(
        ids.astype(ID_TYPE, copy=False), offsets * ID_TYPE.itemsize, pa.large_binary()
    ).cast(pa.binary())


class _Encoder:
    """Encodes word by word using a bounded cache, if the tokenizer never merges across word boundaries.

    This holds for byte-level and word-level BPE and is checked on a probe text. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str, specials_as_text: bool):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _ID_LIST_TYPE)
        self._by_word = self._keeps_words_apart()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = text_bytes(texts)
        if self._by_word:
            words, first_word_indices = _split_after_words(data, text_offsets)
            dict_encoded = words.dictionary_encode()
            encoded = self._remembered(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
            return (
                encoded.values.to_numpy(),
                encoded.offsets.to_numpy()[first_word_indices],
            )
        encoded = self._tokenized(
            _array_from_offsets(data, text_offsets, pa.large_string())
        )
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()

    def _remembered(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > MAX_MEMO_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        uncached_words = words.take(misses)
        ids = self._tokenized(uncached_words)
        self._words, self._ids = pa.concat_arrays(
            [self._words, uncached_words]
        ), pa.concat_arrays([self._ids, ids])
        return self._ids.take(cache_indices)

    def _tokenized(self, texts: pa.Array) -> pa.Array:
        chunks = []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = (
                texts.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.chunked_array(chunks, _ID_LIST_TYPE).combine_chunks()

    def _keeps_words_apart(self) -> bool:
        def split_words(text: str) -> list[str]:
            return _split_after_words(*text_bytes(pa.array([text])))[0].to_pylist()

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.rstrip
            or token.single_word
            or len(split_words(f"xx{token.content}")) > 1
            for token in added_tokens
        ):
            return False
        return self._pre_tokens(_PROBE_TEXT) == list(
            chain.from_iterable(map(self._pre_tokens, split_words(_PROBE_TEXT)))
        )

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [token for token, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


_encoder = lru_cache(maxsize=1)(_Encoder)


def _split_after_words(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split where a space or newline follows a visible character, or punctuation follows a letter.

    Return the words and the index of each text's first word.
    """
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_bytes = data[spaces - 1]
    follows_visible = np.where(
        prev_bytes < 0x80,
        prev_bytes > ord(" "),
        ~np.isin(data[spaces - 2], _UNICODE_SPACE_BYTES),
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]]
    is_boundary[spaces[follows_visible]] = is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _array_from_offsets(data, word_offsets, pa.large_string()), np.searchsorted(
        word_offsets, text_offsets
    )


def _array_from_offsets(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)
