"""Byte- and word-level text utilities for Spark expressions and Arrow batches. Null texts are treated as empty."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from swipewatch.llm.arrays import lots, lengths_to_offsets, range_hashes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column | str) -> Column:
    """Split a text into words on ASCII whitespace."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in a text."""
    return F.size(split_words(text)).cast("long")


def sanitize_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def document_key() -> Column:
    """Return a non-null 128-bit digest of ``doc_id`` and ``text``. Equal texts with different ids get distinct keys."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat(doc_id, F.lit(":"), F.coalesce("text", F.lit("")))))


def batch_texts(texts: pa.Array, target_size: int) -> Iterator[slice]:
    """Slice ``texts`` into batches of whole texts with about ``target_size`` bytes or tokens, to bound memory use."""
    lengths = (
        pc.list_value_length(texts)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    return lots(lengths.fill_null(0).to_numpy() + 1, target_size)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class WordBatch:
    """A batch of texts split into words. Text ``i`` contains the words from ``offsets[i]`` up to ``offsets[i + 1]``.

    The optional ``word_byte_mask`` flags the byte values that are part of a word, overriding the ``split_words`` rule.
    """

    def __init__(self, texts: pa.Array, word_byte_mask: np.ndarray | None = None):
        self._data, text_offsets = utf8(texts)
        if word_byte_mask is None:
            self._inside = (self._data != 0x20) & (
                (self._data < 0x09) | (self._data > 0x0D)
            )
        else:
            self._inside = word_byte_mask.take(self._data)
        continues_word = np.zeros(len(self._data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[text_offsets] = False
        self._starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self._ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self._starts, text_offsets)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        ends = (
            np.minimum(self._ends, self._starts + prefix_bytes)
            if prefix_bytes
            else self._ends
        )
        return range_hashes(self._data, self._starts, ends)

    def packed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, concatenated without separators, and their offsets."""
        return self._data[self._inside], lengths_to_offsets(self._ends - self._starts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        data, offsets = self.packed()
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, data))],
        )
