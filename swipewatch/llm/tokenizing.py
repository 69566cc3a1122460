"""Encode texts as subword token ids and decode them, matching the output of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from swipewatch.llm.arrays import (
    to_list_array,
    mark_group_starts,
    lengths_to_offsets,
    concat_ranges,
)
from swipewatch.llm.batches import map_text_column, expand_struct
from swipewatch.llm.text import WordBatch, utf8, sanitize_text
from swipewatch.llm.word_bpe import BpeMerges

# Each distinct word is encoded once per batch, so larger batches save work.
BATCH_BYTES = 6 << 20
_MAX_FILE_BYTES = 64 << 20

# The supported normalizer, pre-tokenizer and decoder configuration, in tokenizer file format.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPLIT_PATTERN = "|".join(_CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PIPELINE_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _SPLIT_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
    "decoder": None,
}

# All code points from the combining marks onward, plus the dotted capital I, whose lowercase form has a combining mark.
_NON_LATIN_PATTERN = r"[\x{130}\x{300}-\x{10FFFF}]"
_SPACE, _LETTER, _DIGIT, _OTHER = range(4)


def default_tokenizer_path() -> str:
    """Return the path of the end-of-word BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(
    documents: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each full text into ``token_ids``, optionally adding the ``decoded`` text in the same pass.

    No tokens are inserted and no truncation or padding is applied; special tokens in the text map to their ids. Null
    texts have no tokens, and invalid UTF-8 is treated as U+FFFD. Rows are encoded independently of their ids and of
    each other, so duplicate rows get the same tokens. Empty input returns an empty result. The tokenizer file is read
    on the driver, not on the executors.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    fields = {"token_ids": "array<int>"} | (
        {"decoded": "string"} if with_decoded else {}
    )

    def tokenize(texts: pa.Array) -> pa.Array:
        ids = tokenizer.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.value.decode(ids)] if with_decoded else [ids], list(fields)
        )

    schema = f"struct<{', '.join(map(': '.join, fields.items()))}>"
    return expand_struct(
        documents,
        map_text_column(
            documents, tokenize, schema, sanitize_text(), lot_bytes=BATCH_BYTES
        ),
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the space-joined tokens of ``token_ids``, including special tokens and end-of-word suffixes.

    Null and out-of-vocabulary ids are skipped, and a null list is treated as empty.
    """
    tokenizer = broadcast_tokenizer(df.sparkSession, tokenizer_path)
    vocab_size = load_tokenizer(tokenizer_path).size
    valid_ids = F.filter(
        F.coalesce("token_ids", F.array()),
        lambda token_id: token_id.between(0, vocab_size - 1),
    )
    return df.withColumn(
        "decoded",
        map_text_column(
            df, lambda ids: tokenizer.value.decode(ids), "string", valid_ids
        ),
    )


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the tokenizer to the executors. ``load_tokenizer`` enforces the size limit."""
    return spark.sparkContext.broadcast(load_tokenizer(path))


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """Read a ``tokenizers`` JSON file."""
    if os.path.getsize(path) > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be broadcast.")
    return Tokenizer(json.loads(Path(path).read_bytes()))


class Tokenizer:
    """A lowercasing byte-level BPE tokenizer that marks each word's last token with an end-of-word suffix."""

    def __init__(self, spec: dict):
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        unsupported = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "normalized")
        ]
        if (
            any(unsupported)
            or not model.get("end_of_word_suffix")
            or any(spec[name] != _PIPELINE_CONFIG[name] for name in _PIPELINE_CONFIG)
        ):
            raise ValueError(
                "Only lower-casing byte-level BPE with word ends is supported."
            )
        vocab = model["vocab"]
        suffixes = ("", model["end_of_word_suffix"])
        self._special = {token["content"]: token["id"] for token in added_tokens}
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        self.size = len(id_to_token)
        self._names = pa.array([id_to_token[token_id] for token_id in range(self.size)])
        self._byte_ids = np.array(
            [
                vocab[char + suffix]
                for suffix in suffixes
                for char in _bytes_to_unicode()
            ]
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = BpeMerges(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], self.size
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Tokens never span ASCII whitespace, so each distinct word is encoded once."""
        for special_token in self._special:
            if special_token.encode() in utf8(texts)[0].tobytes():
                texts = pc.replace_substring(texts, special_token, f" {special_token} ")
        words = WordBatch(texts)
        word_dict = words.strings().dictionary_encode()
        special = (
            pc.index_in(
                word_dict.dictionary, pa.array(self._special, pa.large_binary())
            )
            .fill_null(-1)
            .to_numpy()
        )
        lookup_indices = np.where(
            special < 0, np.arange(len(special)), len(special) + special
        )
        special_ids = pa.array(
            [[token_id] for token_id in self._special.values()], pa.list_(pa.int32())
        )
        lookup = pa.concat_arrays(
            [self._encode_words(word_dict.dictionary), special_ids]
        )
        offsets = lookup.offsets.to_numpy()
        lookup_indices = lookup_indices.take(word_dict.indices)
        token_counts = np.diff(offsets).take(lookup_indices)
        ids = lookup.values.to_numpy().take(
            concat_ranges(offsets.take(lookup_indices), token_counts)
        )
        return to_list_array(ids, lengths_to_offsets(token_counts)[words.offsets])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Convert each list of ids to its tokens, joined by spaces."""
        return pc.binary_join(
            to_list_array(
                self._names.take(ids.flatten()), lengths_to_offsets(ids.value_lengths())
            ),
            " ",
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = utf8(_normalize_words(words.cast(pa.string())))
        data = np.insert(data, offsets[1:], ord("\n"))
        is_start, is_space = _find_split_boundaries(
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        )
        is_lead_byte = data & 0xC0 != 0x80
        char_indices = np.cumsum(is_lead_byte) - 1
        positions = np.flatnonzero(~is_space[char_indices])
        bounds = np.append(
            np.flatnonzero((is_lead_byte & is_start[char_indices])[positions]),
            len(positions),
        )
        symbols = data[positions].astype(np.int16)
        symbols[bounds[1:] - 1] += 256
        tokens = self.merges.encode(self._byte_ids[symbols], bounds)
        token_starts = np.flatnonzero(tokens >= 0)
        word_ends = np.searchsorted(
            positions.take(token_starts), np.flatnonzero(data == ord("\n"))
        )
        return to_list_array(
            tokens.take(token_starts).astype(np.int32), np.append(0, word_ends)
        )


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 bytes to themselves, the rest to U+0100 onward in order."""
    fallback_chars = map(chr, range(0x100, 0x200))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_chars)
        )
        for byte in range(256)
    ]


def _normalize_words(words: pa.Array) -> pa.Array:
    """NFC-normalize and lowercase words. Arrow is much faster, but matches ``tokenizers`` only on Latin letters."""
    is_non_latin = pc.match_substring_regex(words, _NON_LATIN_PATTERN)
    normalize = normalizers.Sequence(
        [normalizers.NFC(), normalizers.Lowercase()]
    ).normalize_str
    non_latin_words = pa.array(
        [normalize(word) for word in words.filter(is_non_latin).to_pylist()],
        pa.string(),
    )
    return pc.replace_with_mask(pc.utf8_lower(words), is_non_latin, non_latin_words)


def _find_split_boundaries(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over the code points: the starts of split pattern matches, and whitespace."""
    distinct_code_points = np.flatnonzero(np.bincount(code_points, minlength=1))
    class_lookup = np.zeros(0x110000, np.uint8)
    class_lookup[distinct_code_points] = [
        _classify_character(chr(code_point)) for code_point in distinct_code_points
    ]
    char_classes = class_lookup[code_points]
    is_start = mark_group_starts(char_classes) | (char_classes == _DIGIT)
    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, char in enumerate(contraction):
            matches = matches[code_points[matches + offset] == ord(char)]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return is_start, char_classes == _SPACE


@lru_cache(maxsize=1)
def _get_pre_tokenizer() -> pre_tokenizers.Split:
    return pre_tokenizers.Split(Regex(_SPLIT_PATTERN), "removed", invert=True)


@lru_cache(maxsize=1 << 16)
def _classify_character(character: str) -> int:
    """Classify a character using the ``tokenizers`` regex engine, whose Unicode version may differ from Python's."""
    split = _get_pre_tokenizer().pre_tokenize_str
    if (num_pieces := len(split(character * 2))) != 1:
        return _DIGIT if num_pieces else _SPACE
    return _LETTER if len(split("a" + character)) == 1 else _OTHER
