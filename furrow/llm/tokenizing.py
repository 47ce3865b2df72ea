"""Encode texts as token ids with the ``tokenizers`` library, caching the result for each word."""

import json
import re
from codecs import charmap_decode
from collections.abc import Iterable
from itertools import chain, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from furrow.llm.arrays import sizes_to_offsets
from furrow.llm.words import chunks, concat_texts, slice_by_offsets

# Frequent pieces tend to be cached early, so a full cache evicts its newer half.
MAX_REMEMBERED_BYTES = 24 << 20
CHUNK_BYTES = 2 << 20
PIECES_PER_BATCH = 1024

# Latin or Cyrillic letters with an optional leading space, which the pre-tokenizer never splits.
PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+\z"

# Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
WIDE_SPACE_BYTES = (0xC2, 0x80, 0x81, 0x9A)


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across word boundaries. For these tokenizers, texts are split at
    word boundaries, and a bounded cache of encoded pieces avoids most library calls. Other
    tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pieces = _is_plain_byte_level(json.loads(definition))
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._spelling = _byte_level_alphabet()
        self._known = self._known_ids = pa.chunked_array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        if not self._by_pieces:
            return self._unpacked(self._encoded(texts.fill_null("")))
        piece_chunks, text_offsets = zip(
            *(_pretokenize(texts[rows]) for rows in chunks(texts, CHUNK_BYTES))
        )
        packed_ids = self._recall(
            pa.concat_arrays([chunk.dictionary for chunk in piece_chunks])
        )
        ids, lengths = [], []
        for chunk, offsets in zip(piece_chunks, text_offsets):
            chunk_ids, piece_offsets = self._unpacked(packed_ids.take(chunk.indices))
            packed_ids = packed_ids[len(chunk.dictionary) :]
            ids.append(chunk_ids)
            lengths.append(np.diff(piece_offsets[offsets]))
        return np.concatenate(ids), sizes_to_offsets(np.concatenate(lengths))

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Return the packed ids of each piece, encoding and caching any cache misses."""
        while self._known.nbytes > MAX_REMEMBERED_BYTES:
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        # Hash only the requested pieces. A hash table of the cache would take many times its size.
        requested = pieces.dictionary_encode()
        match_indices = pc.index_in(self._known, requested.dictionary)
        cached_ids = self._known_ids.filter(match_indices.is_valid())
        hit_indices = match_indices.drop_null().to_numpy()
        is_miss = np.ones(len(requested.dictionary), bool)
        is_miss[hit_indices] = False
        new_pieces = requested.dictionary.filter(is_miss)
        new_ids = self._learn(new_pieces.cast(pa.large_string()))
        if len(new_pieces):
            self._known = pa.chunked_array([*self._known.chunks, new_pieces])
            self._known_ids = pa.chunked_array([*self._known_ids.chunks, new_ids])
        order = np.cumsum(is_miss) - 1
        order[hit_indices] = len(new_pieces) + np.arange(len(hit_indices))
        return pa.concat_arrays([new_ids, *cached_ids.chunks]).take(
            order[requested.indices.to_numpy()]
        )

    def _learn(self, pieces: pa.Array) -> pa.Array:
        """Encode uncached pieces and return their packed ids."""
        is_plain = pc.match_substring_regex(pieces, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        words = pieces.filter(is_plain)
        fallback_ids = self._encoded(pieces.filter(~is_plain))
        batches = (
            words.slice(start, PIECES_PER_BATCH)
            for start in range(0, len(words), PIECES_PER_BATCH)
        )
        order = (
            np.where(
                is_plain, len(fallback_ids) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([fallback_ids, *map(self._merged, batches)]).take(order)

    def _encoded(self, texts: pa.Array) -> pa.Array:
        """Encode arbitrary texts to packed ids with the full tokenizer pipeline."""
        encode = self._tokenizer.encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        return self._packed(chain.from_iterable(ids), ids)

    def _merged(self, words: pa.Array) -> pa.Array:
        """Encode plain words to packed ids, which requires only the BPE model."""
        data, offsets = concat_texts(words)
        byte_level_text, _ = charmap_decode(data, "strict", self._spelling)
        tokenize = self._tokenizer.model.tokenize
        tokens = [
            tokenize(byte_level_text[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return self._packed(map(attrgetter("id"), chain.from_iterable(tokens)), tokens)

    def _packed(self, ids: Iterable[int], token_lists: list[list]) -> pa.Array:
        offsets = sizes_to_offsets(
            np.fromiter(map(len, token_lists), np.int64, len(token_lists))
        )
        flat_ids = np.fromiter(ids, self._id_type, offsets[-1])
        return slice_by_offsets(flat_ids, offsets * flat_ids.itemsize)

    def _unpacked(self, packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        _, byte_offsets, data = packed_ids.buffers()
        offsets = (
            np.frombuffer(byte_offsets, np.int64, len(packed_ids) + 1)
            // self._id_type.itemsize
        )
        return np.frombuffer(data, self._id_type, offsets[-1]), offsets


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at word boundaries. Return dictionary-encoded pieces and per-text offsets."""
    data, text_offsets = concat_texts(texts)
    boundaries = _find_word_boundaries(np.frombuffer(data, np.uint8), text_offsets)
    return slice_by_offsets(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, text_offsets
    )


def _byte_level_alphabet() -> str:
    """Return the byte-level BPE byte-to-character table. Visible characters map to themselves."""
    remapped = [
        code for code in range(256) if not chr(code).isprintable() or code == ord(" ")
    ]
    return "".join(
        chr(256 + remapped.index(code) if code in remapped else code)
        for code in range(256)
    )


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether tokens reproduce the input bytes exactly and never cross word boundaries."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported_settings = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and not any(model.get(setting) for setting in unsupported_settings)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            re.fullmatch(r"[<|>/\w]+", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition.get("added_tokens", [])
        )
    )


def _find_word_boundaries(
    text_bytes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return byte offsets that no token can span: between texts, at the start of whitespace,
    between a letter and a comma or period, and between a single newline and a letter.
    """
    before, after = text_bytes[:-1], text_bytes[1:]
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[1:-1] = ((after == ord(" ")) | (after == ord("\n"))) & (
        before > ord(" ")
    )
    for byte in WIDE_SPACE_BYTES:
        is_boundary[2:-1] &= text_bytes[:-2] != byte
    is_letter = (text_bytes | 0x20) - np.uint8(ord("a")) < 26
    # U+00C0 to U+00FF are all letters, except the multiplication and division signs.
    is_accented = (before == 0xC3) & (after | 0x20 != 0xB7)
    is_letter[:-1] |= is_accented
    is_letter[1:] |= is_accented
    is_boundary[1:-1] |= ((after == ord(",")) | (after == ord("."))) & is_letter[:-1]
    is_boundary[1:-1] |= is_boundary[:-2] & (before == ord("\n")) & is_letter[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
