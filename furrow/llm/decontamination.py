"""Detect and remove benchmark contamination using one FM-index per shard of training text.

Each task builds a word-level index over a few megabytes of text at a time and runs a backward
search for the benchmark phrases (word n-grams). Training text is never shuffled.
"""

from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    octet_length,
    struct,
    substring,
    when,
    zip_with,
)

from furrow.llm.arrays import (
    sizes_to_offsets,
    build_list_array,
    sizes_to_segment_ids,
    concat_ranges,
)
from furrow.llm.fm_index import FMIndex
from furrow.llm.frames import with_text_results
from furrow.llm.words import ALPHANUMERIC_WORDS, TokenizedTexts
from furrow.operators.ranking import with_exclusive_cumsum
from furrow.sources.scratch import ScratchTable, materialize, with_stable_ids

SHARD_BYTES = 2 << 20
PART_BYTES = 8 << 20

# Symbol 0 terminates the index and symbol 1 terminates each text, so matches never span two texts.
TEXT_END, FIRST_WORD = 1, 2

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS = f"array<struct<{', '.join(f'{name} bigint' for name in _SPAN_FIELDS)}>>"
_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS}"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    shard_bytes: int = SHARD_BYTES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate each document with the n-gram overlap between its full text and ``benchmark``.

    The benchmark has columns ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    any non-ASCII characters, with A-Z lowercased. A phrase is ``ngram_size`` consecutive words of
    an item, or the entire item if it is shorter.

    Adds these columns:

    - ``n_words``: the document's word count.
    - ``n_hit``: the number of words covered by any phrase match.
    - ``item_ids``: the items containing the matched phrases, sorted as strings.
    - ``spans``: merged runs of matched words, as zero-based, end-exclusive word and character
      offsets.

    The benchmark is split by size and broadcast in parts of ``part_bytes``, with one pass per part.
    Null or empty documents and items have no words. Rows with the same ``item_id`` count as one
    item, and an item with a null id produces matches but is omitted from ``item_ids``. Documents
    are searched independently, including duplicates; one larger than ``shard_bytes`` gets its own
    shard. An empty benchmark matches nothing, and an empty corpus returns no rows. Other columns
    pass through unless an added column overwrites them.
    """
    if ngram_size < 1:
        raise ValueError("A phrase needs at least one word.")
    prior_cols = [array().cast("array<string>"), array().cast(_SPANS)]
    checkpoint = None
    for part_idx, part in enumerate(_split_benchmark(benchmark, part_bytes)):
        if part_idx:
            # Materialize between passes so that a task never holds all benchmark parts at once.
            checkpoint = (
                checkpoint.replaced_by(docs) if checkpoint else ScratchTable(docs)
            )
            docs = checkpoint.rows
        phrases = tuple(_PhraseTable.of(part.toArrow(), ngram_size))
        search = partial(
            _search_shard, shared=docs.sparkSession.sparkContext.broadcast(phrases)
        )
        docs = with_text_results(
            docs, search, ["text", *prior_cols], _CONTAMINATION_SCHEMA, shard_bytes
        )
        prior_cols = ["item_ids", "spans"]
    return docs.withColumn(
        "item_ids", array_sort(array_distinct(array_compact("item_ids")))
    )


def drop_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Return the rows for which ``find_contamination`` reports no matches, unchanged."""
    annotated = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, ngram_size
    )
    return annotated.filter("n_hit = 0").select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Remove ``find_contamination`` spans from ``text``, keeping all rows. Null text stays null."""
    annotated = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, ngram_size
    )
    clean_segments = zip_with(
        concat(array(lit(0)), col("spans.end")),
        concat(col("spans.start"), array(length("text"))),
        lambda start, end: substring(
            "text", (start + 1).cast("int"), (end - start).cast("int")
        ),
    )
    cleaned = when(col("n_hit") > 0, array_join(clean_segments, "")).otherwise(
        col("text")
    )
    return annotated.select(col("row").withField("text", cleaned).alias("row")).select(
        "row.*"
    )


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Split the benchmark into one or more parts, each at most ``part_bytes`` plus one item."""
    items = benchmark.select(col("item_id").cast("string"), "text")
    items = items.withColumn(
        "bytes", octet_length(concat_ws("", "item_id", "text")) + 8
    )
    total_bytes = items.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= part_bytes:
        return [items]
    indexed = with_exclusive_cumsum(
        with_stable_ids(items, "place"), "bytes", "before", ["place"]
    )
    indexed = materialize(
        indexed.withColumn("part", expr(f"before div {part_bytes}")), "part"
    )
    return [
        indexed.filter(col("part") == part)
        for part in range(-(-total_bytes // part_bytes))
    ]


class _PhraseTable(NamedTuple):
    """Distinct benchmark phrases, stored as rows of vocabulary indices padded with -1.

    Phrase ``p`` occurs in the items ``sources[source_bounds[p]:source_bounds[p + 1]]``.
    """

    vocabulary: pa.Array
    words: np.ndarray
    source_bounds: np.ndarray
    sources: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, ngram_size: int) -> Self:
        words = TokenizedTexts.of(items["text"].combine_chunks(), ALPHANUMERIC_WORDS)
        word_ids, vocabulary = words.numbered()
        counts = np.maximum(words.counts - ngram_size + 1, words.counts > 0)
        item_idx = sizes_to_segment_ids(counts)
        starts = concat_ranges(words.bounds[:-1], counts)
        ends = words.bounds[item_idx + 1]
        ngrams = np.empty((len(starts), ngram_size), np.int32)
        for offset, column in enumerate(ngrams.T):
            positions = starts + offset
            column[:] = np.where(
                positions < ends, word_ids.take(positions, mode="clip"), -1
            )
        distinct, inverse = np.unique(ngrams, axis=0, return_inverse=True)
        phrase_ids, sources = np.divmod(
            np.unique(inverse * len(items) + item_idx), max(len(items), 1)
        )
        bounds = sizes_to_offsets(np.bincount(phrase_ids))
        return cls(
            vocabulary, distinct, bounds, sources, items["item_id"].combine_chunks()
        )


def _search_shard(
    texts: pa.Array, item_ids: pa.Array, spans: pa.Array, shared: Broadcast
) -> list[np.ndarray | pa.Array]:
    """Search a shard for one benchmark part and merge the matches with those of earlier parts."""
    phrases = _PhraseTable(*shared.value)
    words = TokenizedTexts.of(texts, ALPHANUMERIC_WORDS)
    doc_offsets = words.bounds + np.arange(len(texts) + 1)
    phrase_ids, starts = _find_occurrences(words, phrases)
    ends = starts + (phrases.words[phrase_ids] >= 0).sum(axis=1)
    merged_ids = _merge_item_ids(
        item_ids, np.searchsorted(doc_offsets, starts, "right") - 1, phrase_ids, phrases
    )
    prior_spans = spans.flatten()
    shifts = doc_offsets[spans.value_parent_indices().to_numpy()]
    starts, ends = _merged(
        np.append(starts, prior_spans.field("first_word").to_numpy() + shifts),
        np.append(ends, prior_spans.field("end_word").to_numpy() + shifts),
    )
    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
    word_offsets = np.array([starts, ends]) - doc_offsets[doc_idx]
    byte_offsets = [
        words.origins[doc_idx],
        words.starts[starts - doc_idx],
        words.ends[ends - doc_idx - 1],
    ]
    doc_start, *char_offsets = _byte_to_char_offsets(words.data, np.array(byte_offsets))
    merged_spans = pa.StructArray.from_arrays(
        [*word_offsets, *(char_offsets - doc_start)], _SPAN_FIELDS
    )
    hit_counts = np.bincount(doc_idx, ends - starts, len(texts)).astype(np.int64)
    return [
        words.counts,
        hit_counts,
        merged_ids,
        build_list_array(doc_idx, merged_spans, len(texts)),
    ]


def _find_occurrences(
    words: TokenizedTexts, phrases: _PhraseTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return each match's phrase id and position. Positions count one terminator per text."""
    word_ids, vocabulary = words.numbered()
    index = FMIndex(np.insert(word_ids + FIRST_WORD, words.bounds[1:], TEXT_END))
    symbols = np.zeros(len(phrases.vocabulary) + 1, np.int32)
    benchmark_word_ids = (
        pc.index_in(vocabulary, phrases.vocabulary).fill_null(-1).to_numpy()
    )
    symbols[benchmark_word_ids] = np.arange(len(vocabulary)) + FIRST_WORD
    symbols[-1] = -1
    range_starts, counts = index.search(symbols[phrases.words])
    return sizes_to_segment_ids(counts), index.locate(
        concat_ranges(range_starts, counts)
    )


def _merge_item_ids(
    prior_ids: pa.Array,
    doc_idx: np.ndarray,
    phrase_ids: np.ndarray,
    phrases: _PhraseTable,
) -> pa.Array:
    """Extend each document's item ids with the items that contain its matched phrases."""
    doc_idx, phrase_ids = np.unique([doc_idx, phrase_ids], axis=1)
    starts = phrases.source_bounds[phrase_ids]
    sizes = phrases.source_bounds[phrase_ids + 1] - starts
    pairs = [np.repeat(doc_idx, sizes), phrases.sources[concat_ranges(starts, sizes)]]
    doc_idx, item_idx = np.unique(pairs, axis=1)
    doc_idx = np.append(doc_idx, prior_ids.value_parent_indices())
    ids = pa.concat_arrays(
        [phrases.item_ids.take(item_idx).cast(pa.string()), prior_ids.flatten()]
    )
    order = np.argsort(doc_idx)
    return build_list_array(doc_idx[order], ids.take(order), len(prior_ids))


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][gaps]), np.append(
        ends[:-1][gaps], ends[-1:]
    )


def _byte_to_char_offsets(data: bytes, offsets: np.ndarray) -> np.ndarray:
    continuations = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    return offsets - np.searchsorted(continuations, offsets)
