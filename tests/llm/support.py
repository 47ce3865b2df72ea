"""Small synthetic corpora and helpers for the LLM tests."""

import re
import string
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from furrow.operators.frames import create_local_df

COLUMNS = "doc_id bigint, text string, lang string, source string"
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "size",
        "copies",
        "score",
        "predicted",
        "fingerprint",
        "node",
        "label",
    ),
    *(
        "place",
        "turn",
        "rate",
        "n_hit",
        "spans",
        "item_ids",
        "block",
        "trains",
        "_bucket",
        "a.b",
    ),
)


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate synthetic text with Zipf-distributed word frequencies."""
    word_ids = np.random.default_rng(seed).zipf(1.15, num_words) % vocab_size
    encoded_words = (np.base_repr(word_id * 7919 + 40, 26) for word_id in word_ids)
    to_letters = str.maketrans(
        string.digits + string.ascii_uppercase[:16], string.ascii_lowercase
    )
    return " ".join(encoded_words).translate(to_letters)


EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, None),
    (3, " \t\r\n\v\f", "en", "b"),
    (4, "One", "en", None),
    (5, "ÉCOLE Straße İı     日本語 🙂 a\x00b tab\tand\r\nbreak, 12.5%", "fr", "é"),
    (6, generate_text(1, 80), "en", "a"),
    (6, generate_text(1, 80), "en", "a"),
    (7, generate_text(2, 60), "de", "b"),
    (7, generate_text(3, 60), "de", "b"),
    (None, generate_text(4, 50), "en", "a"),
    (None, None, None, None),
    (-(2**62), generate_text(5, 200_000), "en", "Z"),
    (2**62 + 1, generate_text(1, 80).upper(), "en", "a"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame with ``CONFLICTING_COLUMNS``, padding short rows with nulls."""
    padded = [(*row, None, None)[:4] for row in rows]
    return create_local_df(spark, padded, COLUMNS).withColumns(
        {n: lit(n) for n in CONFLICTING_COLUMNS}
    )


def whitespace_tokenize(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP))


def reference_components(
    num_nodes: int, edges: Iterable[Sequence[int]]
) -> list[frozenset[int]]:
    """Return the connected component of each node."""
    components = [frozenset([node]) for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def min_id(ids: Iterable[int | None]) -> int | None:
    """Return the smallest non-null ID, or None if there is none."""
    return min((value for value in ids if value is not None), default=None)
