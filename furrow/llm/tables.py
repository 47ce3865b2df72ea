"""Corpus table schemas."""

from furrow.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
EMBEDDINGS = Table(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>", "label": "int"}
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int"})
BENCHMARK = Table("benchmark", {"item_id": "string", "text": "string"})
