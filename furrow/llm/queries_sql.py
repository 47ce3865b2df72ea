"""DuckDB SQL equivalent of ``benchmark_leaks``, using a join to look up every word n-gram."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""


def _ngrams_sql(table: str, key: str) -> str:
    """Build a subquery of each word ``position`` and the n-gram it starts (``run``, n <= 10)."""
    return f"""(
        SELECT {key}, position, n, list(word) OVER (
            PARTITION BY line ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
        ) AS run
        FROM (
            SELECT {key}, line, len(words) AS n, unnest(words) AS word,
                generate_subscripts(words, 1) AS position
            FROM (SELECT {key}, row_number() OVER () AS line, {_WORDS_SQL} AS words FROM {table})
        )
    )"""


BENCHMARK_LEAKS = f"""
WITH phrases AS (
    SELECT item_id::VARCHAR AS item, run AS phrase FROM {_ngrams_sql("benchmark", "item_id")}
    WHERE position = 1 OR position + 9 <= n
),
hits AS (
    SELECT doc_id, item, unnest(range(position, position + length)) AS word
    FROM (
        SELECT doc_id, position, length, run[:length] AS phrase
        FROM {_ngrams_sql("documents", "doc_id")}, (SELECT DISTINCT len(phrase) AS length FROM phrases)
        WHERE len(run) >= length
    ) JOIN phrases USING (phrase)
),
found AS (
    SELECT doc_id, len({_WORDS_SQL}) AS n_words, coalesce(hit, []) AS hit, coalesce(items, []) AS items
    FROM documents LEFT JOIN (
        SELECT doc_id, list(DISTINCT word) AS hit, list_sort(list(DISTINCT item)) AS items
        FROM hits GROUP BY doc_id
    ) USING (doc_id)
)
SELECT doc_id, n_words, len(hit) AS n_hit, list_count(items) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated,
    len([word FOR word IN hit IF NOT list_contains(hit, word - 1)])::INTEGER AS n_spans
FROM found
"""
