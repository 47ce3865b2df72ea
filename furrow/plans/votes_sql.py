"""DuckDB SQL reference queries for the ``votes`` jobs."""

from furrow.operators.metrics_sql import class_scores_sql

UNPIVOTED_VOTES = """(
    SELECT y_true AS actual, unnest(['c1', 'c2', 'c3', 'ensemble']) AS classifier,
        unnest([c1, c2, c3, if(len([v FOR v IN [c1, c2, c3] IF v = 'A']) >= 2, 'A', 'B')])
            AS predicted
    FROM votos_classificadores WHERE y_true IS NOT NULL
)"""

_NON_NULL_VOTES = f"(SELECT * FROM {UNPIVOTED_VOTES} WHERE classifier != 'ensemble' AND predicted IS NOT NULL)"
_CLASS_SCORES = class_scores_sql(_NON_NULL_VOTES, "classifier")

MAJORITY_VOTES = """
WITH winners AS (
    SELECT id_caso, vote AS prediction, count(*) AS n
    FROM (SELECT id_caso, unnest([c1, c2, c3]) AS vote FROM votos_classificadores)
    WHERE vote IS NOT NULL GROUP BY id_caso, vote
    QUALIFY row_number() OVER (PARTITION BY id_caso ORDER BY n DESC, vote) = 1
)
SELECT id_caso, prediction, list_count([c1, c2, c3])::INTEGER AS n_votes,
    coalesce(n, 0)::INTEGER AS n_agree,
    CASE WHEN y_true IS NOT NULL THEN coalesce(prediction = y_true, false) END AS correct
FROM votos_classificadores LEFT JOIN winners USING (id_caso)
"""

ENSEMBLE_REPORT = f"""
SELECT classifier, count(actual) AS n_cases, count(*) FILTER (actual = predicted) AS n_correct,
    n_correct / nullif(n_cases, 0) AS accuracy,
    count(*) FILTER (actual = 'A' AND predicted = 'A') AS a_as_a,
    count(*) FILTER (actual = 'A' AND predicted = 'B') AS a_as_b,
    count(*) FILTER (actual = 'B' AND predicted = 'A') AS b_as_a,
    count(*) FILTER (actual = 'B' AND predicted = 'B') AS b_as_b
FROM unnest(['c1', 'c2', 'c3', 'ensemble']) listed(classifier)
LEFT JOIN {UNPIVOTED_VOTES} USING (classifier) GROUP BY classifier
"""

CONFUSION_MATRICES = f"""
WITH labels AS (SELECT classifier, label FROM {_CLASS_SCORES}),
counts AS (SELECT classifier, actual, predicted, count(*) AS n FROM {_NON_NULL_VOTES} GROUP BY ALL)
SELECT classifier, actual, predicted, coalesce(n, 0) AS n
FROM labels truths(classifier, actual) JOIN labels votes(classifier, predicted) USING (classifier)
LEFT JOIN counts USING (classifier, actual, predicted)
"""

MACRO_METRICS = f"""
SELECT classifier, coalesce(sum(support), 0)::BIGINT AS n,
    sum(n_correct) / sum(support) AS accuracy,
    avg("precision") AS precision_macro, avg(recall) AS recall_macro, avg(f1) AS f1_macro
FROM unnest(['c1', 'c2', 'c3']) listed(classifier)
LEFT JOIN {_CLASS_SCORES} USING (classifier) GROUP BY classifier
"""

CLASS_REPORT = f"""
WITH scores AS {_CLASS_SCORES}
SELECT classifier, 'class' AS row_type, label, "precision", recall, f1, support FROM scores
UNION ALL
SELECT classifier, 'accuracy', NULL, NULL, NULL, sum(n_correct) / sum(support), sum(support)::BIGINT
FROM scores GROUP BY classifier
UNION ALL
SELECT classifier, 'macro', NULL, avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM scores GROUP BY classifier
UNION ALL
SELECT classifier, 'weighted', NULL, sum("precision" * support) / sum(support),
    sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM scores GROUP BY classifier
"""
