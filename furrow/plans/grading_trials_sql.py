"""DuckDB SQL reference queries for the ``grading_trials`` jobs that use fixed folds."""

from furrow.operators.metrics_sql import class_scores_sql
from furrow.plans.grading_sql import (
    LABELLED_SAMPLES,
    naive_bayes_sql,
    knn_vote_sql,
    neighbours,
    standardise_sql,
)

_POSITION = "(row_number() OVER (PARTITION BY classe ORDER BY id_amostra) - 1)"


def _fold_ctes(samples: str, fold_expr: str) -> str:
    """Build CTEs for each fold's validation (``folded``) and training (``others``) samples."""
    return f"""
    folded AS MATERIALIZED (SELECT * REPLACE (({fold_expr})::INTEGER AS fold) FROM {samples}),
    others AS MATERIALIZED (
        SELECT folded.* REPLACE (held.fold AS fold)
        FROM folded JOIN (SELECT DISTINCT fold FROM folded) held ON held.fold != folded.fold
    )"""


_TEN_FOLD_CTES = _fold_ctes(LABELLED_SAMPLES, f"{_POSITION} % 10")

OUT_OF_FOLD_GRADES = f"""
WITH {_TEN_FOLD_CTES}
SELECT id_amostra, classe, fold, prediction, probability, prediction = classe AS correct
FROM folded LEFT JOIN {naive_bayes_sql("others", "folded")} USING (id_amostra)
"""

NEIGHBOUR_SCALING_SCORES = f"""
WITH {_TEN_FOLD_CTES},
scaled_others AS {standardise_sql("others", "others")},
scaled_folded AS {standardise_sql("folded", "others")},
near AS (
    SELECT *, false AS scaled, 'uniform' AS weights
    FROM {neighbours("others", "folded", "euclidean", 5)}
    UNION ALL
    SELECT *, true, 'uniform' FROM {neighbours("scaled_others", "scaled_folded", "euclidean", 5)}
),
voted AS {knn_vote_sql("near", "scaled, id_amostra, actual")}
SELECT scaled, sum(support)::BIGINT AS n, sum(n_correct)::BIGINT AS n_correct,
    sum(n_correct) / sum(support) AS accuracy, avg(f1) AS f1_macro
FROM {class_scores_sql("voted", "scaled")} GROUP BY scaled
"""

_FIVE_CONSECUTIVE_FOLDS = f"5 * {_POSITION} // count(*) OVER (PARTITION BY classe)"

NEIGHBOUR_GRID_SCORES = f"""
WITH {_fold_ctes(standardise_sql(LABELLED_SAMPLES, LABELLED_SAMPLES), _FIVE_CONSECUTIVE_FOLDS)},
candidates AS (
    SELECT row_number() OVER (ORDER BY metric, k, weights DESC)::INTEGER AS candidate, *
    FROM unnest(['euclidean', 'manhattan']) metrics(metric), unnest([3, 5, 7, 11, 15]) counts(k),
        unnest(['uniform', 'distance']) weightings(weights)
),
near AS (
    SELECT * FROM (
        {neighbours("others", "folded", "euclidean", 15)}
        UNION ALL {neighbours("others", "folded", "manhattan", 15)}
    ) JOIN candidates USING (metric) WHERE place <= k
),
voted AS {knn_vote_sql("near", "candidate, fold, id_amostra, actual")},
fold_scores AS (
    SELECT candidate, avg(f1) AS f1 FROM {class_scores_sql("voted", "candidate, fold")}
    GROUP BY candidate, fold
),
means AS (
    SELECT candidate, avg(f1) AS mean_f1, stddev_pop(f1) AS std_f1, max(mean_f1) OVER () AS best
    FROM fold_scores GROUP BY candidate
)
SELECT candidates.*, mean_f1, std_f1,
    candidate = min(candidate) FILTER (mean_f1 >= best - 1e-12) OVER () AS is_best
FROM candidates JOIN means USING (candidate)
"""
