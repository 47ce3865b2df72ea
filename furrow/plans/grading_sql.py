"""DuckDB SQL for standard scaling, naive Bayes and brute-force k-NN on grain samples.

Both models take ``train`` and ``scored`` tables with a ``fold`` column. Each sample is scored
against the training samples with the same ``fold`` value.
"""

from furrow.sources.tables import GRAIN_MEASURES
from furrow.sources.tables_sql import SAMPLES

COMPLETE_SAMPLES = f"""(
    SELECT id_amostra, classe, [{", ".join(GRAIN_MEASURES)}] AS measures, 0 AS fold
    FROM {SAMPLES} WHERE list_count(measures) = {len(GRAIN_MEASURES)}
)"""
LABELLED_SAMPLES = f"(SELECT * FROM {COMPLETE_SAMPLES} WHERE classe IS NOT NULL)"
_FEATURE_INDICES = range(1, len(GRAIN_MEASURES) + 1)


def standardise_sql(samples: str, train: str) -> str:
    """Build SQL that converts ``samples`` to z-scores using per-fold training statistics."""
    stats_exprs = ", ".join(
        f"avg(measures[{i}]) AS mean{i},"
        f" if(min(measures[{i}]) = max(measures[{i}]), 1, stddev_pop(measures[{i}])) AS scale{i}"
        for i in _FEATURE_INDICES
    )
    z_score_exprs = ", ".join(
        f"(measures[{i}] - mean{i}) / scale{i}" for i in _FEATURE_INDICES
    )
    return f"""(
        SELECT id_amostra, classe, [{z_score_exprs}] AS measures, fold
        FROM {samples} JOIN (SELECT fold, {stats_exprs} FROM {train} GROUP BY fold) USING (fold)
    )"""


def naive_bayes_sql(train: str, scored: str) -> str:
    """Build SQL for each sample's Gaussian naive Bayes ``prediction`` and ``probability``."""
    unnest_features = (
        "SELECT *, unnest(measures) AS z, generate_subscripts(measures, 1) AS axis FROM"
    )
    return f"""(
        WITH train AS ({unnest_features} {standardise_sql(train, train)}),
        scored AS ({unnest_features} {standardise_sql(scored, train)}),
        smoothing AS (
            SELECT fold, 1e-9 * max(variance) AS added FROM (
                SELECT fold, var_pop(z) AS variance FROM train
                GROUP BY fold, axis HAVING min(z) < max(z)
            ) GROUP BY fold
        ),
        normals AS (
            SELECT fold, axis, classe AS prediction, count(*) AS n, avg(z) AS mean,
                var_pop(z) + added AS variance
            FROM train JOIN smoothing USING (fold) GROUP BY fold, axis, classe, added
        ),
        scores AS (
            SELECT id_amostra, prediction,
                ln(max(n)) - sum(ln(variance) + (z - mean) ** 2 / variance) / 2 AS score,
                max(score) OVER (PARTITION BY id_amostra) AS best
            FROM scored JOIN normals USING (fold, axis) GROUP BY id_amostra, prediction
        )
        SELECT id_amostra, min(prediction) FILTER (score = best) AS prediction,
            1 / sum(exp(score - best)) AS probability
        FROM scores GROUP BY id_amostra
    )"""


def neighbours(train: str, scored: str, metric: str, k: int) -> str:
    """Build SQL for each sample's ``k`` nearest neighbours, with rank (``place``) and distance."""
    abs_diffs = [
        f"abs(own.measures[{i}] - other.measures[{i}])" for i in _FEATURE_INDICES
    ]
    sum_of_squares = " + ".join(f"{diff} * {diff}" for diff in abs_diffs)
    return f"""(
        SELECT '{metric}' AS metric, fold, own.id_amostra, own.classe AS actual,
            other.id_amostra AS neighbour, other.classe AS vote,
            {f"sqrt({sum_of_squares})" if metric == "euclidean" else " + ".join(abs_diffs)} AS distance,
            row_number() OVER (PARTITION BY own.id_amostra ORDER BY distance, neighbour) AS place
        FROM {scored} own JOIN {train} other USING (fold)
        QUALIFY place <= {k}
    )"""


def knn_vote_sql(neighbour_table: str, group_by: str) -> str:
    """Build SQL for the ``predicted`` class and ``vote_share`` under the ``weights`` scheme."""
    return f"""(
        WITH weighed AS (
            SELECT *, CASE WHEN weights = 'uniform' THEN 1
                WHEN min(distance) OVER (PARTITION BY {group_by}) = 0 THEN (distance = 0)::DOUBLE
                ELSE 1 / distance END AS weight
            FROM {neighbour_table}
        )
        SELECT {group_by}, vote AS predicted,
            sum(weight) / sum(sum(weight)) OVER (PARTITION BY {group_by}) AS vote_share
        FROM weighed GROUP BY {group_by}, vote
        QUALIFY row_number() OVER (PARTITION BY {group_by} ORDER BY sum(weight) DESC, vote) = 1
    )"""


_Z_SCORES = ", ".join(
    f"""({name} - avg({labelled_value}) OVER ()) / if(
        min({labelled_value}) OVER () = max({labelled_value}) OVER (), 1, stddev_pop({labelled_value}) OVER ()
    ) AS {name}"""
    for name in GRAIN_MEASURES
    for labelled_value in [f"if(classe IS NULL, NULL, sample.{name})"]
)

STANDARDISED_SAMPLES = (
    f"SELECT id_amostra, {_Z_SCORES}, classe FROM {SAMPLES} AS sample"
)

ALL_BAYES_GRADES = f"""
SELECT id_amostra, classe, prediction, probability
FROM amostras_graos LEFT JOIN {naive_bayes_sql(LABELLED_SAMPLES, COMPLETE_SAMPLES)} USING (id_amostra)
"""

BAYES_GRADES = (
    f"SELECT * EXCLUDE (classe) FROM ({ALL_BAYES_GRADES}) WHERE classe IS NULL"
)

NEIGHBOUR_GRADES = f"""
WITH scaled AS MATERIALIZED {standardise_sql(COMPLETE_SAMPLES, LABELLED_SAMPLES)},
graded AS (SELECT * FROM scaled WHERE classe IS NOT NULL),
ungraded AS (SELECT * FROM scaled WHERE classe IS NULL),
near AS (SELECT *, 'distance' AS weights FROM {neighbours("graded", "ungraded", "manhattan", 7)})
SELECT id_amostra, predicted AS prediction, vote_share, neighbour AS nearest_id
FROM amostras_graos
LEFT JOIN {knn_vote_sql("near", "id_amostra")} USING (id_amostra)
LEFT JOIN (SELECT * FROM near WHERE place = 1) USING (id_amostra)
WHERE classe IS NULL
"""
