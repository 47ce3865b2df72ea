"""DuckDB SQL equivalents of the jobs in ``exploration``."""

from furrow.operators.quantiles_sql import quantile
from furrow.plans.exploration import CORRELATED, DESCRIBED
from furrow.plans.features_sql import FEATURES
from furrow.plans.geography_sql import MUNICIPALITY_CLIMATES, REGIONS
from furrow.plans.harvests_sql import YIELDS
from furrow.sources.tables import WEATHER_MEASURES
from furrow.sources.tables_sql import WEATHER


def _describe_sql(relation: str, columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS measure, count({name}) AS n, avg({name}) AS mean,
            stddev_samp({name}) AS std, min({name}) AS min, quantile_cont({name}, 0.25) AS p25,
            median({name}) AS p50, quantile_cont({name}, 0.75) AS p75, max({name}) AS max
        FROM {relation}
        """ for name in columns)


def _bin_expr(column: str) -> str:
    min_expr = f"min({column}) OVER ()"
    max_expr = f"max({column}) OVER ()"
    bin_index = f"floor(({column} - {min_expr}) / (({max_expr} - {min_expr}) / 50))"
    return f"if({min_expr} = {max_expr}, 0, least({bin_index}, 49))::INTEGER"


REGIONAL_YIELDS = f"""
SELECT regiao, nome_padronizado AS cultura, count(*) AS n_rows,
    avg(produtividade_kg_ha) AS mean_yield_kg_ha, avg(precipitacao_anual_mm) AS mean_rain_mm
FROM {YIELDS} JOIN dim_cultura USING (id_cultura) JOIN {REGIONS} USING (id_municipio)
JOIN ({MUNICIPALITY_CLIMATES}) USING (id_municipio)
WHERE id_cultura IN (1, 2) AND temp_media_anual IS NOT NULL
GROUP BY ALL
"""

WEATHER_STATISTICS = _describe_sql(WEATHER, WEATHER_MEASURES)

YIELD_HISTOGRAM = f"""
WITH yields AS (SELECT id_cultura, produtividade_kg_ha AS y FROM {YIELDS}),
span AS (
    SELECT if(min(y) = max(y), 0.5, 0) AS margin, min(y) - margin AS lo,
        (max(y) + margin - lo) / 50 AS width
    FROM yields
),
bars AS (
    SELECT id_cultura, bin::INTEGER AS bin, lo + bin * width AS bin_low,
        lo + (bin + 1) * width AS bin_high,
        count(*) FILTER (least(floor((y - lo) / width), 49) = bin) AS n
    FROM yields, span, range(50) bins(bin) GROUP BY ALL
)
SELECT *, (sum(n) OVER (PARTITION BY bin ORDER BY id_cultura))::BIGINT AS n_stacked FROM bars
"""

_DENSITY = """
WITH yields AS (SELECT id_cultura, produtividade_kg_ha AS y FROM {rows}),
span AS (SELECT min(y) AS lo, max(y) AS hi FROM yields),
crops AS (
    SELECT id_cultura, count(*) AS n, stddev_samp(y) * pow(count(*), -0.2) AS bandwidth
    FROM yields GROUP BY id_cultura HAVING min(y) < max(y)
),
grid AS (
    SELECT point::INTEGER AS point, lo + point * (hi - lo) / 199 AS x, hi - lo AS length
    FROM span, range(200) points(point)
),
curves AS (
    SELECT id_cultura, point, x, bandwidth, n, length,
        avg(exp(-0.5 * pow((x - y) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))) AS height
    FROM yields JOIN crops USING (id_cultura), grid GROUP BY ALL
)
SELECT id_cultura, point, x, bandwidth, if(height < 1e-30, 0, height) AS density,
    density * n * length / 50 AS scaled_count
FROM curves
"""

YIELD_DENSITY = _DENSITY.format(rows=YIELDS)

STACKED_CURVES = f"""
SELECT id_cultura, point, x, scaled_count,
    sum(scaled_count) OVER (PARTITION BY point ORDER BY id_cultura) AS stacked_count
FROM ({_DENSITY.format(rows=f"({FEATURES})")})
"""

_YIELDS_WITH_IQR_BOUNDS = f"""(
    WITH yields AS (
        SELECT id_municipio, id_cultura, ano, produtividade_kg_ha AS y, regiao
        FROM {YIELDS} JOIN {REGIONS} USING (id_municipio)
    ),
    boxes AS (
        SELECT regiao, id_cultura, {quantile("y", 0.25)} AS q1, {quantile("y", 0.5)} AS median,
            {quantile("y", 0.75)} AS q3
        FROM yields GROUP BY regiao, id_cultura
    )
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM yields JOIN boxes USING (regiao, id_cultura)
)"""

YIELD_BOXES = f"""
SELECT regiao, id_cultura, count(*) AS n, q1, median, q3,
    min(y) FILTER (y >= low) AS whisker_low, max(y) FILTER (y <= high) AS whisker_high,
    count(*) FILTER (y < low) AS n_below, count(*) FILTER (y > high) AS n_above
FROM {_YIELDS_WITH_IQR_BOUNDS} GROUP BY ALL
"""

YIELD_OUTLIERS = f"""
SELECT id_municipio, id_cultura, ano, y AS produtividade_kg_ha, regiao,
    if(y < low, 'low', 'high') AS side, if(y < low, low, high) AS fence
FROM {_YIELDS_WITH_IQR_BOUNDS} WHERE y < low OR y > high
"""

CORRELATIONS = f"""
WITH features AS (SELECT [{", ".join(CORRELATED)}] AS measures FROM ({FEATURES})),
names AS (SELECT unnest({list(CORRELATED)}) AS name, unnest(range(1, 12)) AS place),
pairs AS (
    SELECT one.name AS column_a, other.name AS column_b,
        measures[one.place] AS a, measures[other.place] AS b
    FROM names one CROSS JOIN names other
    LEFT JOIN features ON measures[one.place] + measures[other.place] IS NOT NULL
)
SELECT column_a, column_b, count(a) AS n,
    CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS r
FROM pairs GROUP BY column_a, column_b
"""

TEMPERATURE_GRID = f"""
SELECT cultura, temp_bin, yield_bin, count(*) AS n,
    avg(temp_media_anual) AS mean_temp, avg(produtividade_kg_ha) AS mean_yield
FROM (
    SELECT *, {_bin_expr("temp_media_anual")} AS temp_bin, {_bin_expr("produtividade_kg_ha")} AS yield_bin
    FROM ({FEATURES})
) GROUP BY ALL
"""

FEATURE_PROFILE = f"""
WITH features AS MATERIALIZED (
    SELECT * REPLACE (
        nullif(codigo_ibge, '') AS codigo_ibge, nullif(nome, '') AS nome,
        nullif(uf, '') AS uf, nullif(cultura, '') AS cultura
    ) FROM ({FEATURES})
),
described AS (SELECT * EXCLUDE (n), n::DOUBLE AS count FROM ({_describe_sql("features", DESCRIBED)}))
SELECT 'shape' AS section, 'table' AS item, 'rows' AS statistic, count(*)::DOUBLE AS value
FROM features
UNION ALL SELECT 'shape', 'table', 'columns', 29
UNION ALL SELECT 'describe', measure, statistic, value FROM described
    UNPIVOT INCLUDE NULLS (value FOR statistic IN (count, mean, std, min, p25, p50, p75, max))
UNION ALL SELECT 'missing', item, 'nulls', value
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM features)
    UNPIVOT (value FOR item IN (COLUMNS(*)))
UNION ALL SELECT 'crop', cultura, 'rows', count(*)
    FROM features WHERE cultura IS NOT NULL GROUP BY cultura
"""
