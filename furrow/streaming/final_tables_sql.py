"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from furrow.plans.bands_sql import PAST_CUTS, SEASONS, band_expr
from furrow.plans.geography_sql import REGIONS, STATION_CLIMATES
from furrow.plans.votes_sql import UNPIVOTED_VOTES
from furrow.sources.tables_sql import DATED_NDVI, WEATHER

CURRENT_CLIMATES = f"""
SELECT id_municipio, n_readings, last_day, precipitacao_anual_mm,
    temp_max_media, temp_min_media, temp_media_anual, umidade_media_anual
FROM ({STATION_CLIMATES})
JOIN (SELECT id_municipio, max(dia) AS last_day FROM fato_meteorologia GROUP BY ALL)
    USING (id_municipio)
"""

MONTHLY_WEATHER = f"""
SELECT id_municipio, date_trunc('month', dia)::DATE AS mes, count(*) AS n_days,
    coalesce(sum(precipitacao_total_mm), 0) AS precipitacao_mm, avg(temp_media_c) AS temp_media
FROM (
    SELECT * FROM {WEATHER}
    QUALIFY row_number() OVER (
        PARTITION BY id_municipio, dia ORDER BY carregado_em DESC,
            precipitacao_total_mm DESC NULLS LAST, temp_media_c DESC NULLS LAST
    ) = 1
) GROUP BY ALL
"""

CURRENT_NDVI = f"""
SELECT * EXCLUDE (carregado_em) FROM {DATED_NDVI}
QUALIFY row_number() OVER (
    PARTITION BY id_municipio, ano
    ORDER BY carregado_em DESC, ndvi_max_safra DESC NULLS LAST, ndvi_mean_safra DESC NULLS LAST
) = 1
"""

NEW_SEASON_BANDS = f"""
SELECT id_municipio, id_cultura, ano, produtividade_kg_ha, regiao,
    {band_expr("past")} AS classe_desempenho
FROM {SEASONS}
LEFT JOIN {REGIONS} USING (id_municipio) LEFT JOIN {PAST_CUTS} past USING (id_cultura)
WHERE is_new
"""

VOTE_ACCURACY = f"""
WITH counts AS (
    SELECT classifier, actual AS y_true, count(*) AS n_cases,
        count(*) FILTER (actual = predicted) AS n_correct, count(*) - count(predicted) AS n_null
    FROM {UNPIVOTED_VOTES} GROUP BY classifier, actual
)
SELECT *, n_correct / n_cases AS recall, sum(n_correct) OVER own / sum(n_cases) OVER own AS accuracy
FROM counts WINDOW own AS (PARTITION BY classifier)
"""
