"""DuckDB SQL for point-in-time features as of each year end, using per-harvest lateral joins."""

from furrow.plans.geography_sql import NEAREST_STATIONS
from furrow.sources.tables_sql import (
    DATED_NDVI,
    DATED_PRODUCTION,
    PRICES,
    WEATHER,
    ZONING,
)

POINT_IN_TIME_FEATURES = f"""
WITH harvests AS (
    SELECT DISTINCT id_municipio, id_cultura, ano, uf, id_estacao_proxima
    FROM {DATED_PRODUCTION}
    JOIN dim_municipio USING (id_municipio) JOIN ({NEAREST_STATIONS}) USING (id_municipio)
    WHERE id_cultura IN (1, 2)
)
SELECT h.id_municipio, h.id_cultura, h.ano, last_year, last_yield_kg_ha, previous_year_price,
    season_risk, ndvi_max_safra, ndvi_mean_safra, rain_mm, mean_temp_c
FROM harvests h
LEFT JOIN LATERAL (
    SELECT p.ano AS last_year, qtde_produzida_ton * 1000 / area_colhida_ha AS last_yield_kg_ha
    FROM {DATED_PRODUCTION} p
    WHERE p.id_municipio = h.id_municipio AND p.id_cultura = h.id_cultura AND p.ano < h.ano
        AND year(carregado_em) <= h.ano AND area_colhida_ha > 0 AND qtde_produzida_ton IS NOT NULL
    ORDER BY last_year DESC, carregado_em DESC, last_yield_kg_ha DESC LIMIT 1
) ON true
LEFT JOIN LATERAL (
    SELECT coalesce(
        avg(if(q.id_municipio = h.id_municipio, valor_kg, NULL)),
        avg(if(q.uf IS NOT DISTINCT FROM h.uf, valor_kg, NULL)),
        avg(valor_kg)
    ) AS previous_year_price
    FROM {PRICES} q
    WHERE q.id_cultura = h.id_cultura AND year(mes) = h.ano - 1 AND year(carregado_em) <= h.ano
) ON true
LEFT JOIN LATERAL (
    SELECT avg(risco_climatico) AS season_risk FROM {ZONING} z
    WHERE z.id_municipio = h.id_municipio AND z.id_cultura = h.id_cultura
        AND safra = concat(h.ano - 1, '/', h.ano)
) ON true
LEFT JOIN LATERAL (
    SELECT ndvi_max_safra, ndvi_mean_safra FROM {DATED_NDVI} v
    WHERE v.id_municipio = h.id_municipio AND v.ano = h.ano AND year(carregado_em) <= h.ano
    ORDER BY carregado_em DESC, ndvi_max_safra DESC NULLS LAST, ndvi_mean_safra DESC NULLS LAST
    LIMIT 1
) ON true
LEFT JOIN LATERAL (
    SELECT sum(precipitacao_total_mm) AS rain_mm, avg(temp_media_c) AS mean_temp_c FROM {WEATHER} w
    WHERE w.id_municipio = h.id_estacao_proxima AND year(dia) = h.ano
        AND year(carregado_em) <= h.ano
) ON true
"""
