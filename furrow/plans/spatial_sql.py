"""DuckDB SQL reference query for Moran's I of yields, using brute-force neighbour search."""

from furrow.plans.geography_sql import HAVERSINE_KM, LOCATIONS
from furrow.plans.harvests_sql import YIELDS

YIELD_AUTOCORRELATION = f"""
WITH means AS (
    SELECT id_cultura, ano, id_municipio, latitude, longitude, avg(produtividade_kg_ha) AS value
    FROM {YIELDS} JOIN ({LOCATIONS}) USING (id_municipio)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
),
places AS (SELECT *, value - avg(value) OVER (PARTITION BY id_cultura, ano) AS z FROM means),
pairs AS (
    SELECT id_cultura, ano, here.id_municipio, here.value, here.z, there.z AS other_z,
        {HAVERSINE_KM} AS km
    FROM places here JOIN places there USING (id_cultura, ano)
    WHERE here.id_municipio != there.id_municipio
    QUALIFY row_number() OVER (
        PARTITION BY id_cultura, ano, here.id_municipio ORDER BY km, there.id_municipio
    ) <= 7
),
lagged AS (
    SELECT id_cultura, ano, id_municipio, value, z, avg(other_z) AS lag, avg(km) AS km
    FROM pairs GROUP BY ALL
)
SELECT id_cultura, ano, count(*) AS n_places, avg(km) AS mean_neighbour_km,
    if(max(value) - min(value) < 1e-6, NULL, sum(z * lag) / sum(z * z)) AS morans_i
FROM lagged GROUP BY id_cultura, ano
"""
