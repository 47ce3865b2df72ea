"""DuckDB SQL reference queries for the ``geography`` jobs, using brute-force station search."""

from furrow.sources.tables_sql import COORDINATES, WEATHER

REGIONS = """(
    SELECT *, CASE
        WHEN uf IN ('PR', 'SC', 'RS') THEN 'Sul'
        WHEN uf IN ('SP', 'RJ', 'MG', 'ES') THEN 'Sudeste'
        WHEN uf IN ('MS', 'MT', 'GO', 'DF') THEN 'Centro-Oeste'
        WHEN uf IN ('BA', 'SE', 'AL', 'PE', 'PB', 'RN', 'CE', 'PI', 'MA') THEN 'Nordeste'
        ELSE 'Norte' END AS regiao
    FROM dim_municipio
)"""

LOCATIONS = f"""
SELECT id_municipio, place.codigo_ibge, nome, uf, latitude, longitude, regiao
FROM {REGIONS} place
LEFT JOIN {COORDINATES} spot ON place.codigo_ibge = spot.codigo_ibge::VARCHAR
"""

STATION_CLIMATES = f"""
SELECT id_municipio, count(*) AS n_readings,
    coalesce(sum(precipitacao_total_mm), 0) / 2 AS precipitacao_anual_mm,
    avg(temp_max_c) AS temp_max_media, avg(temp_min_c) AS temp_min_media,
    avg(temp_media_c) AS temp_media_anual, avg(umidade_media) AS umidade_media_anual,
    temp_max_media - temp_min_media AS amplitude_termica_media
FROM {WEATHER} GROUP BY id_municipio
"""

HAVERSINE_KM = """2 * 6371.0 * asin(sqrt(least(1,
    sin(radians(there.latitude - here.latitude) / 2) ** 2
    + cos(radians(here.latitude)) * cos(radians(there.latitude))
        * sin(radians((there.longitude - here.longitude) % 360) / 2) ** 2
)))"""

NEAREST_STATIONS = f"""
WITH placed AS (SELECT * FROM ({LOCATIONS}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
stations AS (SELECT * FROM placed SEMI JOIN fato_meteorologia USING (id_municipio)),
nearest AS (
    SELECT here.id_municipio,
        min({{'km': {HAVERSINE_KM}, 'station': there.id_municipio}}) AS best
    FROM placed here, stations there GROUP BY here.id_municipio
)
SELECT id_municipio, best.station AS id_estacao_proxima, best.km AS distancia_estacao_km
FROM dim_municipio LEFT JOIN nearest USING (id_municipio)
"""

MUNICIPALITY_CLIMATES = f"""
SELECT nearest.*, climate.* EXCLUDE (id_municipio, n_readings)
FROM ({NEAREST_STATIONS}) nearest
LEFT JOIN ({STATION_CLIMATES}) climate ON climate.id_municipio = id_estacao_proxima
"""

STATION_DISTANCES = f"""
SELECT coalesce(place.regiao, 'all') AS regiao, count(*) AS n_municipalities,
    count(id_estacao_proxima) AS n_matched, count(DISTINCT id_estacao_proxima) AS n_stations,
    avg(distancia_estacao_km) AS mean_km, median(distancia_estacao_km) AS median_km,
    max(distancia_estacao_km) AS max_km
FROM ({NEAREST_STATIONS}) JOIN {REGIONS} place USING (id_municipio)
GROUP BY ROLLUP (place.regiao)
"""
