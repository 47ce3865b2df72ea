"""DuckDB SQL reference query for the harvest table that ``revisions`` maintains."""

from furrow.sources.tables_sql import DATED_PRODUCTION

CURRENT_HARVESTS = f"""
SELECT * EXCLUDE (carregado_em) FROM {DATED_PRODUCTION}
QUALIFY row_number() OVER (
    PARTITION BY id_municipio, id_cultura, ano
    ORDER BY carregado_em DESC, qtde_produzida_ton DESC NULLS LAST, area_colhida_ha DESC NULLS LAST,
        area_plantada_ha DESC NULLS LAST, valor_producao_mil_reais DESC NULLS LAST
) = 1
"""
