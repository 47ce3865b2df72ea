"""Source table definitions, schemas and readers."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession

from furrow.session import map_concurrently
from furrow.sources import files
from furrow.sources.text_formats import nan_as_null

FILES_PER_BATCH = 1000


@dataclass(frozen=True, eq=False)
class Table:
    """A source table stored at ``<name>.parquet``, either a single file or a directory."""

    name: str
    columns: Mapping[str, str]
    accepts_csv: bool = False

    def schema_with(self, **overrides: str) -> str:
        """Return the declared schema as a DDL string, with optional column type overrides."""
        return ", ".join(
            f"{name} {dtype}" for name, dtype in {**self.columns, **overrides}.items()
        )

    def read_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all stored columns without cleaning. Raise on a missing table or declared column."""
        parquet = f"{data_dir}/{self.name}.parquet"
        csv = f"{data_dir}/{self.name}.csv"
        if files.exists(spark, parquet):
            return self._checked(spark.read.parquet(parquet))
        if self.accepts_csv and files.exists(spark, csv):
            df = self._checked(spark.read.csv(csv, header=True, escape='"'))
            return df.withColumns(
                {name: df[name].cast(t) for name, t in self.columns.items()}
            )
        raise FileNotFoundError(f"Source table {self.name} is missing from {data_dir}.")

    def read(
        self, spark: SparkSession, data_dir: str, where: Column | None = None
    ) -> DataFrame:
        """Read the declared columns, casting to the declared types and converting NaN to null.

        The schema is enforced here because Spark's reader would fill a missing column with nulls.
        ``where`` is applied to the raw values, including NaN. Unlike a later filter on a DOUBLE
        column, it can be pushed down to the scan.
        """
        df = self.read_stored(spark, data_dir)
        cast_exprs = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return nan_as_null(
            (df if where is None else df.filter(where)).selectExpr(*cast_exprs)
        )

    def with_columns(self, **extra_columns: str) -> "Table":
        """Return a copy of this table definition with additional declared columns."""
        return replace(self, columns={**self.columns, **extra_columns})

    def read_stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the same rows as ``read`` from a streaming file source."""
        if not files.exists(spark, f"{data_dir}/{self.name}.parquet"):
            raise FileNotFoundError(
                f"Source table {self.name} is missing from {data_dir}."
            )
        reader = spark.readStream.schema(self.schema_with())
        reader = reader.option("maxFilesPerTrigger", FILES_PER_BATCH)
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        return nan_as_null(reader.parquet(f"{data_dir}/{self.name}[.]parquet"))

    def _checked(self, df: DataFrame) -> DataFrame:
        missing = [name for name in self.columns if name not in df.columns]
        if missing:
            raise ValueError(
                f"Source table {self.name} lacks columns: {', '.join(missing)}."
            )
        return df


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read tables concurrently and return their DataFrames in argument order."""
    return map_concurrently(spark, lambda table: table.read(spark, data_dir), tables)


def file_listing(
    spark: SparkSession, data_dir: str, *tables: Table
) -> DataFrame | None:
    """List the path, size and modification time of the tables' files without reading them.

    Return None if none of the tables exists.
    """
    names = {
        f"{table.name}.{extension}"
        for table in tables
        for extension in ("parquet", "csv")
    }
    paths = [
        f"{data_dir}/{name}"
        for name in files.list_names(spark, data_dir)
        if name in names
    ]
    if not paths:
        return None
    return spark.read.load(paths, "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


HARVEST_MEASURES = (
    "area_plantada_ha",
    "area_colhida_ha",
    "qtde_produzida_ton",
    "valor_producao_mil_reais",
)
WEATHER_MEASURES = (
    "precipitacao_total_mm",
    "temp_max_c",
    "temp_min_c",
    "temp_media_c",
    "umidade_media",
)
NDVI_MEASURES = ("ndvi_max_safra", "ndvi_mean_safra")
GRAIN_MEASURES = (
    "umidade_pct",
    "proteina_pct",
    "oleo_pct",
    "fibra_pct",
    "cinzas_pct",
    "acidez_pct",
    "impurezas_pct",
    "avariados_pct",
    "quebrados_pct",
    "indice_cor",
    "peso_mil_graos_g",
    "densidade_kg_m3",
    "potassio_mg_kg",
)
VOTERS = ("c1", "c2", "c3")

CROPS = Table("dim_cultura", {"id_cultura": "bigint", "nome_padronizado": "string"})
MUNICIPALITIES = Table(
    "dim_municipio",
    {
        "id_municipio": "bigint",
        "codigo_ibge": "string",
        "nome": "string",
        "uf": "string",
    },
)
COORDINATES = Table(
    "municipios_coords",
    {"codigo_ibge": "bigint", "latitude": "double", "longitude": "double"},
    accepts_csv=True,
)
PRODUCTION = Table(
    "fato_producao_pam",
    {
        "id_municipio": "bigint",
        "id_cultura": "bigint",
        "ano": "string",
        **dict.fromkeys(HARVEST_MEASURES, "double"),
        "carregado_em": "timestamp_ntz",
    },
)
WEATHER = Table(
    "fato_meteorologia",
    {
        "id_municipio": "bigint",
        **dict.fromkeys(WEATHER_MEASURES, "double"),
        "dia": "date",
        "carregado_em": "timestamp_ntz",
    },
)
ZONING = Table(
    "fato_risco_zarc",
    {"id_municipio": "bigint", "id_cultura": "bigint", "risco_climatico": "double"},
)
NDVI = Table(
    "fato_ndvi_satelite",
    {
        "id_municipio": "bigint",
        "ano": "string",
        **dict.fromkeys(NDVI_MEASURES, "double"),
        "carregado_em": "timestamp_ntz",
    },
)
SUPPLIERS = Table(
    "fato_fertilizantes_estabelecimentos", {"id_municipio": "bigint", "uf": "string"}
)
PRICES = Table(
    "fato_precos_conab_mensal",
    {
        "id_cultura": "bigint",
        "id_municipio": "bigint",
        "uf": "string",
        "valor_kg": "double",
    },
)
VOTES = Table(
    "votos_classificadores",
    {"id_caso": "bigint", "y_true": "string", **dict.fromkeys(VOTERS, "string")},
)
SAMPLES = Table(
    "amostras_graos",
    {
        "id_amostra": "bigint",
        **dict.fromkeys(GRAIN_MEASURES, "double"),
        "classe": "int",
    },
)

FACT_TABLES = (PRODUCTION, WEATHER, ZONING, NDVI, SUPPLIERS, PRICES)
FEATURE_SOURCES = (*FACT_TABLES, MUNICIPALITIES, CROPS, COORDINATES)
