"""Jobs that run corpus operators on a folder of tables, with one row per document or vector."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad

from furrow.llm.decontamination import find_contamination
from furrow.llm.embedding_dedup import find_embedding_duplicates
from furrow.llm.language_id import LanguageIdentifier
from furrow.llm.language_model import score_texts
from furrow.llm.mixing import plan_mix, assign_cyclic_weights
from furrow.llm.quality import QualityClassifier
from furrow.llm.sharding import write_shards
from furrow.llm.simhash import find_simhash_duplicates
from furrow.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS
from furrow.llm.token_files import read_token_files, write_token_files
from furrow.sources.outputs import Outputs

MIN_COSINE = 0.93
SHINGLE_WORDS, MAX_DISTANCE = 4, 4
LEAK_WINDOW = 10
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2
SHARDS, ID_BYTES = 24, 8


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether CRC-32 of ``doc_id`` as a string, mod ``n_folds``, is ``fold``. False if null."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return assigned_fold.eqNullSafe(fold)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label whose cosine similarity is at least 0.93."""
    return find_embedding_duplicates(
        EMBEDDINGS.read_stored(spark, data_dir), MIN_COSINE, within="label"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within a Hamming distance of 4."""
    groups = find_simhash_duplicates(
        DOCUMENTS.read(spark, data_dir), SHINGLE_WORDS, MAX_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def plan_default_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights 5, 2, 1 and a budget of 150% of the corpus words."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_REPEATS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the default mix samples from each document."""
    plan = plan_default_mix(DOCUMENTS.read(spark, data_dir))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    scores = score_texts(DOCUMENTS.read(spark, data_dir), trains=~in_fold(2, 7))
    return scores.withColumn("trains", ~col("trains")).withColumnRenamed(
        "trains", "held_out"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect benchmark contamination in each document by word 10-gram overlap."""
    docs = DOCUMENTS.read(spark, data_dir)
    benchmark = BENCHMARK.read(spark, data_dir)
    return find_contamination(
        docs.select("doc_id", "text"), benchmark, LEAK_WINDOW
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "size(spans) AS n_spans",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn("held_out", in_fold(0, 5))
    identifier = LanguageIdentifier.fit(docs.filter("NOT held_out"))
    return identifier.transform(docs.select("doc_id", "held_out", "text")).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on two of three label folds."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = in_fold(1, 3)
    classifier = QualityClassifier.fit(
        docs, LABELS.read(spark, data_dir).filter(~held_out)
    )
    flagged_docs = docs.select("doc_id", held_out.alias("held_out"), "text")
    return classifier.transform(flagged_docs).drop("text")


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Shuffle documents into 24 shards of equal row count and return the written rows' metadata."""
    folder = Outputs.at(spark, output_dir).data("shards")
    sharded_docs = write_shards(DOCUMENTS.read(spark, data_dir), folder, SHARDS)
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded_docs.select(
        "doc_id",
        (length(text_bytes).cast("bigint") + ID_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def round_trip_token_files(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write ``docs`` to token files, then read them back and return the decoded results."""
    folder = Outputs.at(docs.sparkSession, output_dir).data("tokens")
    write_token_files(docs, folder)
    return read_token_files(docs.sparkSession, folder, with_ids=False)


def token_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as range-coded token ids and read the files back."""
    return round_trip_token_files(DOCUMENTS.read(spark, data_dir), output_dir)


_ALL_JOBS = (
    document_quality,
    document_languages,
    language_model_scores,
    simhash_duplicates,
    embedding_duplicates,
    benchmark_leaks,
    source_mix,
    shuffled_shards,
    token_stream,
)
JOBS = {job.__name__: job for job in _ALL_JOBS}
