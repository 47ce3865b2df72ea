"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the source table directory. All
stages but the last preserve their input columns, including any extra ones, and every stage returns
an empty result for empty input. Texts are never truncated, regardless of length.
"""

from pyspark.sql import DataFrame, SparkSession

from furrow.llm import queries
from furrow.llm.decontamination import drop_contaminated_docs
from furrow.llm.mixing import apply_mix
from furrow.llm.quality import QualityClassifier
from furrow.llm.simhash import drop_near_duplicates
from furrow.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from furrow.sources.outputs import Outputs, write_table
from furrow.sources.scratch import scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a nearest-neighbour quality classifier.

    The classifier is fitted on the labelled documents in ``sf_dir``. Null or empty texts get the
    majority label, and duplicate rows get the same prediction. A document is kept if the vote is
    tied or there are no labels.
    """
    training_docs = DOCUMENTS.read(spark, sf_dir)
    labels = LABELS.read(spark, sf_dir)
    return QualityClassifier.fit(training_docs, labels).accepted(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ``doc_id`` in each cluster.

    Null and empty texts form one cluster. Identical rows are reduced to one, and a null id is kept
    only if its cluster has no other id.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_DISTANCE)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, as text around a question may leak its answer.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated_docs(
        docs, BENCHMARK.read(spark, sf_dir), queries.LEAK_WINDOW
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, emitting each document up to twice with its original id.

    A null source is treated as a separate source, a null text counts as zero words, and duplicate
    rows are sampled separately.
    """
    return apply_mix(docs, queries.plan_default_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to a new directory, log its path, and return their contents per row.

    Duplicate rows are adjacent, null ids sort first, and a null text encodes to just the end token.
    """
    return queries.round_trip_token_files(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the contents of the token files.

    Each stage's output is written as Parquet under the stage name, in a new directory whose path is
    logged, and read back by the next stage.
    """
    docs = DOCUMENTS.read_stored(spark, sf_dir)
    outputs = Outputs.at(spark, None)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), outputs.data(name))
    return docs
