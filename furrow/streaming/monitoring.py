"""Streaming accuracy metrics for three classifiers and their majority-vote ensemble."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from furrow.plans.votes import ENSEMBLE, unpivot_votes, with_ensemble
from furrow.sources.outputs import Outputs
from furrow.sources.snapshots import TableLayout, SnapshotStore
from furrow.sources.tables import VOTERS, VOTES
from furrow.streaming.sinks import merge_batches


def stream_vote_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each classifier's running counts and recall by true class, and overall accuracy."""
    outputs = Outputs.at(spark, output_dir)
    name = "vote_counts"
    keys = ["classifier", "y_true"]
    votes = unpivot_votes(
        with_ensemble(VOTES.read_stream(spark, data_dir)), (*VOTERS, ENSEMBLE)
    )
    counts = votes.groupBy(*keys).agg(
        expr("count(*) AS n_cases"),
        expr("count_if(vote = y_true) AS n_correct"),
        expr("count_if(vote IS NULL) AS n_null"),
    )
    store = SnapshotStore(spark, outputs.data(name), counts=TableLayout(counts.schema))

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        store.upsert("counts", batch_df, keys, ["n_cases", "n_correct", "n_null"])

    merge_batches(counts, outputs, name, upsert_batch)
    totals = store.read("counts")
    accuracy = totals.groupBy("classifier").agg(
        expr("sum(n_correct) / sum(n_cases) AS accuracy")
    )
    return totals.selectExpr("*", "n_correct / n_cases AS recall").join(
        accuracy, "classifier"
    )
