"""Filter out, without a shuffle, passages that cannot be similar enough to any template.

A passage's *coverage* of a template is the fraction of the template's squared weight in their
shared terms. By the Cauchy-Schwarz inequality, their cosine similarity is at most the square root
of the coverage. A template's most common terms have too little weight to reach the threshold alone,
so a matching passage must contain one of the remaining terms, the *anchors* (prefix filtering;
Bayardo, Ma and Srikant, 2007).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_remove,
    array_union,
    arrays_overlap,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    exists,
    explode,
    explode_outer,
    expr,
    get,
    length,
    lit,
    log,
    map_from_entries,
    map_keys,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

from furrow.sources.scratch import materialize

DISTINCTIVE_TERM_PATTERN = r"license|\d"


def is_significant_overlap(
    shared: Column, size: Column, has_distinctive_term: Column
) -> Column:
    """Check whether ``shared`` terms are a significant overlap with a template of ``size`` terms.

    One rare word can dominate the cosine similarity of a very short passage, as in the German
    "Komm mit". An overlap of one or two terms therefore counts only if it covers at least half the
    template, or includes "license" or a version number.
    """
    return (shared > 2) | (2 * shared >= size) | has_distinctive_term


class CosinePrefilter:
    """Filters passages by upper bounds on the cosine similarity of their ``words`` to templates."""

    def __init__(self, index: DataFrame, threshold: float):
        self._threshold = max(threshold, 0.0)
        terms = index.coalesce(1).dropDuplicates(["wording", "term"])
        terms = terms.withColumn("share", col("weight") / col("norm"))

        def meets_threshold(order: Column) -> Column:
            cumulative_window = Window.partitionBy("wording").orderBy(order, "term")
            return (
                F.sum(col("share") ** 2).over(cumulative_window) >= self._threshold**2
            )

        # Any ordering is correct. This one keeps short, common words from becoming anchors.
        is_anchor = meets_threshold(length("term") * col("idf"))
        is_sufficient = meets_threshold(desc("share"))
        terms = terms.withColumns({"anchor": is_anchor, "ample": is_sufficient})
        entry = struct("term", struct("idf", "share"))
        templates = terms.groupBy("wording", "size", "length").agg(
            collect_list(when(col("anchor"), col("term"))).alias("anchors"),
            map_from_entries(collect_list(entry)).alias("weights"),
            (count_if(~col("ample")) + 1).alias("fewest"),
        )
        self._wordings = materialize(templates)
        # Terms contain only letters, digits and dots, so they need no escaping.
        terms_sql = "', '".join(
            sorted({row.term for row in index.select("term").collect()})
        )
        self._known = expr(
            f"array_distinct(filter(words, word -> word IN ('{terms_sql}')))"
        )

    def suspect(self, texts: DataFrame) -> DataFrame:
        """Return texts that may contain a match, with one row per candidate template."""
        return self._paired(texts).select(*texts.columns)

    def promising(self, passages: DataFrame) -> DataFrame:
        """Return passages that may match as a whole, with one row per candidate template."""
        may_match = _cosine_upper_bound() >= self._threshold
        return self._paired(passages, may_match).select(*passages.columns)

    def windows(self, texts: DataFrame) -> DataFrame:
        """Return sliding windows of ``words`` whose cosine times coverage may reach the threshold.

        Each window is as long as its template. The stride is one word, or an eighth of the template
        length for long templates.
        """
        pairs = self._paired(texts, _template_coverage() ** 1.5 >= self._threshold)
        last_start = F.size("words") - col("length") + 1
        stride = expr("greatest(int(length / 8), 1)")
        starts = array_union(sequence(lit(1), last_start, stride), array(last_start))
        spans = pairs.filter(last_start > 1).withColumn("start", explode(starts))
        spans = spans.withColumn("words", F.slice("words", "start", "length"))
        spans = _with_shared_terms(
            spans.filter(arrays_overlap("words", "anchors")), "words"
        )
        may_match = _template_coverage() * _cosine_upper_bound() >= self._threshold
        return spans.filter(when(F.size("held") >= col("fewest"), may_match)).select(
            *texts.columns
        )

    def _paired(
        self, passages: DataFrame, extra_condition: Column | bool = True
    ) -> DataFrame:
        """Join passages to the templates they sufficiently cover, with shared terms in ``held``."""
        anchors = self._wordings.select(
            "wording", "fewest", explode("anchors").alias("term")
        )
        pairs = passages.withColumn("known", self._known)
        pairs = pairs.withColumn("term", explode_outer("known"))
        pairs = pairs.join(broadcast(anchors), "term").filter(
            F.size("known") >= col("fewest")
        )
        pairs = _with_shared_terms(
            pairs.join(broadcast(self._wordings.drop("fewest")), "wording")
        )
        has_distinctive_term = exists(
            "held", lambda term: term.rlike(DISTINCTIVE_TERM_PATTERN)
        )
        first_anchor = get(array_intersect("anchors", "held"), 0)
        # CASE branches run in order, so cheap checks reject most pairs before the expensive ones.
        return pairs.filter(
            when(F.size("held") < col("fewest"), False)
            .when(col("term") != first_anchor, False)
            .when(_template_coverage() < self._threshold**2, False)
            .when(
                is_significant_overlap(
                    F.size("held"), col("size"), has_distinctive_term
                ),
                extra_condition,
            )
        )


def _with_shared_terms(pairs: DataFrame, terms_col: str = "known") -> DataFrame:
    """Add the terms shared with the template as ``held``. The explode prevents re-evaluation."""
    shared_terms = array_intersect(map_keys("weights"), terms_col)
    return pairs.withColumn("held", explode(array(shared_terms)))


def _template_coverage() -> Column:
    weights = transform("held", lambda term: col("weights")[term].share)
    return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight * weight)


def _cosine_upper_bound() -> Column:
    """Bound cosine similarity by giving each term not in the template the minimum weight, 1."""

    def make_accumulator(dot: Column, squared_norm: Column) -> Column:
        return struct(dot.alias("dot"), squared_norm.alias("square"))

    def accumulate(acc: Column, x: Column) -> Column:
        return make_accumulator(
            acc.dot + x.weight * x.share, acc.square + x.weight * x.weight - 1
        )

    def get_term_weights(term: Column) -> Column:
        entry = col("weights")[term]
        count = F.size("words") - F.size(array_remove("words", term))
        return struct(
            ((1 + log(count)) * entry.idf).alias("weight"), entry.share.alias("share")
        )

    initial = make_accumulator(lit(0.0), F.size(array_distinct("words")).cast("double"))
    weights = transform("held", get_term_weights)
    return aggregate(
        weights, initial, accumulate, lambda acc: acc.dot / sqrt(acc.square)
    )
