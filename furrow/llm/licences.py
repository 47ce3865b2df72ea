"""Per-file licence detection using only built-in Spark functions.

Headers and licence files are matched to templates by cosine similarity of sparse TF-IDF vectors. A
file that declares no licence inherits from the licence file in its nearest enclosing directory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    log,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from furrow.llm.frames import row_key, repartition_texts
from furrow.llm.licence_sieve import (
    DISTINCTIVE_TERM_PATTERN,
    CosinePrefilter,
    is_significant_overlap,
)
from furrow.llm.licence_templates import RIGHTS_RESERVED, build_default_templates
from furrow.operators.frames import materialize_summary, union_all
from furrow.operators.joins import join_salted, join_summary
from furrow.sources.scratch import materialize

UNRECOGNISED = "NOASSERTION"
LICENCE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w.-]*|\.(txt|md|rst|lesser|lib))?$"
)
PARAGRAPH_END = r"\n[ \t\r]*\n"
SENTENCE_END = rf"[.!?][\"')\]]*\s|{PARAGRAPH_END}"

# Number of leading paragraphs searched for a licence file's title, and maximum words in a notice.
TITLE_PARAGRAPHS, NOTICE_WORDS = 3, 100

# Relax the prefilter bounds so that rounding errors cannot drop a passage at the threshold.
ROUNDING_TOLERANCE = 1e-6


def scan_licences(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.6
) -> DataFrame:
    """Detect the licence of each row of ``doc_id``, ``path`` and ``text``.

    ``templates`` has the columns ``licence`` and ``text`` and defaults to the common licences. A
    passage is a sentence, line, paragraph, entire text, or template-length window of words. Each
    passage is matched to its most similar template, provided the cosine similarity reaches
    ``min_similarity`` and rests on more than one or two incidental words. When ranking a file's
    passages or a directory's licence files, a licence outranks a plain rights-reserved statement,
    then stronger evidence ranks higher. Ties are broken by ascending licence name. If a licence
    file's title names a licence that has only notice templates, that match outranks a full-text
    match for a related licence.

    Returns one row per input row: ``doc_id``, ``path``, ``licence``, ``similarity``, ``origin``
    (``own``, ``inherited`` or ``none``) and the ``directory`` it was inherited from. An unmatched
    licence file propagates ``NOASSERTION``, blocking inheritance from parent directories. A null or
    empty text can only inherit a licence, and a null path never inherits. Duplicate rows and null
    ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    templates = (
        build_default_templates(files.sparkSession) if templates is None else templates
    )
    index = _build_template_index(templates)
    files = _with_path_metadata(
        repartition_texts(files.select("doc_id", "path", "text"))
    )
    own_matches = _best_match_per_file(files, index, min_similarity)
    file_matches = materialize(files.drop("text").join(own_matches, "key", "left"))
    file_matches = join_salted(
        file_matches, _resolve_inherited_licences(file_matches), "folder", "left"
    )
    is_inherited = col("own").isNull() & col("above").isNotNull()
    match = coalesce("own", "above.match")
    origin = (
        when(is_inherited, "inherited").when(match.isNotNull(), "own").otherwise("none")
    )
    return file_matches.select(
        "doc_id",
        "path",
        match["licence"].alias("licence"),
        match["similarity"].alias("similarity"),
        origin.alias("origin"),
        when(is_inherited, col("above.directory")).alias("directory"),
    )


def _with_path_metadata(files: DataFrame) -> DataFrame:
    """Add each file's row ``key``, parent ``folder`` and a ``governs`` flag for licence files."""
    segments = array_remove(array_remove(split("path", "/"), ""), ".")
    is_licence_file = coalesce(
        try_element_at(segments, lit(-1)).rlike(LICENCE_FILE_PATTERN), lit(False)
    )
    folder = array_join(F.slice(segments, 1, greatest(size(segments) - 1, lit(0))), "/")
    return files.withColumns(
        {"key": row_key("path", "text"), "folder": folder, "governs": is_licence_file}
    )


def _words(text: Column | str) -> Column:
    """Extract lowercase words and numbers, normalising "2.0" to "2" and "licence" to "license"."""
    normalised = regexp_replace(lower(text), r"\.0\b(?<=\d\.0)", "")
    normalised = replace(normalised, lit("licence"), lit("license"))
    return regexp_extract_all(normalised, lit(r"\p{L}++|\d++(?:\.\d++)*+"), 0)


def _split_files(files: DataFrame, *delimiters: str) -> DataFrame:
    """Split files on each delimiter separately and return the ``words`` of each passage."""
    passages = array_distinct(
        concat(*(split("text", pattern) for pattern in delimiters))
    )
    exploded = files.select("key", explode(passages).alias("text"))
    return exploded.select("key", _words("text").alias("words"))


def _candidate_passages(files: DataFrame, prefilter: CosinePrefilter) -> DataFrame:
    """Return each candidate passage's ``text``. ``searched`` flags it for sliding-window search."""

    def flag_passages(passages: DataFrame, *flag_names: str) -> DataFrame:
        flags = (
            lit(name in flag_names).alias(name)
            for name in ("declared", "searched", "title")
        )
        return passages.select("key", *flags, array_join("words", " ").alias("text"))

    files = files.withColumn("words", _words("text"))
    candidates = prefilter.suspect(files.filter("NOT governs")).select("key", "text")
    candidates = repartition_texts(materialize(candidates.distinct()))
    # Licence files are mostly duplicates, so deduplicating passages is cheaper than prefiltering.
    licence_files = repartition_texts(
        materialize(files.filter("governs").select("key", "text"))
    )
    leading_paragraphs = F.slice(
        split("text", f"(?:{PARAGRAPH_END})\\s*"), 1, TITLE_PARAGRAPHS
    )
    titles = licence_files.select("key", explode(leading_paragraphs).alias("text"))
    passage_dfs = [
        flag_passages(candidates.withColumn("words", _words("text")), "searched"),
        flag_passages(
            prefilter.promising(
                _split_files(candidates, PARAGRAPH_END, SENTENCE_END, r"\n")
            )
        ),
        flag_passages(licence_files.withColumn("words", _words("text")), "declared"),
        flag_passages(_split_files(titles, PARAGRAPH_END, r"\n"), "title"),
        flag_passages(_split_files(licence_files, PARAGRAPH_END), "searched"),
        flag_passages(_split_files(licence_files, SENTENCE_END, r"\n")),
    ]
    return union_all(passage_dfs)


def _term_frequencies(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each ``term`` in ``words``."""
    counts = (
        texts.select(*keys, explode("words").alias("term"))
        .groupBy(*keys, "term")
        .count()
    )
    return counts.select(*keys, "term", (1 + log("count")).alias("tf"))


def _with_norm(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys)))
    return terms.withColumns({"weight": weight, "norm": norm})


def _build_template_index(templates: DataFrame) -> DataFrame:
    """Index the TF-IDF ``weight`` of each ``term``, with its template's ``norm`` and ``size``.

    IDF is computed over the templates only, since they are the collection being searched. A file's
    licence is therefore independent of the other files in the scan.
    """
    unique_templates = templates.select("licence", "text").dropna().distinct()
    n_templates = unique_templates.count()
    keys = ["licence", "wording", "length"]
    unique_templates = unique_templates.withColumns(
        {"wording": md5("text"), "words": _words("text")}
    )
    unique_templates = unique_templates.withColumn("length", size("words")).coalesce(1)
    doc_freq = count("*").over(Window.partitionBy("term"))
    n_terms = count("*").over(Window.partitionBy(*keys))
    terms = _term_frequencies(unique_templates, keys).withColumn(
        "idf", 1 + log((1 + n_templates) / (1 + doc_freq))
    )
    return materialize_summary(_with_norm(terms, keys).withColumn("size", n_terms))


def _best_match_per_file(
    files: DataFrame, index: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each file's best match, if any. Passages are deduplicated before scoring."""
    prefilter = CosinePrefilter(index, min_similarity - ROUNDING_TOLERANCE)
    passages = materialize(_candidate_passages(files, prefilter))
    passages = passages.withColumn("source", _digest("declared", "searched", "text"))
    sources = repartition_texts(materialize(passages.drop("key", "title").distinct()))
    windows = prefilter.windows(
        sources.filter("searched").select("source", _split_words())
    )
    windows = windows.select("source", array_join("words", " ").alias("text"))
    windows = windows.withColumns({"declared": lit(False), "excerpt": lit(True)})
    candidates = (
        sources.drop("searched").withColumn("excerpt", lit(False)).unionByName(windows)
    )
    candidates = materialize(
        candidates.withColumn("passage", _digest("declared", "excerpt", "text"))
    )
    unique_passages = candidates.drop("source").distinct().select("*", _split_words())
    passage_matches = materialize(
        _match_passages(unique_passages, index, min_similarity)
    )
    source_matches = join_salted(
        candidates.select("source", "passage", "excerpt"), passage_matches, "passage"
    )
    source_matches = source_matches.groupBy("source", "excerpt", "match.licence")
    source_matches = materialize(source_matches.agg(F.min("match").alias("match")))
    file_matches = join_salted(
        passages.select("key", "source", "title"), source_matches, "source"
    )
    full_text_licences = {
        row.licence for row in index.filter(col("length") > NOTICE_WORDS).collect()
    }
    has_title_priority = col("title") & ~col("licence").isin(sorted(full_text_licences))
    file_matches = file_matches.withColumn(
        "match", col("match").withField("untitled", ~has_title_priority)
    )
    # Windows are sized to fit the template, so report a window's similarity only when no other
    # passage matches the licence.
    similarity = F.min(struct("excerpt", "match"))["match"]["similarity"]
    best_match = F.min("match").withField("similarity", similarity).alias("match")
    return (
        file_matches.groupBy("key", "licence")
        .agg(best_match)
        .groupBy("key")
        .agg(F.min("match").alias("own"))
    )


def _split_words() -> Column:
    return split("text", " ").alias("words")


def _digest(*columns: str) -> Column:
    return md5(concat_ws(" ", *columns))


def _match_passages(
    passages: DataFrame, index: DataFrame, min_similarity: float
) -> DataFrame:
    """Match each passage to its most similar template. Better ``match`` structs sort first."""
    keys = ["passage", "declared", "excerpt"]
    vectors = _term_frequencies(passages.repartition("passage"), keys)
    vectors = join_summary(
        vectors, index.select("term", "idf").distinct(), ["term"], "left"
    )
    # Out-of-vocabulary terms, such as names or years, get the minimum IDF.
    vectors = _with_norm(vectors.fillna({"idf": 1.0}), ["passage"])
    vectors = vectors.selectExpr(*keys, "term", "weight / norm AS share")
    cosine = F.round(F.sum(col("share") * col("weight") / col("norm")), 9)
    # Skip the overlap check for files named as licence files, which may contain a single word.
    is_significant = col("declared") | is_significant_overlap(
        *map(col, ("shared", "size", "telling"))
    )
    # Scale window scores by coverage: ordinary prose such as "was released under the terms"
    # matches only part of a template.
    score = col("similarity") * when(col("excerpt"), col("coverage")).otherwise(1.0)
    similarities = (
        join_summary(vectors, index, ["term"])
        .groupBy(*keys, "licence", "wording", "size")
        .agg(
            cosine.alias("similarity"),
            F.round(F.max("norm"), 9).alias("norm"),
            F.round(F.sum((col("weight") / col("norm")) ** 2), 9).alias("coverage"),
            count("*").alias("shared"),
            bool_or(col("term").rlike(DISTINCTIVE_TERM_PATTERN)).alias("telling"),
        )
        .filter((score >= min_similarity) & is_significant)
    )
    match = _match_struct(
        col("licence"), col("similarity"), col("similarity") * col("norm")
    )
    best_match = F.min(struct(-col("similarity"), match.alias("match")))
    return similarities.groupBy("passage").agg(best_match["match"].alias("match"))


def _match_struct(licence: Column, similarity: Column, evidence: Column) -> Column:
    return struct(
        licence.isin(RIGHTS_RESERVED, UNRECOGNISED).alias("grants_nothing"),
        lit(True).alias("untitled"),
        (-evidence).alias("doubt"),
        licence.alias("licence"),
        similarity.alias("similarity"),
    )


def _resolve_inherited_licences(file_matches: DataFrame) -> DataFrame:
    """Return the match of the nearest licence file in or above each ``folder``, as ``above``."""
    fallback_match = _match_struct(lit(UNRECOGNISED), lit(0.0), lit(0.0))
    licence_dirs = file_matches.filter("governs").groupBy(
        col("folder").alias("directory")
    )
    licence_dirs = licence_dirs.agg(
        F.min(coalesce("own", fallback_match)).alias("match")
    )
    segments = array_remove(split("folder", "/"), "")
    ancestors = transform(
        sequence(lit(0), size(segments)),
        lambda depth: array_join(F.slice(segments, 1, depth), "/"),
    )
    folders = file_matches.select("folder").dropna().distinct()
    folder_ancestors = materialize(
        folders.select("*", posexplode(ancestors).alias("depth", "directory"))
    )
    nearest = max_by(struct("directory", "match"), "depth").alias("above")
    return (
        join_salted(folder_ancestors, licence_dirs, "directory")
        .groupBy("folder")
        .agg(nearest)
    )
