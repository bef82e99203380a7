"""Detect each file's licence from its own notice, falling back to the nearest ancestor folder's licence file.

Notices are matched to templates by cosine similarity of sparse TF-IDF vectors over unigrams and bigrams.
IDF is computed over the templates, since that is what distinguishes licences and it keeps a file's
result independent of the rest of the corpus. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.llm.corpus import prepare_texts
from linkloom.llm.expressions import let
from linkloom.llm.licence_texts import TEMPLATES
from linkloom.plans.lineage import store
from linkloom.plans.skew import balanced_join, first_per_group

# Keyword fragments that mark a line as a candidate for template matching.
LICENCE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|permission|redistribut|warrant|creative commons"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser))?$"
SENTENCE_BREAK = r"(?<=[.!?;])\s+"
# Keyword lines at most this many lines apart belong to the same header.
HEADER_GAP_LINES = 4
# Label for a licence file that matches no template. It still overrides licences in ancestor folders.
UNKNOWN = "Unknown"
# Many open-source licences also start with this notice, so it applies only when nothing else matches.
FALLBACK_LICENCE = "Proprietary"


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as (licence, text), including an SPDX tag for each licence."""
    rows = [
        F.struct(F.lit(licence).alias("licence"), F.lit(text).alias("text"))
        for licence, variants in TEMPLATES.items()
        for text in (*variants, f"SPDX-License-Identifier: {licence}")
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def scan_licences(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.7
) -> DataFrame:
    """Return (doc_id, path, licence, similarity, source_id) for input rows of (doc_id, path, text).

    A notice matches if its similarity is at least `min_similarity`. Below that threshold, a single line
    still matches if it contains all of a template's unigrams and bigrams, regardless of other content.

    `source_id` identifies the file that declares the licence. `licence`, `similarity` and `source_id` are
    null if no licence applies. If a folder has several licence files, the best match is used, with ties
    broken by smallest id. Null text is treated as empty, and a file with a null path neither inherits nor
    propagates a licence. Rows with a null id are dropped, rows are deduplicated by id, and empty input
    returns no rows.
    """
    is_licence_file = F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False))
    files = prepare_texts(files, "path").withColumns(
        {"folder": _parent_folder(F.col("path")), "is_licence_file": is_licence_file}
    )
    templates = (
        standard_templates(files.sparkSession) if templates is None else templates
    )
    notice = F.posexplode(
        _extract_notices(F.col("text"), F.col("is_licence_file"))
    ).alias("notice", "text")
    metadata_cols = {
        "chars": F.length("text"),
        "is_line": ~F.col("text").contains("\n"),
    }
    notices = files.select("doc_id", notice).withColumns(metadata_cols)
    matches = template_similarities(
        notices, templates, "doc_id", "notice", *metadata_cols
    )
    is_similar = F.col("similarity") >= min_similarity
    # Prefer a full header over one of its lines, since several licences may start with the same line.
    longest_first = F.when(is_similar, F.col("chars")).desc_nulls_last()
    match_order = [
        F.col("licence") == FALLBACK_LICENCE,
        longest_first,
        F.desc("similarity"),
        "licence",
    ]
    best_matches = first_per_group(
        matches.filter(is_similar | F.expr("is_line AND coverage = 1")),
        ["doc_id"],
        match_order,
    )

    licence = F.coalesce("licence", F.when(F.col("is_licence_file"), UNKNOWN))
    licence_struct = F.struct(
        licence.alias("licence"), "similarity", F.col("doc_id").alias("source_id")
    )
    own_licence = F.when(licence.isNotNull(), licence_struct).alias("own")
    file_licences = store(
        files.join(best_matches, "doc_id", "left").select(
            "doc_id", "path", "folder", "is_licence_file", own_licence
        )
    )
    with_inherited = balanced_join(
        file_licences, store(_resolve_folder_licences(file_licences)), "folder", "left"
    )
    return with_inherited.withColumn("found", F.coalesce("own", "inherited")).select(
        "doc_id", "path", "found.*"
    )


def template_similarities(
    notices: DataFrame, templates: DataFrame, *keys: str
) -> DataFrame:
    """Return (*keys, licence, similarity, coverage) for every `text` and template that share a term.

    `coverage` is the weighted fraction of the template's terms that appear in the text.
    """
    templates = (
        templates.select("licence", "text")
        .dropna()
        .distinct()
        .withColumn("template", F.xxhash64("text"))
    )
    template_count = templates.count()
    template_terms = _term_counts(templates, "licence", "template")
    doc_frequencies = store(
        template_terms.groupBy("term").agg(F.count("*").alias("templates"))
    )

    def compute_normalised_tfidf(counts: DataFrame, *vector_keys: str) -> DataFrame:
        idf = 1 + F.log((1 + template_count) / (1 + F.coalesce("templates", F.lit(0))))
        weight = (1 + F.log("count")) * idf
        norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*vector_keys)))
        weighted = balanced_join(counts, doc_frequencies, "term", "left").withColumn(
            "weight", weight / norm
        )
        return weighted.filter("templates IS NOT NULL").select(
            *vector_keys, "term", "weight"
        )

    postings = store(
        compute_normalised_tfidf(
            template_terms, "licence", "template"
        ).withColumnRenamed("weight", "template_weight")
    )
    shared_terms = balanced_join(
        compute_normalised_tfidf(_term_counts(notices, *keys), *keys), postings, "term"
    )
    # Round so that Spark's floating-point summation order does not affect tie-breaking.
    cosine = F.round(F.sum(F.col("weight") * F.col("template_weight")), 9).alias(
        "similarity"
    )
    coverage = F.round(F.sum(F.col("template_weight") ** 2), 9).alias("coverage")
    return (
        shared_terms.groupBy(*keys, "licence", "template")
        .agg(cosine, coverage)
        .drop("template")
    )


def _parent_folder(path: Column) -> Column:
    """Return the parent folder of `path`, with empty and `.` segments removed."""
    segments = F.array_remove(F.array_remove(F.split(path, "/"), ""), ".")
    return F.array_join(
        F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0))), "/"
    )


def _extract_notices(text: Column, is_licence_file: Column) -> Column:
    """Extract keyword lines and sentences, headers spanning nearby keyword lines, and a licence file's full text."""

    def build_candidates(lines: Column, keyword_indices: Column) -> Column:
        def is_header_boundary(line_index: Column, adjacent_index: Column) -> Column:
            return F.coalesce(
                F.abs(line_index - adjacent_index) > HEADER_GAP_LINES, F.lit(True)
            )

        starts = F.filter(
            keyword_indices,
            lambda line_index, i: is_header_boundary(
                line_index, F.get(keyword_indices, i - 1)
            ),
        )
        ends = F.filter(
            keyword_indices,
            lambda line_index, i: is_header_boundary(
                line_index, F.get(keyword_indices, i + 1)
            ),
        )
        spans = F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start + 1)
        )
        headers = F.transform(spans, lambda span: F.array_join(span, "\n"))
        sentences = F.flatten(
            F.transform(
                keyword_indices,
                lambda line_index: F.split(F.get(lines, line_index), SENTENCE_BREAK),
            )
        )
        keyword_sentences = F.filter(
            sentences, lambda sentence: sentence.rlike(LICENCE_KEYWORD_PATTERN)
        )
        return F.concat(
            F.transform(keyword_indices, lambda line_index: F.get(lines, line_index)),
            headers,
            keyword_sentences,
        )

    def extract_from_lines(lines: Column) -> Column:
        keyword_indices = F.array_compact(
            F.transform(
                lines, lambda line, i: F.when(line.rlike(LICENCE_KEYWORD_PATTERN), i)
            )
        )
        return let(keyword_indices, lambda indices: build_candidates(lines, indices))

    full_text = F.array_compact(F.array(F.when(is_licence_file, text)))
    return F.array_distinct(
        F.concat(let(F.split(text, "\n"), extract_from_lines), full_text)
    )


def _term_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Count unigrams and bigrams, repartitioning by `keys` first to avoid shuffling the exploded terms."""

    def append_bigrams(words: Column) -> Column:
        bigrams = F.zip_with(
            words,
            F.slice(words, 2, F.size(words)),
            lambda a, b: F.concat(a, F.lit(" "), b),
        )
        return F.concat(words, F.array_compact(bigrams))

    terms = let(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0),
        append_bigrams,
    )
    return (
        df.repartition(*keys)
        .select(*keys, F.explode(terms).alias("term"))
        .groupBy(*keys, "term")
        .count()
    )


def _resolve_folder_licences(files: DataFrame) -> DataFrame:
    """Resolve each folder's licence from its nearest ancestor with a licence file, including the folder itself."""
    licence_files = files.filter("is_licence_file").selectExpr(
        "folder AS ancestor", "own AS inherited"
    )
    declared_licences = first_per_group(
        licence_files,
        ["ancestor"],
        [F.desc("inherited.similarity"), "inherited.source_id"],
    )
    folders = (
        files.select("folder")
        .dropna()
        .distinct()
        .withColumn("steps", F.array_remove(F.split("folder", "/"), ""))
    )
    folder_depths = folders.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size("steps")))
    )
    ancestors = folder_depths.selectExpr(
        "folder", "depth", "array_join(slice(steps, 1, depth), '/') AS ancestor"
    )
    nearest = first_per_group(
        balanced_join(ancestors, store(declared_licences), "ancestor"),
        ["folder"],
        [F.desc("depth")],
    )
    return nearest.select("folder", "inherited")
