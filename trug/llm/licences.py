"""Per-file licence detection using only DataFrame operations.

Headers, licence files and lines with licence keywords are matched to templates by the cosine similarity of their
sparse TF-IDF vectors. A file that declares no licence inherits from the nearest ancestor directory with a licence file.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trug.llm.licence_templates import TEMPLATES
from trug.operators.skew import salted_join
from trug.workspace import materialize_as_parquet

# Assigned to a licence file that matches no template. It overrides the licences of ancestor directories.
UNRECOGNISED = "NOASSERTION"
LICENCE_FILE_PATTERN = r"(?i)(?:^|/)(?:un)?(?:licen[cs]e|copying)(?:[-_][^/.]*)?(?:\.(?:txt|md|rst|lesser))?$"
LICENCE_KEYWORDS = ("licen", "rights reserved", "public domain")
# A header consists of a file's leading comments and docstrings. An unterminated block extends to the end of the file.
BLOCK_COMMENT_DELIMITERS = {
    r"/\*": r"\*/",
    "<!--": "-->",
    r"\(\*": r"\*\)",
    r"\{-": r"-\}",
    '"{3}': '"{3}',
    "'{3}": "'{3}",
}
BLOCK_COMMENT_PATTERN = "|".join(
    rf"{opening}.*?(?:{closing}|\z)"
    for opening, closing in BLOCK_COMMENT_DELIMITERS.items()
)
LINE_COMMENT_PATTERN = r"(?:#|//|\*|--|;|%|<\?)[^\n]*+"
HEADER_PATTERN = (
    rf"(?s)\A\uFEFF?(?:\s*+(?:{BLOCK_COMMENT_PATTERN}|{LINE_COMMENT_PATTERN}))*+"
)
PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
# The copyright holder is irrelevant to the licence, so the statement is stripped up to the end of its sentence.
COPYRIGHT_PATTERN = r"copyright (?:\(c\)|©|[0-9]{4})[^\n]*?(?=\. |all rights|\n|$)"
TERM_PATTERN = r"[0-9]++(?:\.[0-9]++)?|[\p{L}\p{N}]+"
# A passage at or above this similarity declares that licence, even if another passage in the file matches better.
VERBATIM_THRESHOLD = 0.9


def _is_licence_file() -> Column:
    return F.coalesce(F.col("path").rlike(LICENCE_FILE_PATTERN), F.lit(False))


def _extract_passages(files: DataFrame) -> DataFrame:
    """Extract each file's distinct lower-case ``passages`` that might declare a licence.

    These are the header (or a licence file's full text), both whole and by paragraph, and lines with licence keywords.
    """
    text = F.col("text")
    notice = F.array_remove(
        F.array(
            F.when(_is_licence_file(), text).otherwise(
                F.regexp_extract(text, HEADER_PATTERN, 0)
            )
        ),
        "",
    )
    paragraphs = F.flatten(
        F.transform(
            notice,
            lambda full_text: F.array_append(
                F.split(full_text, PARAGRAPH_BREAK_PATTERN), full_text
            ),
        )
    )
    keyword_lines = F.filter(
        F.split(text, "\n"),
        lambda line: reduce(or_, map(line.contains, LICENCE_KEYWORDS)),
    )
    candidates = F.concat(paragraphs, keyword_lines)
    passages = F.transform(
        candidates, lambda passage: F.regexp_replace(passage, COPYRIGHT_PATTERN, "")
    )
    lowercased = files.select(
        "doc_id", "path", F.lower(F.coalesce(text, F.lit(""))).alias("text")
    )
    return lowercased.select(
        "doc_id", "path", F.array_distinct(passages).alias("passages")
    )


def _term_frequencies(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` per key and ``term`` (unigram or bigram) in ``passage``."""
    words = F.col("words")
    bigrams = F.transform(
        words, lambda word, index: F.concat(word, F.lit(" "), F.get(words, index + 1))
    )
    return (
        texts.select(
            *keys,
            F.regexp_extract_all("passage", F.lit(TERM_PATTERN), 0).alias("words"),
        )
        .select(
            *keys, F.explode(F.concat(words, F.array_compact(bigrams))).alias("term")
        )
        .groupBy(*keys, "term")
        .agg((1 + F.log(F.count("*"))).alias("tf"))
    )


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index from ``term`` to its ``idf`` across licences and L2-normalised template ``postings``."""
    rows = [
        F.struct(
            F.lit(licence).alias("licence"),
            F.lit(template_id).alias("template"),
            F.lit(text.lower()).alias("passage"),
        )
        for licence, template_texts in templates.items()
        for template_id, text in enumerate(
            [f"SPDX-License-Identifier: {licence}", *template_texts]
        )
    ]
    terms = _term_frequencies(
        spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows))),
        ["licence", "template"],
    )
    idf = 1 + F.log(
        len(templates)
        / F.size(F.collect_set("licence").over(Window.partitionBy("term")))
    )
    weight = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(weight**2).over(Window.partitionBy("licence", "template")))
    posting = F.struct(
        "licence", "template", "length", (weight / F.col("length")).alias("unit")
    )
    weighted_terms = terms.withColumn("idf", idf).withColumn("length", norm)
    return weighted_terms.groupBy("term", "idf").agg(
        F.collect_list(posting).alias("postings")
    )


def match_notices(
    notices: DataFrame, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> DataFrame:
    """Return the ``licence`` and ``similarity`` of each distinct ``notice`` with a match among its ``passages``.

    Each passage is matched to its most similar template. The passage with the largest template overlap is selected, so
    a full grant outranks a preceding "all rights reserved". Ties are broken by licence name. The sorted ``licences``
    array holds the best match and any other licence that a passage matches almost verbatim.
    """
    passage_keys = ["notice", "number"]
    terms = _term_frequencies(
        notices.select("notice", F.posexplode("passages").alias("number", "passage")),
        passage_keys,
    )
    # Broadcast the index, whose size depends only on the templates. Out-of-vocabulary terms get the maximum IDF.
    weighted_terms = terms.join(
        F.broadcast(_build_template_index(notices.sparkSession, templates)),
        "term",
        "left",
    ).withColumn(
        "weight", F.col("tf") * F.coalesce("idf", 1 + F.log(F.lit(len(templates))))
    )
    normalised_weight = F.col("weight") / F.sqrt(
        F.sum(F.col("weight") ** 2).over(Window.partitionBy(*passage_keys))
    )
    similarity = F.col("similarity")
    match = F.struct(
        (-F.round(similarity * F.col("length"), 6)).alias("rank"), "licence", similarity
    )
    verbatim_licences = F.collect_set(
        F.when(F.col("match.similarity") >= VERBATIM_THRESHOLD, F.col("match.licence"))
    )
    licences = F.sort_array(F.array_union("stated", F.array("best.licence")))
    return (
        weighted_terms.withColumn("own_unit", normalised_weight)
        .select(*passage_keys, "own_unit", F.inline("postings"))
        .groupBy(*passage_keys, "licence", "template", "length")
        .agg(F.round(F.sum(F.col("own_unit") * F.col("unit")), 9).alias("similarity"))
        .filter(similarity >= min_similarity)
        .groupBy(*passage_keys)
        .agg(
            F.min_by(match, F.struct(-similarity, "licence", "template")).alias("match")
        )
        .groupBy("notice")
        .agg(F.min("match").alias("best"), verbatim_licences.alias("stated"))
        .select("notice", "best.licence", "best.similarity", licences.alias("licences"))
    )


def _resolve_inherited_licences(files: DataFrame) -> DataFrame:
    """Resolve the ``inherited`` licence of each ``directory`` from the nearest licence file in it or an ancestor."""
    best_match = F.min(
        F.struct(
            (-F.zeroifnull("similarity")).alias("rank"), "path", "licence", "similarity"
        )
    )
    directory_licences = (
        files.filter("is_licence_file")
        .withColumn("stated", F.explode("licences"))
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(
            best_match.withField(
                "licences", F.sort_array(F.collect_set("stated"))
            ).alias("declared")
        )
    )
    depths = F.explode(F.sequence(F.lit(0), F.size("directory"))).alias("depth")
    ancestors = materialize_as_parquet(
        files.select("directory").dropna().distinct()
    ).select("directory", depths)
    ancestors = ancestors.withColumn(
        "ancestor", F.slice("directory", 1, F.col("depth"))
    )
    candidates = salted_join(ancestors, directory_licences, ["ancestor"])
    return candidates.groupBy("directory").agg(
        F.max_by("declared", "depth").alias("inherited")
    )


def scan_licences(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Detect the licence of each file in a DataFrame with ``doc_id``, ``path`` and ``text`` columns.

    Returns ``doc_id``, ``path``, ``licence``, ``similarity``, ``origin``, ``declared_in`` and ``licences``. The last
    five are null if no licence applies.

    Paths are slash-separated and start with the repository. ``origin`` is ``own`` or ``inherited``, and
    ``declared_in`` is the path of the file that declares the licence. If a directory has several licence files, the
    one with the highest similarity is used, with ties broken by path. ``licences`` lists every licence declared by
    the file, or by that directory's licence files; filter on it to honour all of them.

    Null or empty texts declare no licence, and files with a null path inherit none. Null ids and duplicate rows
    are preserved, empty input gives empty output, and other columns are ignored.
    """
    if not templates:
        raise ValueError("at least one template is needed")
    file_passages = materialize_as_parquet(_extract_passages(files)).withColumn(
        "notice", F.unhex(F.sha2(F.to_json("passages"), 256))
    )
    # Deduplicate notices so that each is scored once, however many files contain it.
    matches = match_notices(
        file_passages.select("notice", "passages").distinct(), templates, min_similarity
    )

    path_parts = F.split("path", "/")
    derived_columns = {
        "is_licence_file": _is_licence_file(),
        "licence": F.coalesce("licence", F.when(_is_licence_file(), UNRECOGNISED)),
        "licences": F.coalesce(
            "licences", F.when(_is_licence_file(), F.lit([UNRECOGNISED]))
        ),
        "directory": F.slice(path_parts, 1, F.array_size(path_parts) - 1),
    }
    file_licences = salted_join(
        file_passages.drop("passages"), matches, ["notice"], "left"
    ).drop("notice")
    file_licences = materialize_as_parquet(file_licences.withColumns(derived_columns))

    has_own_licence = F.col("licence").isNotNull()
    licence, similarity, path, licences = (
        F.when(has_own_licence, F.col(name)).otherwise(F.col("inherited")[name])
        for name in ("licence", "similarity", "path", "licences")
    )
    return salted_join(
        file_licences, _resolve_inherited_licences(file_licences), ["directory"], "left"
    ).select(
        "doc_id",
        "path",
        licence.alias("licence"),
        similarity.alias("similarity"),
        F.when(has_own_licence, "own")
        .when(F.col("inherited").isNotNull(), "inherited")
        .alias("origin"),
        path.alias("declared_in"),
        licences.alias("licences"),
    )
