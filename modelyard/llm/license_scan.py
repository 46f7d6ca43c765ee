"""Detect each file's licence from its own notice, or inherit it from the nearest licence file.

Passages are matched to templates by cosine similarity of sparse TF-IDF vectors over unigrams and
bigrams, implemented as a join on terms. Passages are deduplicated before the join and prefiltered
with the template weights, so only those that can reach the minimum score are joined. IDF is
computed over the licences rather than the corpus: it should measure how well a term distinguishes
licences, and a file's match should not depend on the other files in the input.

Inheritance is resolved by joining each distinct directory's ancestors to the directories that
contain a licence file.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.frames import with_text_annotations, deduplicate_by_id, stored
from modelyard.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from modelyard.operators.joins import join_lookup
from modelyard.runtime import create_local_df

UNRECOGNISED_LICENSE = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying|copyright)([-_][a-z0-9-]+(\.\d+)?)?(\.(txt|md|rst|lesser))?$"
_COMMENT_PATTERN = (
    r"(?ms)/\*.*?(?:\*/|\Z)|<!--.*?(?:-->|\Z)|(?:^[ \t]*+(?:#|//|--|;)[^\n]*+\n?)++"
)
_BLANK_LINE_PATTERN = r"\n[^\w\n]*+\n"
_SENTENCE_END_PATTERN = r"\n|(?<=[.;])\s++(?=[A-Z])"
_BARE_VERSION_PATTERN = r"(?i)(?:version|v|[\W\d_])*+"
# Scores are rounded to nine decimal places before they are compared.
_ROUNDING_TOLERANCE = 1e-9


def _words(text: str) -> list[str]:
    normalized = text.lower().replace("licence", "license")
    return [
        word.removesuffix(".0")
        for word in re.findall(r"[^\W\d_]+|\d+(?:\.\d+)?", normalized)
    ]


def _unigrams_and_bigrams(words: list[str]) -> Iterator[str]:
    return chain(words, map(" ".join, pairwise(words)))


def count_terms(text: str) -> Counter:
    """Count unigrams and bigrams of words and version numbers, treating ``2.0`` as ``2``."""
    return Counter(_unigrams_and_bigrams(_words(text)))


def _compute_template_weights(
    templates: Sequence[tuple[str, str]],
) -> tuple[dict, dict, float]:
    """Return per-term IDF, postings of unit-vector template weights, and the unknown-term IDF."""
    term_freqs = [count_terms(text) for _, text in templates]
    pairs = {
        (term, name) for (name, _), tf in zip(templates, term_freqs) for term in tf
    }
    doc_freq = Counter(term for term, _ in pairs)
    n_licenses = len({name for name, _ in templates})
    idf = {
        term: 1 + math.log((1 + n_licenses) / (1 + n)) for term, n in doc_freq.items()
    }
    postings = {term: [] for term in idf}
    for template_id, ((name, _), tf) in enumerate(zip(templates, term_freqs)):
        weights = {term: (1 + math.log(n)) * idf[term] for term, n in tf.items()}
        norm = math.hypot(*weights.values())
        for term, weight in weights.items():
            postings[term].append((template_id, name, weight / norm))
    return idf, postings, 1 + math.log(1 + n_licenses)


class _PassagePrefilter:
    """Uses template weights to prune text that cannot reach ``min_score`` before any shuffle."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_score: float):
        self.idf, postings, self.unknown_idf = _compute_template_weights(templates)
        self.numbers = {
            term: np.array([p[0] for p in items]) for term, items in postings.items()
        }
        self.units = {
            term: np.array([p[2] for p in items]) for term, items in postings.items()
        }
        self.wordings = {tuple(_words(text)) for _, text in templates}
        self.least = min_score - _ROUNDING_TOLERANCE

    def _greatest_sum(self, contributions: dict[str, np.ndarray]) -> float:
        if not contributions:
            return 0.0
        template_ids = np.concatenate([self.numbers[term] for term in contributions])
        return np.bincount(
            template_ids, np.concatenate(list(contributions.values()))
        ).max()

    def may_hold_match(self, text: str) -> bool:
        """Return whether any span of the text could match a template.

        By Cauchy-Schwarz, the cosine similarity is at most the norm of the template's unit vector
        restricted to the terms that occur in the text.
        """
        known_terms = set(
            filter(self.idf.__contains__, _unigrams_and_bigrams(_words(text)))
        )
        squared_norm = self._greatest_sum(
            {term: self.units[term] ** 2 for term in known_terms}
        )
        return math.sqrt(squared_norm) >= self.least

    def product(self, counts: Counter) -> float:
        """Return the maximum dot product of the TF-IDF vector with any template's unit vector."""
        known_terms = filter(self.idf.__contains__, counts)
        weights = {
            term: (1 + math.log(counts[term])) * self.idf[term] for term in known_terms
        }
        return self._greatest_sum(
            {term: w * self.units[term] for term, w in weights.items()}
        )

    def needed(self, counts: Counter) -> float:
        """Return the minimum dot product a passage with these term counts needs to match."""
        weights = (
            (1 + math.log(n)) * self.idf.get(t, self.unknown_idf)
            for t, n in counts.items()
        )
        return self.least * math.hypot(*weights)

    def admits(self, passage: str) -> bool:
        """Return whether the whole passage reaches the minimum score for some template."""
        counts = count_terms(passage)
        return self.product(counts) >= self.needed(counts)

    def is_lookalike(self, passage: str) -> bool:
        """Return whether a passage is a likely false positive.

        Flags bare version numbers and single non-acronym words, unless they match a template
        exactly. For example, the heading "v2.0" scores highly against "GPL v2", and the German
        "Mit." against "MIT License".
        """
        words = tuple(_words(passage))
        if words in self.wordings:
            return False
        is_plain_word = len(words) == 1 and not passage.isupper()
        return is_plain_word or bool(re.fullmatch(_BARE_VERSION_PATTERN, passage))


def _iter_paragraph_spans(text: str, prefilter: _PassagePrefilter) -> Iterator[str]:
    """Yield each paragraph, then the multi-paragraph spans that can match a template.

    A span may have any length, but its first and last paragraphs must each contribute a template
    term. It stops growing once its norm is so large that it could not match even with all the
    template terms in the text.
    """
    offsets = [
        0,
        *(
            offset
            for gap in re.finditer(_BLANK_LINE_PATTERN, text)
            for offset in gap.span()
        ),
        len(text),
    ]
    spans = list(zip(offsets[::2], offsets[1::2]))
    yield from (text[start:end] for start, end in spans)
    if len(spans) == 1:
        return
    paragraphs = [
        (start, end, words)
        for start, end in spans
        if (words := _words(text[start:end]))
    ]
    max_product = prefilter.product(count_terms(text))
    for first, (start, _, words) in enumerate(paragraphs):
        counts = Counter(_unigrams_and_bigrams(words))
        only_in_first = set(filter(prefilter.idf.__contains__, counts))
        for last in range(first + 1, len(paragraphs)):
            prev_word, (_, end, words) = words[-1], paragraphs[last]
            added_terms = [f"{prev_word} {words[0]}", *_unigrams_and_bigrams(words)]
            has_new_term = any(
                term in prefilter.idf and term not in counts for term in added_terms
            )
            counts.update(added_terms)
            only_in_first.difference_update(added_terms)
            if last == first + 1 and added_terms[0] in prefilter.idf:
                only_in_first.add(added_terms[0])
            if (
                not only_in_first
                or (min_product := prefilter.needed(counts)) > max_product
            ):
                break
            if has_new_term and prefilter.product(counts) >= min_product:
                yield text[start:end]


def _extract_candidate_passages(
    text: str, is_license_file: bool, prefilter: _PassagePrefilter
) -> list[str]:
    """Return the comment blocks, paragraph spans and sentences that pass the prefilter.

    For a licence file, the full text is also a candidate.
    """
    if not prefilter.may_hold_match(text):
        return []
    blocks = [text] if is_license_file else re.findall(_COMMENT_PATTERN, text)
    spans = [
        span
        for block in {text, *blocks}
        for span in _iter_paragraph_spans(block, prefilter)
    ]
    passages = {
        p.strip() for p in (*blocks, *spans, *re.split(_SENTENCE_END_PATTERN, text))
    }
    return sorted(
        p for p in passages if prefilter.admits(p) and not prefilter.is_lookalike(p)
    )


def _with_passages(files: DataFrame, prefilter: _PassagePrefilter) -> DataFrame:
    """Add ``directory``, ``is_license_file`` and ``passages`` columns, and drop ``text``."""

    def extract_passages(texts: pa.Array, is_license_file: pa.Array) -> dict:
        rows = zip(texts.to_pylist(), is_license_file.to_pylist())
        return {
            "passages": [_extract_candidate_passages(*row, prefilter) for row in rows]
        }

    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    parent_parts = F.slice("parts", 1, F.size("parts") - 1)
    parsed = files.withColumn("parts", path_parts).withColumns(
        {
            "directory": F.when(F.size("parts") > 0, F.array_join(parent_parts, "/")),
            "is_license_file": F.try_element_at("parts", F.lit(-1)).rlike(
                _LICENSE_FILE_PATTERN
            ),
        }
    )
    annotated = with_text_annotations(
        parsed,
        "text",
        extract_passages,
        "passages array<string>",
        along=["is_license_file"],
    )
    return annotated.drop("text", "parts")


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> tuple[DataFrame, float]:
    """Return an inverted index of template weights by term, and the IDF for unknown terms."""
    idf, postings, unknown_idf = _compute_template_weights(templates)
    rows = (
        {"term": term, "idf": idf[term], "postings": postings[term]} for term in idf
    )
    schema = "term string, idf double, postings array<struct<number int, name string, unit double>>"
    return create_local_df(spark, rows, schema), unknown_idf


def match_passages(
    passages: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Match each distinct ``(digest, passage)`` row to its most similar template.

    Returns ``digest``, ``score``, ``license`` and ``n_terms`` (the number of shared terms).
    Passages that share no terms with any template are omitted.
    """
    index, unknown_idf = _build_template_index(passages.sparkSession, templates)

    def count_batch_terms(texts: pa.Array) -> dict:
        return {
            "terms": [list(count_terms(text).items()) for text in texts.to_pylist()]
        }

    term_counts = with_text_annotations(
        passages,
        "passage",
        count_batch_terms,
        "terms array<struct<term string, n int>>",
    )
    weight = (1 + F.log("n")) * F.coalesce("idf", F.lit(unknown_idf))
    # Safe to broadcast: the index is about the size of the caller's in-memory template list.
    terms = term_counts.select("digest", F.inline("terms")).join(
        F.broadcast(index), "term", "left"
    )
    norms = terms.groupBy("digest").agg(F.sqrt(F.sum(weight * weight)).alias("norm"))
    dot_products = (
        terms.select("digest", weight.alias("weight"), F.inline("postings"))
        .groupBy("digest", "number", F.col("name").alias("license"))
        .agg(
            F.expr("sum(weight * unit)").alias("product"), F.count("*").alias("n_terms")
        )
    )
    score = F.round(F.col("product") / F.col("norm"), 9).alias("score")
    best = F.max(F.struct(score, "license", "n_terms")).alias("best")
    return (
        dot_products.join(norms, "digest")
        .groupBy("digest")
        .agg(best)
        .select("digest", "best.*")
    )


def _detect_file_licenses(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_score: float
) -> DataFrame:
    """Return the best match for each file that has one.

    Licence grants rank above "All rights reserved", then matches rank by shared terms and score.
    """
    passages = files.select("doc_id", F.explode("passages").alias("passage"))
    passages = passages.withColumn("digest", F.sha2("passage", 256))
    matches = match_passages(passages.drop("doc_id").distinct(), templates)
    matched = join_lookup(
        passages, matches.where(F.col("score") >= min_score), ["digest"], "inner"
    )
    is_grant = F.col("license") != ALL_RIGHTS_RESERVED
    best = F.max(F.struct(is_grant, "n_terms", "score", "license")).alias("best")
    return (
        matched.groupBy("doc_id")
        .agg(best)
        .select("doc_id", "best.license", "best.score")
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Map each directory to the match of the nearest licence file in it or an ancestor, if any."""
    license_info = F.struct("score", "license", F.col("path").alias("license_path"))
    directory_licenses = (
        files.where("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.max(license_info).alias("verdict"))
    )
    ancestors = (
        files.select("directory")
        .where("directory IS NOT NULL")
        .distinct()
        .withColumn("parts", F.split("directory", "/"))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("parts"))))
        .selectExpr(
            "directory", "depth", "array_join(slice(parts, 1, depth), '/') AS ancestor"
        )
    )
    candidates = join_lookup(ancestors, directory_licenses, ["ancestor"], "inner")
    return candidates.groupBy("directory").agg(
        F.max_by("verdict", "depth").alias("inherited")
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    min_score: float = 0.6,
) -> DataFrame:
    """Detect the licence of each ``(doc_id, path, text)`` row using ``(license, text)`` templates.

    Returns ``doc_id``, ``path``, ``license``, its cosine ``score``, the ``license_path`` of the
    file that declares it, and its ``origin``: ``notice``, ``license_file``, ``inherited`` or
    ``none``. The full text is searched for notices. A licence file that matches no template is
    reported as ``NOASSERTION`` and still overrides licences from parent directories.

    A null or empty text declares no licence, and a file with no path inherits none. Ties are broken
    by greatest licence name, then path. Rows with a null id are dropped, and duplicate ids are
    resolved by keeping the greatest text. Empty input gives empty output; other columns are
    ignored.
    """
    deduped = deduplicate_by_id(
        files.select("doc_id", "path", "text"), "doc_id", "text", "path"
    )
    scanned = stored(_with_passages(deduped, _PassagePrefilter(templates, min_score)))
    declared = join_lookup(
        scanned, _detect_file_licenses(scanned, templates, min_score), ["doc_id"]
    )
    fallback = F.when(F.col("is_license_file"), UNRECOGNISED_LICENSE)
    declared = declared.withColumn("license", F.coalesce("license", fallback))

    has_own_license = F.col("license").isNotNull()
    own_license = F.struct("score", "license", F.col("path").alias("license_path"))
    resolved = F.when(has_own_license, own_license).otherwise(F.col("inherited"))
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(has_own_license, "notice")
        .when(F.col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return join_lookup(
        declared, _resolve_inherited_licenses(declared), ["directory"]
    ).select(
        "doc_id",
        "path",
        *(
            resolved[field].alias(field)
            for field in ("license", "score", "license_path")
        ),
        origin.alias("origin"),
    )
