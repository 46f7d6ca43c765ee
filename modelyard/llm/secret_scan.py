"""Detect and redact credentials using regex rules and formats learned from labelled examples.

Three rules match credentials by their context or pattern. The tokens they match in a corpus, along
with examples of well-known formats, are used to train one automaton per label. The remaining long
tokens in the corpus train a background automaton for ordinary text. Every long token is scored
against all automata, so credentials are detected even without identifying context.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.automata import ALPHABET, Automaton, infer_automaton
from modelyard.llm.credential_examples import ORDINARY_LABEL, generate_standard_examples
from modelyard.llm.frames import (
    with_text_annotations,
    bounded_sample,
    stored,
    iter_text_slices,
    temp_column_name,
    replace_text,
)
from modelyard.llm.segments import merge_spans
from modelyard.llm.texts import TextBuffer, to_code_point_offsets, replace_spans

# Each rule is (kind, pattern, minimum length). The pattern's only capture group is the secret.
RULES = (
    (
        "assign",
        rb"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", rb"(AKIA[A-Z0-9]+)", 18),
    ("hex", rb"([0-9a-f]{16,})", 16),
)
RULE_KINDS = tuple(kind for kind, _, _ in RULES)

SHORTEST_TOKEN = 16
LONGEST_EXAMPLE = 512
FEWEST_EXAMPLES = 32
# Prior odds that a long token is an ordinary word or identifier rather than a credential.
ORDINARY_ODDS = 1000

Span = tuple[int, int, str]


class CredentialFormat(NamedTuple):
    """A credential format: its automaton and the length of its longest example."""

    label: str
    automaton: Automaton
    longest: int


class FormatModel(NamedTuple):
    """Learned credential formats and an optional background automaton for ordinary long tokens."""

    formats: list[CredentialFormat]
    ordinary: Automaton | None

    def score(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's most likely format and its log odds against the best background model.

        The background models are ordinary text and random characters in no known format. Every
        token is scored by every automaton, whose end probabilities model token length. Length
        beyond a format's longest example is not penalised further, because the penalty would
        outweigh any prefix match.
        """
        best_format = np.zeros(len(starts), np.int64)
        best_scores = np.full(len(starts), -np.inf)
        for index, fmt in enumerate(self.formats):
            scores = fmt.automaton.log_likelihood(data, starts, lengths, fmt.longest)
            best_format[scores > best_scores] = index
            best_scores = np.maximum(best_scores, scores)
        background_scores = -lengths * math.log(len(ALPHABET))
        if self.ordinary is not None:
            matched = np.flatnonzero(np.isfinite(best_scores))
            scores = self.ordinary.log_likelihood(
                data, starts[matched], lengths[matched]
            )
            background_scores[matched] = np.maximum(
                background_scores[matched], scores + math.log(ORDINARY_ODDS)
            )
        return best_format, best_scores - background_scores


def learn_formats(examples: Iterable[tuple[str, str]]) -> FormatModel:
    """Infer one automaton per label from ``(label, token)`` examples.

    The ``ordinary`` label marks non-secret tokens. Nulls, tokens with characters other than
    letters, digits, ``_`` and ``-``, and labels with fewer than ``FEWEST_EXAMPLES`` distinct tokens
    are skipped.
    """
    tokens_by_label = defaultdict(set)
    for label, token in examples:
        if label and token and not token.encode().translate(None, ALPHABET):
            tokens_by_label[label].add(token.encode())
    formats = {
        label: CredentialFormat(
            label, infer_automaton(list(tokens)), max(map(len, tokens))
        )
        for label, tokens in sorted(tokens_by_label.items())
        if len(tokens) >= FEWEST_EXAMPLES
    }
    ordinary = formats.pop(ORDINARY_LABEL, None)
    return FormatModel(list(formats.values()), ordinary and ordinary.automaton)


def _find_rule_spans(
    column: pa.Array, texts: TextBuffer, whole_matches: bool = False
) -> list[Span]:
    """Return the rule matches as byte spans within the batch, in rule order."""
    spans = []
    binary_column = column.cast(pa.large_binary())
    for kind, pattern, min_length in RULES:
        matching_rows = pc.indices_nonzero(
            pc.match_substring_regex(binary_column, pattern)
        ).to_pylist()
        for row in matching_rows:
            for match in re.compile(pattern).finditer(
                texts.data, *texts.offsets[row : row + 2]
            ):
                if len(match[1]) >= min_length:
                    spans.append((*match.span(0 if whole_matches else 1), kind))
    return spans


def _find_candidate_tokens(
    texts: TextBuffer, rule_spans: list[Span]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each long token's start, length and number of bytes covered by ``rule_spans``."""
    starts, ends = texts.runs(ALPHABET)
    is_long = ends - starts >= SHORTEST_TOKEN
    starts, ends = starts[is_long], ends[is_long]
    is_covered = np.zeros(len(texts.data), bool)
    for start, end, _ in rule_spans:
        is_covered[start:end] = True
    covered_offsets = np.flatnonzero(is_covered)
    return (
        starts,
        ends - starts,
        np.searchsorted(covered_offsets, ends)
        - np.searchsorted(covered_offsets, starts),
    )


def extract_labelled_tokens(docs: DataFrame) -> DataFrame:
    """Return ``(label, token)`` rows for rule matches, labelling other long tokens ``ordinary``."""
    schema = pa.schema({"label": pa.string(), "token": pa.string()})

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for column in (
            batch[0][rows] for batch in batches for rows in iter_text_slices(batch[0])
        ):
            texts = TextBuffer(column)
            spans = _find_rule_spans(column, texts)
            starts, lengths, n_covered = _find_candidate_tokens(texts, spans)
            unmatched = zip(
                starts[n_covered == 0].tolist(), lengths[n_covered == 0].tolist()
            )
            spans += [
                (start, start + length, ORDINARY_LABEL) for start, length in unmatched
            ]
            rows = [
                {"label": kind, "token": texts.data[start:end]}
                for start, end, kind in spans
                if end - start <= LONGEST_EXAMPLE
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return docs.select(F.col("text").cast("string")).mapInArrow(
        label_batches, "label string, token string"
    )


def fit_formats(docs: DataFrame, examples_per_label: int = 512) -> FormatModel:
    """Learn the standard credential formats and those found in a corpus.

    The whole corpus is labelled. Training uses at most ``examples_per_label`` distinct tokens for
    each of its four labels, sampled by hash.
    """
    tokens = stored(extract_labelled_tokens(docs).distinct())
    examples = generate_standard_examples()
    for label in (*RULE_KINDS, ORDINARY_LABEL):
        label_tokens = tokens.where(F.col("label") == label)
        examples += bounded_sample(label_tokens, examples_per_label).collect()
    return learn_formats(examples)


def _iter_secret_spans(
    column: pa.Array,
    model: FormatModel,
    min_log_odds: float,
    whole_matches: bool = False,
) -> Iterator[tuple[int, bytes, list[Span]]]:
    """Yield ``(row, text, spans)`` per text with secrets, sorting byte spans by start, then rule."""
    texts = TextBuffer(column)
    spans = _find_rule_spans(column, texts, whole_matches)
    starts, lengths, n_covered = _find_candidate_tokens(texts, spans)
    best_format, log_odds = model.score(
        np.frombuffer(texts.data, np.uint8), starts, lengths
    )
    for index in np.flatnonzero((log_odds >= min_log_odds) & (n_covered < lengths)):
        kind = f"like_{model.formats[best_format[index]].label}"
        spans.append((starts[index], starts[index] + lengths[index], kind))
    spans_by_row = defaultdict(list)
    for start, end, kind in sorted(spans, key=lambda span: span[0]):
        row = texts.row_at(start)
        spans_by_row[row].append(
            (start - texts.offsets[row], end - texts.offsets[row], kind)
        )
    return ((row, texts[row], row_spans) for row, row_spans in spans_by_row.items())


def find_secrets(
    docs: DataFrame,
    model: FormatModel | None = None,
    *,
    min_log_odds: float = 6.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column of ``(kind, start, end)`` spans in code points of ``text``.

    Spans are sorted by start, with ties in ``RULES`` order. Each rule's matches are leftmost and
    non-overlapping, but matches from different rules may overlap. A token that the rules do not
    fully cover is reported as ``like_<label>`` if its log odds are at least ``min_log_odds``. If
    ``model`` is omitted, one is fitted on ``docs``, which requires an extra pass over the data.

    An assignment's span covers its value; with ``whole_matches`` it starts at the keyword instead.

    Every row is scanned in full and independently, including duplicate rows and rows with nulls.
    Null or empty text has no secrets, and empty input gives empty output. Other columns are
    preserved, but an existing ``secrets`` column is overwritten.
    """
    model = model or fit_formats(docs)

    def scan(column: pa.Array) -> dict:
        secrets = [[] for _ in range(len(column))]
        for row, text, spans in _iter_secret_spans(
            column, model, min_log_odds, whole_matches
        ):
            char_spans = to_code_point_offsets(
                text, np.array([span[:2] for span in spans])
            ).tolist()
            secrets[row] = [
                (span[2], *char_span) for span, char_span in zip(spans, char_spans)
            ]
        return {"secrets": secrets}

    return with_text_annotations(
        docs, "text", scan, "secrets array<struct<kind string, start int, end int>>"
    )


def redact_secrets(
    docs: DataFrame,
    model: FormatModel | None = None,
    *,
    min_log_odds: float = 6.0,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace the spans detected by :func:`find_secrets` with ``placeholder``, merging overlaps.

    All rows and columns are preserved, ``n_chars`` is updated to match the redacted text, and rows
    without secrets are unchanged.
    """
    model, redacted_col = model or fit_formats(docs), temp_column_name()

    def redact(column: pa.Array) -> dict:
        redacted = [None] * len(column)
        for row, text, spans in _iter_secret_spans(column, model, min_log_odds):
            merged = merge_spans(*np.array([span[:2] for span in spans]).T)
            redacted[row] = replace_spans(text, zip(*merged), placeholder.encode())
        return {redacted_col: redacted}

    annotated_df = with_text_annotations(docs, "text", redact, f"{redacted_col} string")
    return replace_text(annotated_df, F.col(redacted_col)).drop(redacted_col)
