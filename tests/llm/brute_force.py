"""Brute-force reference implementations used to verify the corpus operators."""

import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction

import numpy as np


def groups(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Return each node's degree and the smallest ID in its connected component."""
    neighbours = {node: set() for node in ids}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {node: (len(neighbours[node]), component_ids[node]) for node in neighbours}


def jaccard_groups(
    texts: Mapping[int, str | None],
    threshold: Fraction = Fraction(4, 5),
    shingle_size: int = 5,
) -> dict[int, tuple[int, int, int]]:
    """Return each document's shingle count, degree and cluster ID under Jaccard similarity."""
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair
        for ids in inverted_index.values()
        for pair in itertools.combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n >= threshold * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    return {
        doc_id: (len(shingles[doc_id]), *rest)
        for doc_id, rest in groups(shingles, edges).items()
    }


def cosine_groups(
    rows: list[tuple], threshold: float = 0.93
) -> dict[int, tuple[int, int]]:
    """Return the degree and cluster ID of each ``(vec_id, embedding, label)`` row."""
    valid_rows = [
        (vec_id, np.array(vector, float), label)
        for vec_id, vector, label in rows
        if label is not None
        and any(vector or ())
        and np.isfinite(np.array(vector, float)).all()
    ]
    edges = [
        (a, b)
        for (a, u, label_a), (b, v, label_b) in itertools.combinations(valid_rows, 2)
        if (label_a, len(u)) == (label_b, len(v))
        and u @ v / np.sqrt((u @ u) * (v @ v)) >= threshold
    ]
    return groups([row[0] for row in rows], edges)


def remove_repeated_spans(
    texts: Mapping[int, str | None], window: int
) -> dict[int, tuple[list, bytes]]:
    """Return each document's removed byte spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        remaining = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        results[doc_id] = (
            [match.span() for match in re.finditer(b"x+", mask)],
            remaining,
        )
    return results


def measure_contamination(
    texts: Iterable[str | None], items: Iterable[tuple], window: int = 10
) -> list[tuple[int, int, list[str]]]:
    """Return each text's word count, contaminated word count and sorted matching item IDs."""

    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - window + 1, 1) if tokens else 0):
            ngram_index[tokens[start : start + window]].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    results = []
    for tokens in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[tokens[start : start + length]]
        results.append(
            (
                len(tokens),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def find_secrets_by_rule(text: str | None) -> list[tuple[str, int, int]]:
    """Return the spans matched by the three regex rules, ordered by start offset, then by rule."""
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_regex, re.ASCII | re.IGNORECASE), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
