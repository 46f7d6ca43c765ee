"""Tests for matching licence notices to templates and inheriting from the nearest licence file."""

import math
import random
import re
import textwrap
from collections import Counter

from pyspark.sql import functions as F

from modelyard.llm.license_scan import match_passages, scan_licenses, count_terms
from modelyard.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tests.support import values

LICENSE_TEXTS = dict(reversed(TEMPLATES))


def _make_files_df(spark, path_text_pairs):
    rows = [(n, *row) for n, row in enumerate(path_text_pairs)]
    return spark.createDataFrame(rows, ["doc_id", "path", "text"])


def test_sparse_cosine_similarity_matches_dense_reference(spark):
    templates = [
        ("A", "use it freely, use it well"),
        ("B", "never use it"),
        ("B", "do not copy"),
    ]
    passages = ["Use it freely!", "never, never copy it or lend it", "unrelated"]
    term_license_pairs = {
        (term, name) for name, text in templates for term in count_terms(text)
    }
    doc_freq = Counter(term for term, _ in term_license_pairs)

    def compute_tfidf(text):
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(3 / (1 + doc_freq[term])))
            for term, n in count_terms(text).items()
        }
        return Counter(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    def find_best_match(passage):
        return max(
            (
                round(
                    sum(
                        w * compute_tfidf(text)[term]
                        for term, w in compute_tfidf(passage).items()
                    ),
                    9,
                ),
                name,
            )
            for name, text in templates
        )

    passages_df = spark.createDataFrame(enumerate(passages), ["digest", "passage"])
    matches_df = match_passages(passages_df, templates)
    assert values(matches_df, "digest", "score", "license") == [
        (n, *find_best_match(passages[n])) for n in (0, 1)
    ]


def test_in_file_notice_takes_precedence_over_nearest_license_file(spark):
    header = "# Copyright 2020 Example. All rights reserved.\n#\n# "
    header += LICENSE_TEXTS["BSD-3-Clause"].replace("\n", "\n#") + "\nx = 1\n"
    cases = [
        (
            "p/LICENSE",
            f"Copyright (c) Example\n\n{LICENSE_TEXTS['MIT']}",
            "MIT",
            "license_file",
        ),
        ("p/a.py", "x = 1", "MIT", "inherited"),
        ("./p//deep/er/b.py", None, "MIT", "inherited"),
        ("p/c.py", header, "BSD-3-Clause", "notice"),
        ("p/d.c", "// SPDX-License-Identifier: GPL-2.0\nint x;", "GPL-2.0", "notice"),
        ("p/license.py", "A driving licence is needed.", "MIT", "inherited"),
        ("p/vendor/COPYING.txt", LICENSE_TEXTS["GPL-3.0"], "GPL-3.0", "license_file"),
        ("p/vendor/lib/e.c", "", "GPL-3.0", "inherited"),
        ("p/vendored/f.c", "", "MIT", "inherited"),
        ("p/own/LICENCE", "Ask us first.", "NOASSERTION", "license_file"),
        ("p/own/g.c", "", "NOASSERTION", "inherited"),
        (
            "q/h.md",
            "Words. " * 90_000 + "Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "notice",
        ),
        (
            "q/i.md",
            "(c) Example Ltd. All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "notice",
        ),
        ("q/j.md", "Words.", None, "none"),
    ]
    rows = [(n, *row[:2]) for n, row in enumerate(cases)]
    files_df = spark.createDataFrame(rows, ["doc_id", "path", "text"])
    results = scan_licenses(files_df).orderBy("doc_id").collect()
    assert [(row.license, row.origin) for row in results] == [row[2:] for row in cases]
    assert results[7].license_path == "p/vendor/COPYING.txt"


def test_each_template_matches_its_own_license(spark):
    file_formats = {"a.py": "/* {} */\nx = 1\n", "COPYING": "{}"}
    files = [
        (f"{n}/{filename}", file_format.format(license_text))
        for n, (_, license_text) in enumerate(TEMPLATES)
        for filename, file_format in file_formats.items()
    ]
    results = scan_licenses(_make_files_df(spark, files)).orderBy("doc_id").collect()
    expected = [(name, 1.0) for name, _ in TEMPLATES for _ in file_formats]
    assert [(row.license, row.score) for row in results] == expected


def test_scan_matches_exhaustive_scoring_with_custom_templates(spark):
    rng = random.Random(0)
    templates = [
        ("A", "use it freely, use it well"),
        ("B", "never use it"),
        ("B", "do not copy"),
    ]
    vocabulary = "use it freely well never do not copy or lend".split()
    lines = [" ".join(rng.choices(vocabulary, k=rng.randint(2, 5))) for _ in range(400)]
    files_df = _make_files_df(spark, (("a.txt", line) for line in lines))
    scored_df = match_passages(
        files_df.selectExpr("doc_id AS digest", "text AS passage"), templates
    )
    scores = values(scored_df, "digest", "score", "license")
    for min_score in (0.3, 0.7):
        notices_df = scan_licenses(files_df, templates, min_score=min_score).where(
            "origin = 'notice'"
        )
        expected = [row for row in scores if row[1] >= min_score]
        assert expected and values(notices_df, "doc_id", "score", "license") == expected


def test_bare_version_or_common_word_is_not_a_notice(spark):
    expected_by_line = dict.fromkeys(["## v2.0", "V3", "Version 2.0", "Mit."])
    expected_by_line |= {"MIT": "MIT", "unlicense": "Unlicense", "GPL v3": "GPL-3.0"}
    files_df = _make_files_df(
        spark, (("NEWS.md", f"{line}\n\nIt runs faster.") for line in expected_by_line)
    )
    assert values(scan_licenses(files_df), "doc_id", "license") == list(
        enumerate(expected_by_line.values())
    )


def test_detects_line_wrapped_headers_without_comment_markers(spark):
    prose = "\n\n".join(
        f"Step {n} of the guide shows how to use this tool." for n in range(40)
    )
    texts, expected = [], []
    for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause"):
        clauses = re.split(
            r" (?=Redistributions|Neither)", " ".join(LICENSE_TEXTS[name].split())
        )
        wrapped = "\n\n".join(textwrap.fill(clause, 72) for clause in clauses)
        header = f"Copyright 2020 Example. All rights reserved.\n\n{wrapped}"
        variants = [
            f'"""\n{header}\n"""\nx = 1\n',
            f"{prose}\n\n{header}\n\n{prose}",
            header.replace("\n", "\r\n\r\n"),
        ]
        texts += variants
        expected += [(name, 1.0)] * len(variants)
    result_df = scan_licenses(
        _make_files_df(spark, (("a.txt", text) for text in texts))
    )
    assert [
        (row.license, row.score) for row in result_df.orderBy("doc_id").collect()
    ] == expected


def test_handles_edge_case_rows(spark, awkward):
    tied_license_files = [
        (8, "LICENSE-MIT", "MIT License"),
        (9, "LICENSE-ISC", "ISC License"),
    ]
    files_df = awkward.withColumn(
        "path", F.expr("get(array('x', NULL, '', '/'), int(doc_id) % 4)")
    )
    files_df = files_df.unionByName(
        spark.createDataFrame(tied_license_files, ["doc_id", "path", "text"]), True
    )
    licenses = dict(values(scan_licenses(files_df), "doc_id", "license"))
    assert licenses == dict.fromkeys(range(1, 8)) | {4: "MIT", 8: "MIT", 9: "ISC"}
    assert scan_licenses(files_df.limit(0)).isEmpty()
