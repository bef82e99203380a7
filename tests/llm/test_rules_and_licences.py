"""Test the operators that use only built-in Spark expressions. All pages, notices and authors are synthetic."""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest

from linkloom.llm import queries
from linkloom.llm.corpus import read_corpus_table
from linkloom.llm.licence_texts import TEMPLATES
from linkloom.llm.licences import scan_licences, template_similarities
from linkloom.llm.quality_rules import clean_lines
from tests.llm.made_up import documents, generate_prose, add_input_noise, words

FILES_SCHEMA = "doc_id bigint, path string, text string"


def reference_quality_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def wrap_in_header_comment(text: str) -> str:
    return (
        "# Copyright 2020 Nobody. All rights reserved.\n#\n"
        + textwrap.indent(textwrap.fill(text), "# ")
        + "\nx = 1"
    )


def test_quality_metrics_match_reference(spark, texts):
    rng = random.Random(4)
    repetitive_texts = {
        100 + n: "".join(rng.choices(["a ", "b ", "a\n", "#\t"], [9, 2, 2, 1], k=n))
        for n in range(1, 90)
    }
    corpus = texts | repetitive_texts
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    rows = clean_lines(add_input_noise(documents(spark, corpus))).collect()
    assert Counter(row.doc_id for row in rows) == Counter([*corpus, 2, 3, 31, None])
    for row in rows:
        assert tuple(row[name] for name in metric_cols) == reference_quality_metrics(
            corpus.get(row.doc_id, corpus[1])
        )
        assert not (row.kept and row.base_failed)


def test_removes_bad_lines_then_rejects_documents_with_excessive_removal(
    spark, no_docs
):
    body = generate_prose(random.Random(5), 80).split("\n")
    mention = "The court found that the privacy policy of the firm had never been shown to any of its many customers."
    junk = [
        "Home | News | Shop",
        " Log in ",
        "Read our Privacy Policy.",
        "BUY!!! NOW!!! $$$",
        "Posted in misc",
    ]
    corpus = {
        1: "\n".join([*junk[:2], *body, "", mention, *junk[2:]]),
        2: "\n".join([*junk, "A single good line."]),
    }
    page, menu = sorted(clean_lines(documents(spark, corpus)).collect())
    assert page.kept and page.cleaned_text == "\n".join([*body, "", mention])
    assert (page.navigation_lines, page.boilerplate_lines, page.punctuation_lines) == (
        2,
        1,
        2,
    )
    assert (menu.base_failed, menu.kept, menu.cleaned_text) == (
        False,
        False,
        "A single good line.",
    )
    assert clean_lines(no_docs).isEmpty()


def test_quality_rules_match_labels_without_shuffle(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    report_df = queries.line_rule_report(spark, data_dir)
    plan = report_df.filter("kept")._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow", plan) and plan.count("split(") == 1
    rows = (
        report_df.filter("n_words >= 20")
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert (
        np.mean([row.kept for row in rows if row.quality == 1 and not row.base_failed])
        >= 0.99
    )
    assert np.mean([row.kept for row in rows if row.quality == 0]) <= 0.15


def test_template_similarities_match_dense_tf_idf_cosines(frame):
    templates = [
        ("one", "Use it freely, use it well."),
        ("two", "Do not use it"),
        ("three", "nothing alike"),
    ]
    notices = [
        (1, "Please use it freely!"),
        (2, "do not use it"),
        (3, "unrelated"),
        (4, ""),
    ]

    def count_terms(text: str) -> Counter:
        tokens = re.findall(r"\w+", text.lower())
        return Counter([*tokens, *zip(tokens, tokens[1:])])

    def compute_tf_idf(text: str) -> dict:
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        weights = {
            term: (1 + np.log(n)) * (1 + np.log(4 / (1 + doc_freq[term])))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / np.linalg.norm([*weights.values()])
            for term, weight in weights.items()
        }

    cosines = {
        (doc_id, licence): sum(
            weight * compute_tf_idf(template).get(term, 0)
            for term, weight in compute_tf_idf(text).items()
        )
        for doc_id, text in notices
        for licence, template in templates
    }
    input_dfs = frame(notices, "doc_id bigint, text string"), frame(
        templates, "licence string, text string"
    )
    actual = {
        row[:2]: row.similarity
        for row in template_similarities(*input_dfs, "doc_id").collect()
    }
    assert actual == pytest.approx(
        {pair: cosine for pair, cosine in cosines.items() if cosine}
    )


def test_files_use_own_licence_or_inherit_from_nearest_directory(frame, as_if_huge):
    cases = [
        ("a/LICENSE", "MIT License\n\n" + TEMPLATES["MIT"][-1], "MIT", 0),
        ("a/main.py", "x = 1", "MIT", 0),
        ("/a//deep/./er/null.py", None, "MIT", 0),
        ("a/vendor/COPYING.txt", TEMPLATES["GPL-2.0"][-1], "GPL-2.0", 3),
        ("a/vendor/lib/empty.c", "", "GPL-2.0", 3),
        ("a/vendored/other.c", "She lost her driving licence.", "MIT", 0),
        ("a/vendor/own.c", "// SPDX-License-Identifier: MPL-2.0", "MPL-2.0", 6),
        ("a/odd/LICENSE", "Ask us first.", "Unknown", 7),
        ("a/odd/file", "x", "Unknown", 7),
        ("b/LICENSE-1", "Released under the MIT License.", "MIT", 9),
        ("b/LICENSE-2", "Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0", 10),
        ("b/tie", "x", "MIT", 9),
        ("ab/alone", "x", None, None),
        ("", "x", None, None),
        (None, "x", None, None),
        (
            None,
            generate_prose(random.Random(6), 20_000) + "\nAll rights reserved.",
            "Proprietary",
            15,
        ),
    ]
    for licence, variants in TEMPLATES.items():
        cases.append(
            (
                f"a/{len(cases)}.py",
                wrap_in_header_comment(variants[-1]),
                licence,
                len(cases),
            )
        )
    files_df = add_input_noise(
        frame(
            [(doc_id, path, text) for doc_id, (path, text, _, _) in enumerate(cases)],
            FILES_SCHEMA,
        )
    )
    rows = sorted(scan_licences(files_df).collect())
    assert [(row.path, row.licence, row.source_id) for row in rows] == [
        (case[0], *case[2:]) for case in cases
    ]


def test_detects_notice_alongside_copyright_holder_and_year(frame):
    cases = [
        ("Copyright 2020 Acme Inc. All rights reserved.", "Proprietary"),
        (
            "/* (c) 1999-2020 Acme Rocket Works and Jo Doe, all rights reserved */",
            "Proprietary",
        ),
        (
            "Copyright 2020 Acme Rocket Works - Released under the MIT License - All Rights Reserved",
            "MIT",
        ),
        (
            "Copyright 2020 Jo Doe, Acme Rocket Works. Under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        ("Copyright 2020 Acme Inc.", None),
        ("All seats are reserved for those with rights or a permission.", None),
    ]
    files = [(doc_id, f"a/{doc_id}.c", text) for doc_id, (text, _) in enumerate(cases)]
    rows = sorted(
        scan_licences(
            frame([*files, (99, "a/LICENSE", TEMPLATES["MPL-2.0"][-1])], FILES_SCHEMA)
        ).collect()
    )
    expected = [
        (licence, doc_id) if licence else ("MPL-2.0", 99)
        for doc_id, (_, licence) in enumerate(cases)
    ]
    assert [(row.licence, row.source_id) for row in rows[:-1]] == expected


def test_root_licence_applies_to_all_files_with_a_path(frame):
    files = [
        (1, "LICENCE.md", TEMPLATES["Apache-2.0"][-1]),
        (2, "x", ""),
        (3, "a/b/c", ""),
        (4, None, ""),
    ]
    assert [
        row.source_id
        for row in sorted(scan_licences(frame(files, FILES_SCHEMA)).collect())
    ] == [1, 1, 1, None]
    assert scan_licences(frame([], FILES_SCHEMA)).isEmpty()
