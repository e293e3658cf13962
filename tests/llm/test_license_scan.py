"""Tests for license detection. The notices are synthetic and absent from the training data."""

import math
import random
import re
from pathlib import Path

import numpy as np
import pytest

from fleetspan.llm import queries
from fleetspan.llm.license_examples import UNKNOWN, generate_training_examples
from fleetspan.llm.license_model import default_model, ngrams_of
from fleetspan.llm.license_scan import classify_paragraphs, scan_licenses
from fleetspan.llm.license_templates import CLAUSES
from tests.llm import corpus

# Full license texts installed on Debian systems.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_FILES = {
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD",),
    "GFDL": ("GFDL-1.2", "GFDL-1.3"),
    "GPL": ("GPL-1", "GPL-2", "GPL-3"),
    "LGPL": ("LGPL-2", "LGPL-2.1", "LGPL-3"),
    "MPL": ("MPL-1.1", "MPL-2.0"),
    "public-domain": ("CC0-1.0",),
    UNKNOWN: ("Artistic",),
}

NOTICES = {
    "The code on this page is distributed under the MIT licence.": "MIT",
    " * 2019. All rights reserved. Licensed under the Apache\n * License, Version 2.0": "Apache",
    "# SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "You may share it under the terms of the GNU General Public License as published.": "GPL",
    "This library is released under the GNU Lesser General Public License.": "LGPL",
    "The server is available under the GNU Affero General Public License.": "AGPL",
    "Photos are licensed under CC BY 4.0.": "CC-BY",
    "Text is available under CC BY-SA 4.0; further terms may apply.": "CC-BY-SA",
    corpus.PROSE[:200]
    + " LICENSED UNDER CC BY-NC 4.0 "
    + corpus.PROSE[:100]: "CC-BY-NC",
    "© 2020 Example Press. All Rights Reserved.": "proprietary",
    "License: MIT": "MIT",
    "Do not edit. Licensed under MIT.": "MIT",
    "Use of this source code is governed by a BSD-style\n// license.": "BSD",
    "Licensed under a Creative Commons Attribution-Non Commercial 4.0 licence.": "CC-BY-NC",
    "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL",
    "This file is not licensed under the MIT License.": UNKNOWN,
    "The icons aren't covered by the GNU General Public License.": UNKNOWN,
    "That doesn't mean that we distribute it under the GPL.": UNKNOWN,
    "You may not use this file except under the terms of the Apache License.": "Apache",
    "Licensed under the Server Side Public License.": UNKNOWN,
    "SPDX-License-Identifier: EPL-2.0": UNKNOWN,
    "Made available under the terms of the Eclipse Public License v. 2.0.": UNKNOWN,
    "Licensed under the European Union Public Licence, Version 1.2.": UNKNOWN,
    "Licensed under the Educational Community License, Version 2.0.": UNKNOWN,
    "Released under the Nethack General Public License.": UNKNOWN,
    "The study was published under MIT supervision.": UNKNOWN,
    "He went to MIT and lost his driving license.": UNKNOWN,
    "The prisoner was released under the terms of an amnesty.": UNKNOWN,
    "Apache helicopters flew over the general public.": UNKNOWN,
    "All tables are reserved, and guests know their rights.": UNKNOWN,
}


def probabilities(paragraph):
    model = default_model()
    paragraph_ngrams = ngrams_of(paragraph)
    exp_logits = np.exp(
        model.biases
        + np.array([ngram in paragraph_ngrams for ngram in model.ngrams])
        @ model.weights
    )
    return exp_logits / exp_logits.sum()


def test_classifies_unseen_notices(spark):
    scanned_df = scan_licenses(
        corpus.make_documents(spark, [f"{corpus.PROSE}\n{text}" for text in NOTICES])
    )
    assert "Python" not in corpus.get_physical_plan(scanned_df)
    rows = corpus.collect_by_id(scanned_df)
    assert {text: rows[i].license for i, text in enumerate(NOTICES)} == NOTICES
    assert {row.paragraph for row in rows.values()} == {2, None}


@pytest.mark.skipif(
    not SYSTEM_LICENSE_DIR.is_dir(), reason="this system has no licence texts"
)
def test_classifies_full_license_texts(spark):
    family_by_file = {
        name: family for family, names in SYSTEM_LICENSE_FILES.items() for name in names
    }
    texts = [(SYSTEM_LICENSE_DIR / name).read_text() for name in family_by_file]
    rows = corpus.collect_by_id(scan_licenses(corpus.make_documents(spark, texts)))
    assert {
        name: rows[i].license for i, name in enumerate(family_by_file)
    } == family_by_file


def test_evidence_accumulates_and_title_outweighs_inline_grants(spark):
    mit = "Released under the MIT License."
    gpl = "Parts are distributed under the GNU GPL."
    body = "\n\n".join([corpus.PROSE] * 20)
    expected = {
        (body, mit, gpl, gpl): "GPL",
        (mit, body, gpl, gpl): "MIT",
        ("Apache License\nVersion 2.0", body, *[gpl] * 9): "Apache",
        ("Eclipse Public License - v 2.0", body, gpl, gpl): UNKNOWN,
        ("All rights reserved.", body, mit): "MIT",
        (
            "Copyright and license",
            mit,
            "http://www.example.org/licenses/LICENSE-2.0",
        ): "MIT",
    }
    rows = corpus.collect_by_id(
        scan_licenses(corpus.make_documents(spark, map("\n\n".join, expected)))
    )
    assert [rows[i].license for i in range(len(expected))] == list(expected.values())


def test_paragraph_splitting_and_confirmation_match_brute_force(spark):
    rng = random.Random(1)
    clause = CLAUSES["BSD"][0].split()

    def generate_block():
        noisy_clause = [word if rng.random() < 0.93 else "zzz" for word in clause]
        words = rng.choice(
            (noisy_clause, "plain words".split(), "Released under the AGPL".split())
        )
        wrapped = "".join(word + rng.choice("    \n") for word in words).strip()
        return wrapped + rng.choice((".\n", "\n\n", "!\r\n", "\n\n\n \n"))

    def extract_bigrams(text):
        return {ngram for ngram in ngrams_of(text) if " " in ngram}

    texts = ["".join(generate_block() for _ in range(6)) for _ in range(40)]
    expected = set()
    for doc_id, text in enumerate(texts):
        paragraphs = [""]
        for line in map(str.strip, text.splitlines()):
            paragraphs[-1] += f"{line} " if line else ""
            if paragraphs[-1] and not re.search("[^.!]$", line):
                paragraphs.append("")
        clause_bigrams = extract_bigrams(" ".join(clause))
        for index, paragraph in enumerate(paragraphs):
            if "AGPL" in paragraph:
                expected.add((doc_id, index, "AGPL", "grant"))
            elif len(clause_bigrams & extract_bigrams(paragraph)) >= 0.85 * len(
                clause_bigrams
            ):
                expected.add((doc_id, index, "BSD", "clause"))
    confirmed_df = classify_paragraphs(corpus.make_documents(spark, texts)).filter(
        "confirmed"
    )
    assert (
        set(confirmed_df.select("doc_id", "paragraph", "family", "template").collect())
        == expected
    )


def test_model_is_sparse_accurate_and_calibrated_on_held_out_examples():
    model = default_model()
    examples = generate_training_examples(per_family=60, seed=99)
    assert np.mean(model.weights == 0) > 0.8
    predicted = np.array([probabilities(text) for _, text in examples])
    labels = np.array([model.families.index(family) for family, _ in examples])
    accuracy = np.mean(predicted.argmax(axis=1) == labels)
    assert accuracy > 0.93
    assert predicted.max(axis=1).mean() == pytest.approx(accuracy, abs=0.03)
    assert predicted[:, 0].mean() == pytest.approx(np.mean(labels == 0), abs=0.02)


def test_spark_scores_match_numpy_reference(spark):
    actual = corpus.collect_by_id(
        classify_paragraphs(corpus.make_documents(spark, NOTICES))
    )
    for doc_id, expected in enumerate(map(probabilities, NOTICES)):
        assert (doc_id in actual) == (expected.argmax() > 0)
        assert doc_id not in actual or math.isclose(
            actual[doc_id].probability, expected.max()
        )


def test_prediction_without_matching_template_is_unconfirmed(spark):
    text = "We compare the GNU General Public License, that is the GNU GPL, with older ideas."
    row = classify_paragraphs(corpus.make_documents(spark, [text])).first()
    assert (row.family, row.confirmed) == ("GPL", False)


def test_handles_edge_case_rows(spark):
    multi_license_text = f"{corpus.PROSE * 2000}\nAll rights reserved.\r\n\r\nReleased under the MIT License."
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (-1, multi_license_text),
        (-1, multi_license_text),
        (None, "All rights reserved."),
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.make_documents_with_ids(spark, rows)
    )
    actual = scan_licenses(docs_df).collect()
    assert len(actual) == len(rows)
    licenses_by_id = {
        row.doc_id: row.licenses
        for row in actual
        if row.license != UNKNOWN or row.licenses
    }
    assert licenses_by_id == {-1: ["MIT", "proprietary"], None: ["proprietary"]}
    assert scan_licenses(docs_df.limit(0)).collect() == []


def test_query_detects_exactly_the_licenses_in_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    family_by_keyword = {
        "Apache": "Apache",
        "BY-NC": "CC-BY-NC",
        "GNU": "GPL",
        "MIT L": "MIT",
        "reserved": "proprietary",
    }
    docs_df = queries.read_corpus_table(spark, data_dir)
    for row in (
        queries.document_licenses(spark, data_dir).join(docs_df, "doc_id").collect()
    ):
        assert row.licenses == [
            family
            for keyword, family in family_by_keyword.items()
            if keyword in row.text
        ]
