"""Test the license classifier on synthetic notices that are not in its training data."""

import math
import re
from itertools import pairwise

import pytest

from tablegate.llm import plans
from tablegate.llm.license_training import fit_license_model
from tablegate.llm.licenses import BLANK_LINE, scan_licenses
from tablegate.sources.tables import read_table
from tests.llm.corpus import documents, generate_prose, read_table_rows, make_texts
from tests.support import index_rows_by_key

LICENSE_NOTICES = {
    "© 2019 Jo Example. All rights reserved. Code is available under the MIT license.": [
        "mit"
    ],
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use': [
        "apache"
    ],
    "You may copy it under the terms of the GNU General Public License, v3.": ["gpl"],
    "The plugin comes under the GNU Lesser General Public License 2.1.": ["lgpl"],
    "Our server is offered under the GNU Affero General Public License.": ["agpl"],
    "Photos are shared under CC BY-NC-SA 3.0.": ["cc-by-nc"],
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0": [
        "cc-by-sa"
    ],
    "This article is distributed under CC BY 4.0.": ["cc-by"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd"],
    "Copyright 2001 Example Ltd. ALL RIGHTS RESERVED": ["all-rights-reserved"],
    "Shared under a Creative Commons Attribution-\nNonCommercial 4.0 License.": [
        "cc-by-nc"
    ],
    "Creative Commons Attribution-\nNonCommercial 4.0": ["cc-by-nc"],
    "Take it under the MIT License or, if you like, the Apache License.": [
        "apache",
        "mit",
    ],
    "Offered under the GNU GPL or the Mozilla Public License.": ["gpl", "mpl"],
    "This code is not released under the MIT License.": [],
    "It isn't licensed under the GNU GPL but under the BSD License.": ["bsd"],
    "# Redistribution and use in source and binary forms, with or without\n"
    "# modification, are permitted provided that the following conditions\n# are met:": [
        "bsd"
    ],
    "She earned a fishing license under the new rules.": [],
    "The general public has rights, and all seats were reserved.": [],
    "This work is licensed under a secret agreement.": [],
    "Er kam mit dem Zug, und Apache ist ein Webserver.": [],
}


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_license_model(read_table(spark, data_dir, "documents"))


def test_classifies_unseen_notices_and_ignores_hard_negatives(spark, model):
    rows = [
        (i, f"{generate_prose(i, 50)}\n{text}\n{generate_prose(i + 50, 30)}")
        for i, text in enumerate(LICENSE_NOTICES)
    ]
    results_by_id = index_rows_by_key(
        scan_licenses(documents(spark, rows), model), "doc_id"
    )
    assert {
        text: results_by_id[i].families for i, text in enumerate(LICENSE_NOTICES)
    } == LICENSE_NOTICES


def test_job_handles_multiline_dual_license_and_negated_notices(spark, tmp_path):
    documents(spark, enumerate(LICENSE_NOTICES)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    results_by_id = index_rows_by_key(
        plans.license_scan(spark, str(tmp_path)), "doc_id"
    )
    assert [results_by_id[i].families for i in range(len(LICENSE_NOTICES))] == [
        *map(",".join, LICENSE_NOTICES.values())
    ]


def test_probabilities_match_unigram_and_bigram_reference(model):
    def get_feature_indices(ngram):
        return set(model.vocabulary.features(make_texts(ngram)).columns)

    texts = [f"{generate_prose(i, 9)} {text}" for i, text in enumerate(LICENSE_NOTICES)]
    texts = [text for text in texts if not re.search(r"\bnot\b|n't", text)]
    actual = model.probabilities(model.vocabulary.features(make_texts(*texts)))
    for text, probabilities in zip(texts, actual, strict=True):
        words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.encode().lower().decode())
        feature_indices = set().union(
            *(
                get_feature_indices(f"{first} {second}")
                for first, second in pairwise(words)
            )
        )
        scores = model.biases + sum(model.weights[index] for index in feature_indices)
        assert probabilities == pytest.approx(
            [1 / (1 + math.exp(-score)) for score in scores]
        )


def test_classifies_each_paragraph_and_reports_offsets(spark, model):
    text = "é\n\nReleased under\nthe MIT\nLicense.\n \nAll rights reserved."
    row = scan_licenses(documents(spark, [(1, text)]), model, BLANK_LINE).first()
    assert (row.n_paragraphs, row.families) == (3, ["all-rights-reserved", "mit"])
    assert [(notice.start, notice.end) for notice in row.notices] == [(4, 38), (38, 58)]
    assert all(
        n.confidence > 0.9 and n.similarity == pytest.approx(1) for n in row.notices
    )


def test_job_detects_corpus_notices_with_high_accuracy(spark, large_data_dir):
    license_markers = {
        "all-rights-reserved": "All rights reserved",
        "apache": "Apache License",
        "cc-by-nc": "CC BY-NC",
        "gpl": "GNU General Public License",
        "mit": "MIT License",
    }
    results_by_id = index_rows_by_key(
        plans.license_scan(spark, large_data_dir), "doc_id"
    )
    pairs = [
        (
            results_by_id[doc_id].families,
            ",".join(
                name for name, marker in license_markers.items() if marker in text
            ),
        )
        for doc_id, text in read_table_rows(large_data_dir)
    ]
    matches = [actual == expected for actual, expected in pairs if actual or expected]
    assert len(matches) > 100 and sum(matches) > 0.95 * len(matches)
