"""Test license scanning on notice wordings that are not in the training data. The documents are synthetic."""

import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from evenmark.llm.license_notices import (
    FAMILIES,
    NOTICE_TEMPLATES,
    NO_LICENSE,
    generate_training_paragraphs,
)
from evenmark.llm.licenses import (
    LicenseModel,
    classify_paragraphs,
    paragraph_logits,
    scan_licenses,
    train_license_model,
)
from evenmark.llm.queries import license_findings
from tests.helpers import make_df, sort_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    load_sample_texts,
)

NOTICES = {
    'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in': "Apache",
    "The library comes with an MIT licence.": "MIT",
    "Copyright 2020 Nobody. All rights reserved. Licensed under the MIT License.": "MIT",
    " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted": "BSD",
    "// SPDX-License-Identifier: GPL-2.0-only": "GPL",
    "You can share it under the GNU GENERAL PUBLIC LICENSE as published by the foundation.": "GPL",
    "Our codec is covered by the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is offered under the GNU Affero General Public License.": "AGPL",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "Photo by A. Nonymous, CC BY 2.0": "CC-BY",
    "All articles may be reused under CC BY-SA 3.0.": "CC-BY-SA",
    "Shared under a Creative Commons Attribution-NonCommercial-NoDerivs licence.": "CC-BY-NC",
    "© 1999 Invented Press. ALL RIGHTS RESERVED": "proprietary",
}
OTHER_LICENSES = (
    "Licensed under the Frobnitz Community License.",
    "Released under the Zorblat Public License 1.1.",
)
NON_LICENSE_TEXTS = (
    "Er kam mit dem Zug und fuhr mit dem Bus weiter.",
    "The Apache helicopter flew over the general and the public.",
    "We reserved a table for all of us by the window.",
    "His fishing license ran out in May.",
)


@pytest.fixture(scope="module")
def model(spark):
    negative_examples = [
        (f"Her {kind} license was renewed.", NO_LICENSE)
        for kind in ("driving", "teaching", "pilot's", "trading")
    ]
    return train_license_model(
        spark,
        make_df(
            spark,
            [*negative_examples, (None, NO_LICENSE), ("x", "?")],
            "paragraph string, family string",
        ),
    )


def test_query_detects_all_sample_notices_without_false_positives(spark, sample_dir):
    patterns = {
        "Apache": "apache",
        "CC-BY-NC": "by-nc",
        "GPL": "gnu",
        "MIT": r"mit\W+license",
        "proprietary": "reserved",
    }
    expected = [
        (
            doc_id,
            [
                family
                for family, pattern in patterns.items()
                if re.search(rf"\b{pattern}\b", text.lower())
            ],
            False,
        )
        for doc_id, text in load_sample_texts(sample_dir).items()
    ]
    assert collect_sorted(
        license_findings(spark, sample_dir), "doc_id", "licenses", "needs_review"
    ) == sorted(expected)


def test_classifies_unseen_wordings_unknown_licenses_and_hard_negatives(spark, model):
    texts = [
        f"Some words first.\n{text}\n\nand some after"
        for text in (*NOTICES, *OTHER_LICENSES, *NON_LICENSE_TEXTS)
    ]
    scanned_df = scan_licenses(make_documents_df(spark, enumerate(texts)), model)
    results = sorted(scanned_df.collect())
    assert [row.licenses for row in results] == [
        [family] for family in NOTICES.values()
    ] + [[]] * 6
    unknown_notices = [
        [(notice.paragraph_no, notice.family) for notice in row.notices]
        for row in results[-6:-4]
    ]
    assert unknown_notices == [[(1, "unknown")]] * 2 and all(
        row.needs_review for row in results[-6:-4]
    )
    assert not re.search(
        "Python|Pandas|Arrow|UDF",
        scanned_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_probabilities_are_calibrated_on_held_out_examples(spark, model):
    texts, labels = zip(*generate_training_paragraphs(per_class=30, seed=99))
    docs = make_documents_df(spark, enumerate(texts))
    predictions = classify_paragraphs(docs, model).collect()
    n_correct = sum(row.family in labels[row.doc_id] for row in predictions)
    assert n_correct >= 0.97 * sum(map(len, labels))
    assert sum(row.probability for row in predictions) == pytest.approx(
        n_correct, rel=0.03
    )
    assert {
        family
        for row in scan_licenses(docs, model).collect()
        for family in row.licenses
    } == set(FAMILIES)


def collect_license_scans(spark, model, texts) -> list:
    return sorted(
        scan_licenses(make_documents_df(spark, enumerate(texts)), model).collect()
    )


def test_family_is_not_confirmed_without_template_match(spark, model):
    (notice,) = collect_license_scans(
        spark, model, ["Licensed under Mozilla Public terms."]
    )[0].notices
    assert (notice.family, notice.confirmed) == (
        "MPL",
        False,
    ) and 0 < notice.template_share < 0.8


def test_reports_all_granted_licenses_and_ignores_mentions(spark, model):
    expected_licenses = {
        "Released under the MIT License. Licensed under CC BY-NC 4.0.": [
            "CC-BY-NC",
            "MIT",
        ],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
        "# SPDX-License-Identifier: (GPL-2.0-or-later AND BSD-3-Clause) OR MPL-2.0": [
            "BSD",
            "GPL",
            "MPL",
        ],
        "Dual-licensed under either the Apache License, Version 2.0 or, at your option, the LGPL.": [
            "Apache",
            "LGPL",
        ],
        "Licensed under the MIT License, not the GNU General Public License.": ["MIT"],
        "Released under the MIT License. Apache 2.0 is what our server runs.": ["MIT"],
        "This work is not licensed under the MIT License.": [],
        "The photos aren't available under CC BY 4.0.": [],
        "Our web server still runs Apache 2.0.": [],
    }
    results = collect_license_scans(spark, model, expected_licenses)
    assert [row.licenses for row in results] == list(expected_licenses.values())
    assert [row.needs_review for row in results[:-1]] == [False] * 4 + [True] * 4


def test_real_licenses_absent_from_training_are_classified_as_unknown(spark, model):
    names = [
        "Academic Free License",
        "Microsoft Reciprocal License",
        "PostgreSQL License",
        "Zope Public License",
    ]
    results = collect_license_scans(
        spark,
        model,
        [template.format(name) for name in names for template in NOTICE_TEMPLATES],
    )
    assert not any(row.licenses for row in results)
    assert (
        np.mean(
            [
                [notice.family for notice in row.notices] == ["unknown"]
                for row in results
            ]
        )
        >= 0.9
    )


def test_full_license_text_matches_only_its_own_family(spark, model):
    if not (files := sorted(Path("/usr/share/common-licenses").glob("*"))):
        pytest.skip("this system has no folder of licence texts")
    names = (
        {"CC0": "public-domain"}.get(name, name)
        for name in (file.name.split("-")[0] for file in files)
    )
    results = collect_license_scans(spark, model, [file.read_text() for file in files])
    assert [row.licenses for row in results] == [
        [name] if name in FAMILIES else [] for name in names
    ]
    assert all(row.licenses or row.needs_review for row in results)


def test_logits_and_template_shares_match_reference(spark, model):
    weights = dict(model.weights.collect())
    texts = [text.replace("\n", " ") for text in NOTICES]
    for doc_id, logits in collect_sorted(
        paragraph_logits(make_documents_df(spark, enumerate(texts)), model),
        "doc_id",
        "logits",
    ):
        words = re.findall(
            "[a-z0-9]+", texts[doc_id].lower().replace("licence", "license")
        )
        ngrams = {*words, *map(" ".join, pairwise(words))} & weights.keys()
        assert logits == pytest.approx(
            np.sum([model.intercepts, *map(weights.get, ngrams)], axis=0)
        )

    words = re.findall("[a-z]+", FAMILIES["MIT"].passages[0].lower())
    variants = [
        words,
        words[:-2],
        [*words[:7], "indeed", *words[7:]],
        [*words[:3], *words[8:], *words[3:8]],
    ]
    trigram_sets = [set(zip(variant, variant[1:], variant[2:])) for variant in variants]
    shares = [
        row.notices[0].template_share
        for row in collect_license_scans(spark, model, map(" ".join, variants))
    ]
    assert shares == pytest.approx(
        [
            len(trigrams & trigram_sets[0]) / len(trigram_sets[0])
            for trigrams in trigram_sets
        ]
    )


def test_save_and_load_preserves_scan_results(spark, model, tmp_path):
    model.save(str(tmp_path / "model"))
    loaded_model = LicenseModel.load(spark, str(tmp_path / "model"))
    assert collect_license_scans(spark, loaded_model, NOTICES) == collect_license_scans(
        spark, model, NOTICES
    )


def test_duplicate_ids_are_scanned_independently(spark, model):
    rows = [(doc_id, text) for doc_id in (7, None) for text in (*NOTICES, None)]
    scanned_df = scan_licenses(make_documents_df(spark, rows), model)
    expected = [(doc_id, [NOTICES[text]] if text else []) for doc_id, text in rows]
    assert collect_sorted(scanned_df, "doc_id", "licenses") == sort_rows(expected)


def test_handles_edge_case_rows_and_empty_input(spark, model):
    mit_notice = "Released under the MIT License."
    two_notices = "All rights reserved.\r\nLicensed under CC BY-NC 4.0."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, mit_notice),
        (20, two_notices),
        (20, two_notices),
        (21, "filler " * 300_000 + mit_notice),
    ]
    expected = [(n, []) for n in range(len(EDGE_CASE_TEXTS))] + [
        (None, ["MIT"]),
        (21, ["MIT"]),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    assert collect_sorted(scanned_df, "doc_id", "licenses") == sort_rows(
        expected + [(20, ["CC-BY-NC", "proprietary"])] * 2
    )
    assert collect_sorted(scan_licenses(make_documents_df(spark, []), model)) == []
