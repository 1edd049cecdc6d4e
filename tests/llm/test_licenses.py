"""Tests for license detection. The notices are synthetic, with wording that is not in the training data."""

import random
import re

import pytest

from daytally.llm.license_model import train_license_model
from daytally.llm.licenses import scan_licenses
from daytally.llm.queries import document_licenses
from daytally.llm.tables import read_corpus_table
from tests.llm.corpora import (
    collect_by_id,
    get_executed_plan,
    random_text,
    random_sentence,
    create_texts_df,
    with_clashing_columns,
)

HELD_OUT = {
    "Our parser is distributed under the MIT license; see the file COPYING.": "MIT",
    "Copyright 2019 Example Ltd. All rights reserved. Licensed under the Apache License, Version 2.0.": "Apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version 2 or any later version.": "GPL",
    "This library is available under the GNU Lesser General Public License.": "LGPL",
    "The server is licensed under the GNU Affero General Public License v3.": "AGPL",
    "Photos on this page are licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "This article is licensed under a Creative Commons Attribution 3.0 License.": "CC-BY",
    "TEXT RELEASED UNDER CC BY-NC 4.0": "CC-BY-NC",
    "# Permission is hereby granted, free of charge, to any person obtaining\r\n# a copy of this software and "
    "associated documentation files (the\n# 'Software'), to deal in the Software without restriction.": "MIT",
    "name: example\nlicense: LGPL-2.1\nversion: 1": "LGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "(c) 2021 Example Press, all rights reserved": "proprietary",
    "This work has been dedicated to the public domain by its author.": "public-domain",
    "This plugin is made available under the terms of the Eclipse Public License v1.0.": "EPL",
    "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)": "Boost",
    "This module is free; you can redistribute it or modify it under the same terms as Perl itself.": "Artistic",
    "/* SPDX-License-Identifier: EUPL-1.2 */": "EUPL",
    "Photo: A. Example, https://creativecommons.org/licenses/by-sa/2.5/deed.en": "CC-BY-SA",
    "Reuse: http://creativecommons.org/licenses/by/3.0/": "CC-BY",
    "MIT License": "MIT",
    "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007": "AGPL",
    "The eclipse gave a boost to public interest in the European Union.": "unknown",
    "Licensed under the Example Community License.": "unknown",
    "He left MIT in May and got his fishing license.": "unknown",
    "The Apache people reserved their rights in public.": "unknown",
    "Der Hund geht mit.": "unknown",
    "The general released version 3 of the plan to the public.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        *((doc_id, random_text(rng)) for doc_id in range(100)),
        (None, None),
        (7, ""),
    ]
    return train_license_model(with_clashing_columns(create_texts_df(spark, rows)))


def test_classifies_held_out_notices(spark, model):
    results = collect_by_id(
        scan_licenses(create_texts_df(spark, enumerate(HELD_OUT)), model), "text"
    )

    assert {text: row.license for text, row in results.items()} == HELD_OUT
    assert all(0.3 < row.confidence <= 1 for row in results.values() if row.licenses)


def test_prediction_is_unconfirmed_without_template_match(spark, model):
    row = scan_licenses(create_texts_df(spark, [(1, "Mozilla MPL")]), model).first()

    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("MPL", False)
    ]
    assert (row.license, row.confidence, row.licenses) == ("unknown", None, [])


def test_primary_license_ignores_unconfirmed_findings(spark, model):
    text = (
        "Released under MPL 2.0.\n"
        + "Mozilla MPL\n" * 9
        + "Released under the ISC License.\n" * 2
    )
    row = scan_licenses(create_texts_df(spark, [(1, text)]), model).first()

    assert (row.license, row.licenses, len(row.findings)) == ("ISC", ["ISC", "MPL"], 12)


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    multi_license = f"{random_text(rng, 3)}\nReleased under the MIT License.\nAll rights reserved.\nAll rights reserved."
    long_text = f"{random_sentence(rng, 60_000)} Licensed under the ISC License. {random_sentence(rng, 9)}"
    input_df = with_clashing_columns(
        create_texts_df(
            spark,
            [
                (1, None),
                (2, ""),
                (3, multi_license),
                (3, multi_license),
                (None, long_text),
            ],
        )
    )
    scanned_df = scan_licenses(input_df, model)
    results = scanned_df.orderBy("doc_id").collect()

    assert [row.licenses for row in results] == [
        ["ISC"],
        [],
        [],
        ["MIT", "proprietary"],
        ["MIT", "proprietary"],
    ]
    assert [finding.paragraph for finding in results[-1].findings] == [
        3,
        4,
        5,
    ] and results[-1].license == "proprietary"
    assert not re.search("Python|Arrow", get_executed_plan(scanned_df))


def test_handles_empty_input(spark):
    empty_df = create_texts_df(spark, [])
    assert scan_licenses(empty_df, train_license_model(empty_df)).collect() == []


def test_query_detects_license_notices_in_corpus(spark, medium_dir):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT",
        "proprietary": "rights",
    }
    results = collect_by_id(document_licenses(spark, medium_dir))
    for document in read_corpus_table(spark, medium_dir, "documents").collect():
        expected = [
            family
            for family, keyword in keywords.items()
            if f" {keyword} " in document.text
        ]
        assert results[document.doc_id].licenses == expected
