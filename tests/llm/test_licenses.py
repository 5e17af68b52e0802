"""Tests for license detection on handwritten notices. The copyright holders are fictitious."""

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_single_jvm_stage,
    collect_sorted,
    create_corpus_df,
    load_sample_texts,
)
from tests.support import collect_tuples
from ticketlake.llm import queries
from ticketlake.llm.license_rules import SENTENCES
from ticketlake.llm.licenses import drop_blocked_licenses, find_licenses

BSD = """/* Copyright (c) 2020 Some One. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
ENDORSEMENT = " * 3. Neither name may be used to endorse or promote\n * products."
EXTRA_CLAUSE = " * Redistribution on a Sunday needs a fee.\n * 2."
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation; either version {} of the License, or
# (at your option) any later version."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of it.
Some unrelated words. The above copyright notice and this permission notice shall be included."""

CASES = {
    BSD: (["BSD-2-Clause"], "permissive"),
    BSD + ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    BSD.replace(" * 2.", EXTRA_CLAUSE): (["All-Rights-Reserved"], "proprietary"),
    GPL.format("", "2"): (["GPL-2.0-or-later"], "copyleft"),
    GPL.format("Lesser ", "2.1"): (["LGPL-2.1-or-later"], "copyleft"),
    MIT: (["MIT"], "permissive"),
    "// SPDX-License-Identifier: AGPL-3.0-only": (["AGPL-3.0-only"], "copyleft"),
    "Licence: GPLv3+": (["GPL-3.0-or-later"], "copyleft"),
    "Subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Shared under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence": (
        ["CC-BY-NC-SA-3.0"],
        "restricted",
    ),
    "Under the MIT License. Text under CC BY-SA. "
    * 500: (["MIT", "CC-BY-SA"], "copyleft"),
    "This photo is in the public domain.": (["Public-Domain"], "public_domain"),
    "This code is not licensed under the MIT License.": ([], "unknown"),
    "She lost her driving licence. Er kam mit Freunden.": ([], "unknown"),
    "license under " * 5000: ([], "unknown"),
    "Released under Apache-2.0.": (["Apache-2.0"], "permissive"),
    "Distributed under the terms of MPL 2.0": (["MPL-2.0"], "copyleft"),
    "Available under BSD 3-Clause": (["BSD-3-Clause"], "permissive"),
    "A simple example (c) under 2 replies.": ([], "none"),
}

MINIMAL_SENTENCES = {
    "copyright": ["Copyright 2020", "© 2020", "(C) 2020"],
    "all_rights_reserved": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ],
    "mit_name": ["MIT-licensed"],
    "mit_grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy"
    ],
    "mit_notice": [
        "above copyright notice and this permission notice shall be included"
    ],
    "isc_grant": [
        "Permission to use, copy, modify, and distribute this software for any"
    ],
    "bsd_name_$1": ["under BSD-2-Clause", "under the 3-clause terms"],
    "bsd_grant": ["Redistribution and use in source and binary forms"],
    "bsd_source": ["Redistributions of source code must retain"],
    "bsd_binary": ["Redistributions in binary form must reproduce"],
    "bsd_endorsement": ["be used to endorse or promote products"],
    "apache_name_$1": ["under Apache v2", "under _Apache 1.1_"],
    "mpl_name_$1": ["under MPL 1.1", "under MPLv2"],
    "epl_name_$1": ["under EPL-1.0", "under EPLv2"],
    "$1_name": ["under LGPL"],
    "gnu_version_$1": ["GPLv3"],
    "or_later": ["GPL-2.0+"],
    "cc_$1": [
        "under CC_BY",
        "under CC Attribution",
        "under Creative\n * Commons Attribution",
    ],
    "cc_version_$1": ["CC\nBY 4.0", "CreativeCommons BY 3.0"],
    "cc_zero": ["CC0", "CC Zero", "CC-Zero"],
    "unlicense": ["free and unencumbered software released into the public\n# domain"],
    "public_domain": ["is in the public-domain"],
    "no_warranty": ["without any warranty"],
}


def collect_license_results(df):
    return [(row["licenses"], row["category"]) for row in collect_sorted(df)]


def test_classifies_notices_and_edge_case_texts(spark):
    actual = collect_license_results(
        find_licenses(create_corpus_df(spark, [*CASES, *EDGE_CASE_TEXTS]))
    )
    assert actual == [*CASES.values(), *[([], "none")] * len(EDGE_CASE_TEXTS)]


def test_every_known_sentence_passes_keyword_prefilter(spark):
    assert MINIMAL_SENTENCES.keys() == SENTENCES.keys()
    rule_by_text = {
        text: name for name, texts in MINIMAL_SENTENCES.items() for text in texts
    }
    actual = collect_sorted(find_licenses(create_corpus_df(spark, list(rule_by_text))))
    for (text, name), row in zip(rule_by_text.items(), actual, strict=True):
        assert name.replace("$1", "") in " ".join(row["sentences"]), text


@pytest.mark.parametrize(
    "refused", [(), ("restricted", "proprietary"), ("none", "unknown")]
)
def test_drops_blocked_categories_and_preserves_columns(spark, refused):
    docs = create_corpus_df(spark, [*CASES, *EDGE_CASE_TEXTS])
    categories = [category for _, category in CASES.values()] + ["none"] * len(
        EDGE_CASE_TEXTS
    )
    expected = [
        row
        for row, category in zip(collect_sorted(docs), categories)
        if category not in refused
    ]
    assert collect_sorted(drop_blocked_licenses(docs, refused)) == expected


def test_invalid_category_raises(spark):
    with pytest.raises(ValueError, match="propietary"):
        drop_blocked_licenses(create_corpus_df(spark, []), ["propietary"])


def test_detects_licenses_in_sample_corpus(spark, sample_data):
    license_by_phrase = {
        "General Public License, version 3": "GPL-3.0-only",
        "All rights reserved": "All-Rights-Reserved",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
    }
    result_df = queries.license_findings(spark, str(sample_data / "sf0.01"))
    assert_single_jvm_stage(result_df)
    texts = load_sample_texts(sample_data, "sf0.01")
    expected = [
        {name for phrase, name in license_by_phrase.items() if phrase in text}
        for text in texts
    ]
    assert [set(names) for names, _ in collect_license_results(result_df)] == expected
    assert set().union(*expected) == set(license_by_phrase.values())


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(find_licenses(create_corpus_df(spark, []))) == []
