"""Held-out accuracy of the licence classifier."""

import random

import pytest

from tidewatch.llm.licence_scan import scan_licences, train_licence_model

#: Notices in other words than the templates use alone.
NOTICES = {
    "apache-2.0": "This project is licensed under the Apache License, Version 2.0 (the License).",
    "mit": "The code is released under the MIT License.",
    "gpl": "This program is free software, licensed under the GNU General Public License, version 3.",
    "cc-by": "Text licensed under CC BY 4.0.",
    "cc-by-nc": "Images licensed under CC BY-NC 4.0 by the authors.",
    "cc-by-sa": "This article is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
}

#: The usual notices as they are wrapped in licence files and file headers, with the line on which each starts.
WRAPPED = [
    (
        "mit",
        2,
        """Copyright (c) the authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights""",
    ),
    (
        "bsd",
        1,
        """# All rights reserved.
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#
# 1. Redistributions of source code must retain the above copyright notice""",
    ),
    (
        "gpl",
        1,
        """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */""",
    ),
    (
        "lgpl",
        1,
        """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.""",
    ),
    (
        "mpl-2.0",
        0,
        """// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this
// file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
]

#: Notices that differ in a term or two from those of another family.
ALIKE = [
    ("agpl", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("agpl", "You may share it under the terms of the GNU Affero General Public License as published by the Free Software Foundation."),
    ("lgpl", "The library is licensed under the GNU Lesser General Public License, version 3."),
    ("cc-by", "Photos licensed under CC BY 3.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
    ("cc-by-nd", "Texts licensed under CC BY-ND 4.0."),
    ("cc-by-nc-sa", "Texts licensed under CC BY-NC-SA 4.0."),
    ("cc-by-nc-nd", "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("isc", "Licensed under the ISC License."),
    ("bsd", "Released under the BSD 2-Clause License."),
    ("mit", "// SPDX-License-Identifier: MIT"),
    ("gpl", "# SPDX-License-Identifier: GPL-2.0-or-later"),
    ("cc-by-sa", "SPDX-License-Identifier: CC-BY-SA-4.0"),
]
DENIED = ["This file is not licensed under the MIT License.", "The code isn't\nlicensed under the MIT License.", "It is no longer released under the MIT License."]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(600)]
    line = lambda: " ".join(rng.choices(vocabulary, k=rng.randrange(1, 60)))
    return [(i, "\n".join(line() for _ in range(8))) for i in range(150)]


def test_notices_are_found_and_ordinary_text_is_not(spark, corpus):
    docs = corpus + [(1000 + i, f"{corpus[i][1]}\n{n}\n{corpus[i + 1][1]}") for i, n in enumerate(NOTICES.values())]
    docs += [(2000, None), (2001, ""), (2002, "The licence fee rose. A new version of the law was released under the old terms."), (2003, "word " * 20000)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, words string")
    model = train_licence_model(frame)
    found = [(r.doc_id, r.paragraph, r.licence) for r in scan_licences(frame, model).collect()]
    assert sorted(found) == [(1000 + i, 8, licence) for i, licence in enumerate(NOTICES)]
    assert scan_licences(frame.limit(0), model).collect() == []


def test_wrapped_notices_are_found_once_each(spark, corpus):
    texts = [text for _, _, text in WRAPPED]
    # Neighbouring notices stay two; a blank line parts what is no notice.
    texts += ["Released under the MIT License\nReleased under the MIT License", "Released under the\nMIT License\nReleased under the\nMIT License", "Released under the\n\nMIT License"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = train_licence_model(spark.createDataFrame(corpus, "doc_id long, text string"))
    found = sorted((r.doc_id, r.paragraph, r.licence) for r in scan_licences(frame, model).collect())
    n = len(WRAPPED)
    assert found == [(i, line, licence) for i, (licence, line, _) in enumerate(WRAPPED)] + [(n, 0, "mit"), (n, 1, "mit"), (n + 1, 0, "mit"), (n + 1, 2, "mit")]


def test_like_families_are_told_apart_and_denials_are_no_notices(spark, corpus):
    frame = spark.createDataFrame(list(enumerate([text for _, text in ALIKE] + DENIED)), "doc_id long, text string")
    model = train_licence_model(spark.createDataFrame(corpus, "doc_id long, text string"))
    found = sorted((r.doc_id, r.licence) for r in scan_licences(frame, model).collect())
    assert found == [(i, licence) for i, (licence, _) in enumerate(ALIKE)]


def test_trains_without_a_corpus(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    docs = spark.createDataFrame([(1, NOTICES["mit"]), (1, NOTICES["mit"])], "doc_id long, text string")
    assert [r.licence for r in scan_licences(docs, train_licence_model(empty)).collect()] == ["mit", "mit"]
