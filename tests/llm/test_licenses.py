"""License scan on made-up texts around real notices."""

import random

from cobble.llm.licenses import TEMPLATES, document_licenses, scan_licenses


def test_every_template_is_found_where_it_stands(spark):
    rng = random.Random(1)
    some = lambda n: " ".join(rng.choice(["thing", "of", "the", "software", "é", "license", "under"]) for _ in range(n))
    rows, expected = [], {}
    for name, texts in TEMPLATES.items():
        for text in texts:
            for before in (0, 1, 7, 700):
                expected[len(rows)] = name, before
                rows.append((len(rows), f"{some(before)}\n * {text.upper()} \n{some(rng.randint(0, 90))}", "x"))
    words = TEMPLATES["MIT"][1].split()
    edited = " ".join(words[:20] + ["changed"] + words[21:])  # 5 of its shingles differ
    rows += [(1000, some(500) + " " + edited, "x"), (1001, " ".join(words[:25]), "x"), (1002, None, "x"), (1003, "", None),
             (1004, "license", "x"), (None, "Licensed under CC BY 4.0", "x"), (1005, some(60_000), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, notices string").repartition(3)
    got = {r.doc_id: r.notices for r in scan_licenses(docs).collect()}
    for i, (name, before) in expected.items():
        assert (name, before) in [(n.license, n.start) for n in got[i]] and {n.license for n in got[i]} == {name}
    assert [n.license for n in got[1000]] == ["MIT"] and 0.8 <= got[1000][0].share < 1
    assert not any(got[i] for i in range(1001, 1006)) and [n.license for n in got[None]] == ["CC-BY-4.0"]


def test_ordinary_notices(spark):
    header = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License"
    notices = {
        "Licensed under the MIT License": "MIT", "This project is MIT licensed.": "MIT", "# SPDX-License-Identifier: MIT": "MIT",
        "MIT License\n\nCopyright (c) 2020 A. Writer": "MIT", "licensed under the GNU General Public License, version 2": "GPL-2.0",
        "Licensed under the GNU General Public License, version 3": "GPL-3.0", "Distributed under the GPLv2.": "GPL-2.0",
        "under the terms of version 3 of the GNU General Public License": "GPL-3.0", "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        header.format("Lesser General Public License", "2.1"): "LGPL-2.1", header.format("Affero General Public License", "3"): "AGPL-3.0",
        header.format("General Public License", "2"): "GPL-2.0", header.format("General Public License", "3"): "GPL-3.0",
        "This text is available under the Creative Commons Attribution-ShareAlike 3.0 license": "CC-BY-SA-3.0", "Released under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "dual licensed under the MIT and Apache 2.0 licenses": "MIT,Apache-2.0", "License: BSD-3-Clause": "BSD-3-Clause",
        "She studied at MIT and wrote about the Apache people.": "", "We compare the GPL with other texts.": "",
    }
    got = scan_licenses(spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")).collect()
    assert {r.doc_id: ",".join(n.license for n in r.notices) for r in got} == dict(enumerate(notices.values()))


def test_lines_of_the_corpus(spark, sf01):
    found = document_licenses(spark, sf01)
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    for line, name in (("Released under the MIT License", "MIT"), ("GNU General Public License, version 3", "GPL-3.0")):
        ids = {r.doc_id for r in docs.where(docs.text.contains(line)).collect()}
        assert ids and ids <= {r.doc_id for r in found.where(found.licenses.contains(name)).collect()}
