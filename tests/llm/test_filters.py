"""Url rules, licence notices, toxicity and shuffled shards on small made-up rows."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm import license_notices, shuffled_shards, toxicity, url_rules

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


def test_longest_url_rule_decides(spark):
    urls = {
        "http://a.example.com/en/x?q": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://WWW.Example.com/en/#t": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://example.com": ("example.com", "", None, "allow"),
        "x://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://net/es/a": ("net", "/es/a", "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, 1) for u in urls], "url string, host int")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(df, RULES).collect()}
    assert got == urls
    assert url_rules.judge_urls(df.limit(0), RULES).collect() == []
    assert {r["verdict"] for r in url_rules.judge_urls(df, []).collect()} == {"allow"}


def test_equal_digests_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda value: len(value))
    name = url_rules.write_index([("block", "ab/"), ("allow", "cd/"), ("block", "ef/")], str(tmp_path))
    index = url_rules.RuleIndex(f"{tmp_path}/{name}-keys.npy", f"{tmp_path}/{name}-rules.npy")
    found = index.find([b"cd/", b"ef/", b"xy/", b"long/"])
    assert index.entries["rule"][found[:2]].tolist() == [b"cd/", b"ef/"] and found[2:].tolist() == [-1, -1]


BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that:"
BSD_CLAUSES = (
    "1. Redistributions of source code must retain this list of conditions. 2. Redistributions in binary form must reproduce"
    " this list of conditions in the documentation and/or other materials provided with the distribution."
)
BSD_THIRD = "may be used to endorse or promote products derived from this software without specific prior written permission."
BSD_END = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS".'
MIT_OPENING = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in the Software"
    " without restriction, and to permit persons to whom the Software is furnished to do so"
)
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies of the Software."
MIT_END = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Some text.\nLicensed under the Apache License, Version 2.0.\nMore.", [("Apache-2.0", 0)]),
        ("licensed under the apache license, version 3.0", []),
        ("Released under the MIT License. " + "word " * 300 + "Licensed under CC BY-NC 4.0.", [("CC-BY-NC-4.0", 0), ("MIT", 0)]),
        ("This work was licensed under the GNU General Public License, version 3", [("GPL-3.0", 1)]),
        ("A driving licence is needed.", []),
        ("This project is licensed under the MIT License", [("MIT", 1)]),
        ("Licensed under the Apache License 2.0", [("Apache-2.0", 1)]),
        ("LICENSED UNDER THE APACHE LICENSE, VERSION 2.0", [("Apache-2.0", 0)]),
        ("# SPDX-License-Identifier: GPL-2.0-only", [("GPL-2.0", 0)]),
        (
            " * it under the terms of the GNU General Public License as published by\n"
            " * the Free Software Foundation, either version 3 of the License, or\n * any later version.",
            [("GPL-3.0", 0)],
        ),
        ("ONNT!! THE!! HELYSH,!! THHAINGOR,!! EDER!! IT,!! THE!! OF,!! HELYNT!! LYEA!!\nReleased under the MIT License.", [("MIT", 0)]),
        ("Licensed under CC BY-NC-ND 4.0", [("CC-BY-NC-ND-4.0", 0)]),
        ("This work is licensed under the GNU Affero General Public License, version 3", [("AGPL-3.0", 0)]),
        ("// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;", [("Apache-2.0", 0), ("MIT", 0)]),
        ("SPDX-License-Identifier: (GPL-2.0-only WITH Some-note) AND ISC", [("GPL-2.0", 0), ("ISC", 0)]),
        ("The tool is available under the GPLv3.", [("GPL-3.0", 1)]),
        ("It was released under the Apache 2 license.", [("Apache-2.0", 0)]),
        (f"{BSD_OPENING} {BSD_CLAUSES} {BSD_END}", [("BSD-2-Clause", 0)]),
        (f"{BSD_OPENING} {BSD_CLAUSES} 3. Neither the name of the owner {BSD_THIRD} {BSD_END}", [("BSD-3-Clause", 0)]),
        (BSD_OPENING, [("BSD-3-Clause", 0)]),
        (f"{MIT_OPENING}, subject to the following conditions: keep this notice. {MIT_END}", [("MIT", 0)]),
        (f"{MIT_OPENING}. {MIT_END}", [("MIT-0", 0)]),
        (f"{MIT_OPENING}. {MIT_END} {MIT_OPENING}, subject to this: {MIT_CONDITION} {MIT_END}", [("MIT", 0), ("MIT-0", 0)]),
        ("Permission to use this room is needed. The software is provided by a shop.", []),
        ("word " * 200_000 + "Licensed under the ISC License", [("ISC", 0)]),
        ("", []),
        (None, []),
    ],
)
def test_notices_are_named_exactly(text, expected):
    assert license_notices.NoticeFinder(license_notices.NOTICES).find(text) == expected


def test_every_wording_is_found_in_any_case():
    finder = license_notices.NoticeFinder(license_notices.NOTICES)
    for name, texts in license_notices.NOTICES.items():
        for text in texts:
            for written in (text, text.upper()):
                assert finder.find(f"Some words before it. {written}. And some after it.") == [(name, 0)]


def test_notices_of_an_empty_table_and_of_repeated_rows(spark):
    df = spark.createDataFrame([("Released under the MIT License",)] * 3, "text string")
    assert license_notices.find_notices(df.limit(0)).collect() == []
    assert [len(r["notices"]) for r in license_notices.find_notices(df).collect()] == [1, 1, 1]


def test_notices_keep_rows(spark):
    df = spark.createDataFrame([("Released under the MIT License", 1), (None, 2)], "text string, notices int")
    assert [[n["license"] for n in r["notices"]] for r in license_notices.find_notices(df).collect()] == [["MIT"], []]


def test_network_gradients():
    rng = np.random.default_rng(0)
    network = toxicity.ToxicityNetwork({b"a": 1.0})
    network.p = {k: v.astype(float) for k, v in network.p.items()}
    x, there, d = rng.normal(size=(3, 5, 16)), np.ones((3, 5), bool), np.array([1.0, -2.0, 0.5])
    there[1, 3:] = False
    gradient, _ = network._gradient(x, there, network._forward(x, there)[1], d)
    for name, g in gradient.items():
        at = tuple(rng.integers(s) for s in g.shape)
        values = []
        for change in (1e-5, -2e-5):
            network.p[name][at] += change
            values.append((network._forward(x, there)[0] * d).sum())
        network.p[name][at] += 1e-5
        assert abs((values[0] - values[1]) / 2e-5 - g[at]) < 1e-5


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(1)
    usual = [f"w{i}" for i in range(200)]

    def text(toxic):  # made-up words; "vile" and "foul" stand for insults
        sequence = list(rng.choice(usual, rng.integers(5, 200)))
        for _ in range(2 * toxic):
            sequence.insert(int(rng.integers(len(sequence))), str(rng.choice(["vile", "foul"])))
        return " ".join(sequence)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(901, 1), (5, None), (None, 1)], "doc_id long, toxic int")
    network = toxicity.train_on_labels(documents, labels, F.col("doc_id") < 400)
    scored = {r["doc_id"]: r["toxicity"] for r in toxicity.score(documents, network).collect()}
    right = [(scored[i] >= 0.3) == y for i, _, y in rows if i >= 400]
    assert np.mean(right) > 0.95
    assert 0 <= scored[900] <= 1
    assert toxicity.score(documents.limit(0), network).collect() == []


def test_shards_hold_every_row_once(spark):
    rows = [(i % 50, None if i % 7 == 0 else "text" * (i % 9)) for i in range(403)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, slot string")
    place = F.struct("doc_id", "text", F.monotonically_increasing_id())
    size = F.coalesce(F.length("text"), F.lit(0)) + 16
    first, again = (shuffled_shards.shuffle_into_shards(df, 10, size, place, bucket_bytes=900).collect() for _ in range(2))
    assert sorted((r["doc_id"], r["text"] or "") for r in first) == sorted((i, t or "") for i, t in rows)
    slots = {s: sorted(r["slot"] for r in first if r["shard"] == s) for s in range(10)}
    assert all(v == list(range(len(v))) and len(v) in (40, 41) for v in slots.values())
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    assert shuffled_shards.shuffle_into_shards(df.limit(0), 10, size, place).collect() == []
