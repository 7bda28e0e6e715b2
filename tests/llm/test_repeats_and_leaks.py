"""Repeated passages and benchmark leaks against brute force on small made-up texts."""

import random

import numpy as np

from ledgerlens.llm import benchmark_leaks, repeated_passages, suffixes
from ledgerlens.llm.words import word_places, words


def test_suffix_array_and_common_prefixes():
    rng = random.Random(3)
    for _ in range(100):
        text = bytes(rng.choice(b"ab\0") for _ in range(rng.randint(1, 70)))
        data = np.frombuffer(text, np.uint8)
        order = suffixes.suffix_array(data)
        tails = [text[i:] for i in order]
        assert tails == sorted(tails)
        for i, n in enumerate(suffixes.common_prefixes(data, order, 9)[1:], 1):
            a, b = tails[i - 1][:9], tails[i][:9]
            assert a[:n] == b[:n] and (n == min(len(a), len(b)) or a[n] != b[n])


def _brute(rows):
    texts = [(t or "").encode() for _, t in rows]
    first = {}
    for (i, _), b in zip(rows, texts):
        for k in range(len(b) - 49 if i is not None else 0):
            first[b[k : k + 50]] = min(i, first.get(b[k : k + 50], i))
    out = []
    for (i, _), b in zip(rows, texts):
        gone = bytearray(len(b))
        for k in range(len(b) - 49 if i is not None else 0):
            if first[b[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        out.append((i, bytes(c for c, g in zip(b, gone) if not g), sum(gone)))
    return sorted(out, key=repr)


def test_repeats_match_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    words_ = ["in", "the", "ström", "of", "ab", "water", "x"]
    passages = [" ".join(rng.choice(words_) for _ in range(30)) for _ in range(6)]
    rows = [(None, passages[0]), (3, None), (4, ""), (5, "a" * 400), (9, "a" * 130), (7, "é" * 90), (8, "é" * 60)]
    for i in range(60):
        cut = rng.randrange(40)
        rows.append((i, " ".join([passages[rng.randrange(6)][cut:], *(rng.choice(words_) for _ in range(20)), passages[rng.randrange(6)]])))
    rows += rows[-3:]  # repeated rows and ids
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_bytes int")
    for chunk in (1 << 20, 900):
        monkeypatch.setattr(repeated_passages, "CHUNK_BYTES", chunk)
        monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 3 * chunk)
        got = repeated_passages.remove_repeats(df).collect()
        assert sorted(((r["doc_id"], bytes(r["kept"]), r["n_removed"]) for r in got), key=repr) == _brute(rows)
    assert repeated_passages.remove_repeats(df.limit(0)).collect() == []


def test_a_line_amid_different_text_is_shared_out(spark, monkeypatch):
    rng = random.Random(4)
    line = "This made-up line stands in every one of the documents, between other words."
    rows = [(i, f"{rng.getrandbits(160):x} {line} {rng.getrandbits(160):x}") for i in range(400)]
    rows += [(i + 400, t) for i, t in rows[:40]]
    tables = {}

    def keep(df, name):
        tables[name] = written(df, name)
        return tables[name]

    written = repeated_passages.written
    monkeypatch.setattr(repeated_passages, "written", keep)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 4000)
    monkeypatch.setattr(repeated_passages, "ARRAY_BYTES", 4000)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for chunk in (1 << 20, 1500):  # many of the line's segments in a chunk, or few
        monkeypatch.setattr(repeated_passages, "CHUNK_BYTES", chunk)
        got = repeated_passages.remove_repeats(df).collect()
        assert sorted(((r["doc_id"], bytes(r["kept"]), r["n_removed"]) for r in got), key=repr) == _brute(rows)
        strings = {}
        for r in tables["segments"].where("shard >= 0").collect():
            strings[r["shard"]] = strings.get(r["shard"], 0) + int(repeated_passages._from_planes(r["count"]).sum())
        assert max(strings.values()) < sum(strings.values()) / 4


def test_strings_of_several_suffix_arrays_are_merged():
    rng = np.random.default_rng(1)
    parts = [rng.integers(97, 99, 60).astype(np.uint8) for _ in range(8)]
    chosen = [parts[i] for i in rng.integers(0, 8, 40)]
    owner = rng.permutation(40)
    starts, counts = np.arange(40) * 60, np.full(40, 11)
    once = repeated_passages.earlier_strings(np.concatenate(chosen), starts, counts, owner)
    assert once.any() and not once.all()
    assert (repeated_passages.earlier_strings(np.concatenate(chosen), starts, counts, owner, 200) == once).all()


def test_leaks_match_brute_force():
    rng = random.Random(5)
    for _ in range(600):
        letters, size = [b"a", b"b", b"c"][: rng.randint(1, 3)], rng.randint(2, 5)
        items = [(str(i), [rng.choice(letters) for _ in range(rng.randint(0, 9))]) for i in range(rng.randint(1, 5))]
        text = [rng.choice([*letters, b"z"]) for _ in range(rng.randint(0, 25))]
        hit, names = set(), set()
        for name, item in items:
            n = min(size, len(item))
            for k in range(len(text) - n + 1 if n else 0):
                if any(text[k : k + n] == item[j : j + n] for j in range(len(item) - n + 1)):
                    hit |= set(range(k, k + n))
                    names.add(name)
        spans, found = benchmark_leaks.ItemAutomaton(items, size).scan(text)
        assert ({i for a, b in spans for i in range(a, b)}, found) == (hit, names)


def test_leaks_are_cut_and_clean_texts_stay(spark, monkeypatch):
    item = "One two three four five six seven eight nine ten eleven"
    docs = [(1, f"Before, {item.upper()}! After."), (2, "One two three four five."), (3, None), (4, ""), (5, "Kurz: ÄÖ!")]
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, n_hit int")
    items = spark.createDataFrame([(7, item), (7, item), (8, "kurz ÄÖ"), (9, None), (None, "after")], "item_id long, text string")
    for size in (benchmark_leaks.AUTOMATON_BYTES, 20):  # one automaton or several
        monkeypatch.setattr(benchmark_leaks, "AUTOMATON_BYTES", size)
        found = {r["doc_id"]: r for r in benchmark_leaks.find_leaks(df, items).collect()}
        assert [(found[i]["n_hit"], found[i]["leaked_items"]) for i in range(1, 6)] == [(12, ["7"]), (0, []), (0, []), (0, []), (2, ["8"])]
    cut = {r["doc_id"]: r["text"] for r in benchmark_leaks.cut_leaks(df, items).collect()}
    # Spans without a word between them are cut as one, with what separates them.
    assert cut == {1: "Before, .", 2: docs[1][1], 3: None, 4: "", 5: "!"}
    assert benchmark_leaks.cut_leaks(df, items).columns == df.columns


def test_leaks_are_found_and_cut_by_one_python_worker(spark, capsys):
    df = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some")], "item_id long, text string")
    benchmark_leaks.cut_leaks(df, items).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_short_items_are_cut_from_long_texts(spark):
    text = "Much is said before it. What is nine times seven? And much more is said after it, in many more words."
    df = spark.createDataFrame([(1, text), (2, text.replace("seven", "six"))], "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is nine times seven")], "item_id long, text string")
    cut = {r["doc_id"]: r["text"] for r in benchmark_leaks.cut_leaks(df, items).collect()}
    assert cut == {1: text.replace("What is nine times seven", ""), 2: text.replace("seven", "six")}


def test_words_and_places_agree():
    text = "Ab-c9 ÄÖ_x\x7fy\u00a0z"
    assert [text[a:b].encode().lower() for a, b in word_places(text)] == [w.decode().encode().lower() for w in words(text)]
