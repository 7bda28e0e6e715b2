"""Spelling variants and phrases against brute force over made-up texts."""

import contextlib
import io
import random
import re
import types
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from ledgerlens.llm import phrases, spelling_variants
from ledgerlens.llm.scratch import written


def _spellings(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 7 and n >= 2}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        same = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
        return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else len(b) == len(a) + 1 and a[same:] == b[same + 1 :])

    form, number = {}, {}
    for word in counts:
        close = [w for w in counts if near(w, word)]
        number[word] = len(close)
        best = min(close, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 10 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, number[w], counts.get(form.get(w))) for w, n in counts.items()}


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(4)
    base = ["".join(rng.choice("abéÿ一×") for _ in range(rng.randint(6, 10))) for _ in range(30)]
    words = [None, ""]
    for word in base:
        for often in (300, 25, 2):
            words += [word] * often
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "bé"]) + word[at + 1 :]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    found = {r[0]: tuple(r[1:]) for r in spelling_variants.group_variants(df).collect()}
    assert found == _spellings(words)
    assert sum(v[0] is not None for v in found.values()) > 10
    assert spelling_variants.group_variants(df.where("false")).count() == 0


def test_keys_of_words_are_never_broadcast(spark):
    # A word has about twenty keys: a small file of words makes a table too large for one process.
    counted = written(spark.createDataFrame([("example", 20), ("exampel", 2), ("exemple", 2)], "word string, n long"), "words")
    near = spelling_variants.near_words(counted)
    assert {(r["word"], r["near"]) for r in near.collect()} == {("example", "exemple"), ("exemple", "example")}
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        near.explain()
    assert "SortMergeJoin" in plan.getvalue() and "Broadcast" not in plan.getvalue()


def test_words_are_whole_runs(spark):
    df = spark.createDataFrame([(1, "Überall ABCDEFG-abcdef Abcdefgé1x"), (2, None), (3, "")], "word int, text string")
    assert [r["word"] for r in spelling_variants.words_in(df).collect()] == ["Überall", "abcdefg", "abcdefgé"]


def _phrases(rows, least):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        absorbed = {q for p, a in common.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        best = []
        for p in common.keys() - absorbed:
            score, k = min((1000000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(best), 1)]
    return sorted(out)


def test_phrases_match_brute_force(spark, monkeypatch):
    rng = random.Random(6)
    letters = ["A", "b", "é", "\x00", "b ", "...", ",", "\t", " ", "\x1f"]
    rows = [(" ".join(rng.choice(letters) for _ in range(rng.randint(0, 30))), rng.choice(["en", "fr", None])) for _ in range(300)]
    rows += [(None, "en"), ("", None), ("a b " * 3000, "en"), ("a b, " * 3000, "fr")]
    df = spark.createDataFrame(rows, "text string, lang string")
    for size in (phrases.SHARD_BYTES, 200):  # one shard for each language or many
        monkeypatch.setattr(phrases, "SHARD_BYTES", size)
        found = sorted(map(tuple, phrases.find_phrases(df, least_count=4, most=10**6).collect()))
        assert found == _phrases(rows, 4)
    best = sorted(map(tuple, phrases.find_phrases(df, least_count=4, most=5).collect()))
    assert best == [p for p in _phrases(rows, 4) if p[1] <= 5]
    assert phrases.find_phrases(df.where("false")).count() == 0


def test_slots_are_packed_and_common_ones_marked():
    slots = np.array([0, 5, 70_000, phrases.SLOTS - 1])
    assert phrases.unpack_slots(phrases.pack_slots(slots)).tolist() == slots.tolist()
    # Slot 5 reaches 10 over both rows, slot 7 does not; range 3 has its own table.
    rows = [(0, [5, 7], [6, 6]), (0, [5], [4]), (3, [7], [10])]
    arrays = [
        pa.array([r for r, _, _ in rows], pa.int32()),
        pa.array([phrases.pack_slots(np.array(s)) for _, s, _ in rows]),
        pa.array([np.array(c, np.uint8).tobytes() for _, _, c in rows]),
    ]
    batch = pa.RecordBatch.from_arrays(arrays, names=["range", "slots", "counts"])
    found = {}
    for marked in phrases._mark_common(10)(iter([batch.slice(0, 1), batch.slice(1)])):
        for number, bits in zip(*(c.to_pylist() for c in marked.columns)):
            found[number] = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")).tolist()
    assert found == {0: [5], 3: [7]}


def test_counted_phrases_are_single_texts():
    every = types.SimpleNamespace(value=np.full(phrases.RANGES * phrases.BLOCK_BITS // 8, 255, np.uint8))
    batch = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array(["A b c. a b"])], names=["lang", "text"])
    rows = [tuple(r.values()) for found in phrases._count_common([every, every])(iter([batch])) for r in found.to_pylist()]
    assert sorted(rows) == [("en", "a", 2), ("en", "a b", 2), ("en", "a b c", 1), ("en", "b", 2), ("en", "b c", 1), ("en", "c", 1)]
