"""The corpus jobs and the pipeline on a small folder of tables, against direct computations."""

import hashlib
import random
import re
import zlib

import pytest
import tiktoken

import corpus_pipeline
from ledgerlens.llm import queries, vocabulary

PASSAGE = "a passage of many words that stands in several documents and is longer than fifty bytes"
ITEM = "which of these twelve made up words is the answer to question nine"
SHORT_ITEM = "Tiny Item"


def _documents():
    """Made-up rows: odd texts, copies, a shared passage, evaluation items and insults."""
    rng = random.Random(5)
    texts = [None, "", " ", "é" * 40, "x" * 30_000, "[]() 12 \r\n\t 'll", "tiny item", f"Q: {ITEM.upper()}?"]
    for i in range(60):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(rng.randint(20, 90))]
        if i % 5 == 0:
            words.insert(9, PASSAGE)
        if i % 7 == 0:
            words.insert(4, ITEM)
        if i % 3 == 0:
            words[12:12] = ["you stupid worthless idiot"] * 2
        texts.append(" ".join(words))
    texts += [texts[-2]] * 5
    return [(3 * i + 1, t, ["en", None][i % 2], "web", None if t is None else len(t)) for i, t in enumerate(texts)]


ROWS = _documents()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, n_chars long")
    documents.coalesce(2).write.parquet(f"{path}/documents.parquet")
    items = [("b", ITEM), ("a", SHORT_ITEM), ("c", None), ("d", "..."), ("e", "words that no document has")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, 1, int("idiot" in (t or ""))) for i, t, *_ in ROWS]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _rows(df):
    return {r["doc_id"]: tuple(r)[1:] for r in df.collect()}


def _sha(data):
    return hashlib.sha256(data).hexdigest()


def test_repeats_match_a_search_of_all_strings(spark, folder):
    seen, expected = set(), {}
    for doc_id, text, *_ in ROWS:
        data = (text or "").encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, s in enumerate(strings):
            if s in seen:
                gone[i : i + 50] = b"\1" * 50
        seen.update(strings)
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected[doc_id] = (len(data), sum(gone), spans, _sha(bytes(b for b, g in zip(data, gone) if not g)))
    assert sum(e[2] for e in expected.values()) > 10
    assert _rows(queries.document_repeats(spark, folder)) == expected


def test_token_digests_match_the_library(spark, folder):
    ranks = vocabulary.read_ranks(vocabulary.default_path())
    library = tiktoken.Encoding("test", pat_str=vocabulary.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = {}
    for doc_id, text, *_ in ROWS:
        ids = library.encode_ordinary(text or "")
        expected[doc_id] = (len(ids), _sha(",".join(map(str, ids)).encode()), _sha((text or "").encode()))
    assert _rows(queries.document_token_ids(spark, folder)) == expected


def test_leaks_match_a_search_of_all_windows(spark, folder):
    def cut(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    items = {"a": cut(SHORT_ITEM), "b": cut(ITEM), "e": cut("words that no document has")}
    expected = {}
    for doc_id, text, *_ in ROWS:
        found, hit, names = cut(text), set(), set()
        for name, item in items.items():
            size = min(10, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)}
            for i in range(len(found) - size + 1):
                if tuple(found[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    names.add(name)
        expected[doc_id] = (len(found), len(hit), len(names), _sha(",".join(sorted(names)).encode()), bool(hit))
    assert {e[2] for e in expected.values()} == {0, 1}
    assert _rows(queries.document_leaks(spark, folder)) == expected


def test_shards_hold_every_document_once(spark, folder):
    got = _rows(queries.shuffled_documents(spark, folder))
    assert {i: r[:3] for i, r in got.items()} == {
        i: (len((t or "").encode()) + 16, None if t is None else zlib.crc32(t.encode()), "rows") for i, t, *_ in ROWS
    }
    places = {}
    for *_, shard, slot, grown in got.values():
        places.setdefault(shard, []).append(slot)
        assert grown is None
    assert set(places) == set(range(40)) and all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1


def test_toxicity_columns(spark, folder):
    got = _rows(queries.document_toxicity(spark, folder))
    assert len(got) == len(ROWS)
    for doc_id, (held_out, score, predicted) in got.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == int(score >= 0.3)


def test_stages_keep_columns_and_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema == docs.schema, name
        assert stage(spark, docs.limit(0), folder).collect() == [], name
    copies = [i for i, t, *_ in ROWS if t == ROWS[-1][1]]
    one_each = {r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, folder).collect()}
    assert len(one_each & set(copies)) == 1 and one_each | set(copies) == {i for i, *_ in ROWS}
    for row in corpus_pipeline.drop_leaks(spark, docs, folder).collect():
        assert ITEM not in (row["text"] or "").lower()
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))


def test_pipeline_gives_token_ids_that_decode(spark, folder):
    out = corpus_pipeline.run(spark, folder).collect()
    ids = [r["doc_id"] for r in out]
    assert len(set(ids)) == len(ids) and set(ids) <= {i for i, *_ in ROWS}
    assert all(r["decodes_to_text"] and r["n_tokens"] == len(r["token_ids"]) for r in out)
