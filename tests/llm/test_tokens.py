"""Token encoding, decoding and counting against the reference library and brute force."""

import random

import pytest
import tiktoken

from ledgerlens.llm import byte_pairs, piece_counts, vocabulary

# Made-up texts with odd white space, symbols and long runs.
TEXTS = [None, "", " ", "it's  a\n\n test, isn't it?  ", "  x\t \ny ", "日本語 und Straße 12345", "a" * 700, "ab c" * 300, " \ufffe x"]


@pytest.fixture(scope="module")
def ranks():
    return vocabulary.read_ranks(vocabulary.default_path())


def _random_texts(n):
    rng = random.Random(4)
    letters = "abehinorst  .,'\n\t09éß漢"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(n)]


def test_encoding_matches_the_reference_library(ranks):
    known = tiktoken.Encoding("own", pat_str=vocabulary.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = TEXTS + _random_texts(500)
    ids, ends = byte_pairs.BytePairEncoder(ranks).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip([0, *ends[:-1]], ends)] == [known.encode_ordinary(t or "") for t in texts]


def test_units_join_to_the_text():
    for text in filter(None, TEXTS + _random_texts(200)):
        assert " ".join(vocabulary.split_units(text)) == text


def test_counts_match_greedy_cutting(ranks):
    def greedy(piece):
        n = at = 0
        while at < len(piece):
            end = len(piece)
            while piece[at:end] not in ranks:
                end -= 1
            at, n = end, n + 1
        return n

    texts = TEXTS[:6] + _random_texts(200)
    pieces, tokens = piece_counts.LongestMatchCounter(ranks).totals(texts)
    split = [vocabulary.split_pieces(t or "") for t in texts]
    assert pieces.tolist() == [len(s) for s in split]
    assert tokens.tolist() == [sum(greedy(p.encode()) for p in s) for s in split]


def test_unspellable_piece_counts_once():
    counter = piece_counts.LongestMatchCounter([b"ab", b"abcd", b"c"])
    assert [counter.count(p) for p in (b"", b"ab", b"abc", b"abcab", b"abx", b"abcdab")] == [0, 1, 2, 3, 1, 2]


def test_round_trip_keeps_rows_and_clashing_columns(spark, ranks):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    path = vocabulary.default_path()
    out = byte_pairs.decode(byte_pairs.encode(df, path), path).orderBy("doc_id").collect()
    assert [bytes(r["decoded"]).decode() for r in out] == [t or "" for t in TEXTS]
    both = byte_pairs.encode_and_decode(df, path).orderBy("doc_id").collect()
    assert [(r["token_ids"], r["decoded"]) for r in both] == [(r["token_ids"], r["decoded"]) for r in out]
    assert byte_pairs.encode(df.limit(0), path).collect() == []
    assert piece_counts.count_tokens(df, path).where("n_tokens > 0").count() == len(TEXTS) - 2
