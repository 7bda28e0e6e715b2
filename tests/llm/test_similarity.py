"""Similarity joins against all pairs of small tables."""

import random

import numpy as np

from ledgerlens.llm import clusters, shingle_join, vector_links


def _expected(ids, similar):
    """Links and smallest reachable id by following all pairs."""
    np.fill_diagonal(similar, False)
    least = np.array(ids)
    for _ in ids:
        least = np.array([min([least[i], *least[similar[i]]]) for i in range(len(ids))])
    return sorted(zip(ids, similar.sum(axis=1).tolist(), least.tolist()))


def test_text_join_matches_all_pairs(spark):
    rng = random.Random(2)
    texts = [None, "", "...", "too short", "Too SHORT!"]
    for _ in range(8):
        base = [rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 3) for _ in range(120)]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(120)] = "changed"
            texts.append(" ".join(copy))
    texts += [texts[-1]] * 40  # a group of exact copies
    ids = list(range(len(texts)))
    sets = [set(shingle_join.shingles(t).tolist()) for t in texts]
    similar = np.array([[bool(a) and len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets])
    df = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, member string")
    got = sorted((r["doc_id"], r["n_links"], r["component_id"]) for r in shingle_join.join_similar(df).collect())
    assert got == _expected(ids, similar)
    assert shingle_join.join_similar(df.limit(0)).collect() == []


def test_vector_join_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(clusters, "BLOCK_ROWS", 16)  # groups take several blocks
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(20, 32))
    rows = [c + rng.normal(size=32) * s for c in centres for s in rng.uniform(0, 0.2, 8)]
    rows += [centres[0]] * 30
    vectors = [v.tolist() for v in rows] + [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0] * 8, [2.0] * 8]
    ids = list(range(len(vectors)))
    x = np.stack(rows) / np.linalg.norm(rows, axis=1)[:, None]
    similar = np.zeros((len(ids), len(ids)), bool)
    similar[: len(x), : len(x)] = x @ x.T >= 0.95
    similar[-1, -2] = similar[-2, -1] = True
    df = spark.createDataFrame(list(zip(ids, vectors)), "vec_id long, embedding array<double>")
    got = sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in vector_links.link_vectors(df).collect())
    assert got == _expected(ids, similar)
    assert vector_links.link_vectors(df.limit(0)).collect() == []


def test_similar_vectors_of_any_length_share_a_slice():
    for rows, size in ((1_000, 8), (50_000, 8), (50_000, 64), (1_000_000, 256)):
        tables, width = vector_links.slice_plan(rows)
        assert rows < 2**width
        rng = np.random.default_rng(size)
        one, other = rng.normal(size=(2, 600, size))
        one /= np.linalg.norm(one, axis=1)[:, None]
        other -= (one * other).sum(axis=1)[:, None] * one
        other = 0.951 * one + (1 - 0.951**2) ** 0.5 * other / np.linalg.norm(other, axis=1)[:, None]
        planes = vector_links.hyperplanes(one, tables * width, rng)
        equal = ((one @ planes >= 0) == (other @ planes >= 0)).reshape(600, tables, width)
        assert equal.all(axis=2).any(axis=1).mean() >= 0.98


def test_vector_join_with_mixed_lengths(spark):
    rng = np.random.default_rng(4)
    vectors, groups = [], []
    for size in (3, 8, 96, 256):
        for group in range(10):
            centre = rng.normal(size=size)
            centre /= np.linalg.norm(centre)
            for _ in range(3):
                vectors.append((centre + rng.normal(size=size) * 0.02 / size**0.5).tolist())
                groups.append((size, group))
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r["component_id"] for r in vector_links.link_vectors(df).collect()}
    long = [i for i, (size, _) in enumerate(groups) if size >= 96]  # short vectors also meet by chance
    assert {i: got[i] for i in long} == {i: groups.index(groups[i]) for i in long}
    assert all(got[i] == got[groups.index(g)] for i, g in enumerate(groups))


def test_prefixes_are_shortened_for_recall():
    length = shingle_join.prefix_length(0.8)
    assert 1 - (1 - 0.8**length) ** shingle_join.TREES >= shingle_join.RECALL
    assert 1 - (1 - 0.8 ** (length + 1)) ** shingle_join.TREES < shingle_join.RECALL
    assert shingle_join.prefix_length(1.0) == shingle_join.BRANCH
