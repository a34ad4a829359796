"""Fill-in-middle, vector clusters and SimHash groups against brute force.

All texts and vectors are made up for the tests.
"""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ordscale.llm import clustering, infilling, simhash

DOCS = "doc_id long, text string"
ODD = [(900, None), (901, ""), (902, " \n\t\n "), (903, "same text here"), (903, "same text here"), (904, "x" * 50_000)]


def _with_clashing_columns(df):
    return df.withColumn("id", F.lit("x")).withColumn("n", F.lit(1)).withColumn("print", F.lit(2))


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_middles_move_and_texts_come_back(spark, monkeypatch):
    monkeypatch.setattr(infilling, "MATCH_CHARACTERS", 7)
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice(["word", "É", " ", "\n", "🙂", "<", "9", "S>"]) for _ in range(i % 40))) for i in range(400)]
    rows += ODD + [(905, "a <P> b"), (906, "<M>"), (None, "no id")]
    got = infilling.infilling_digest(infilling.fill_in_middle(_with_clashing_columns(spark.createDataFrame(rows, DOCS))))
    got = sorted(map(str, map(tuple, got.collect())))
    expect = []
    for i, text in rows:
        text = text or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        n = len(units)
        digest = _sha(f"1:{'' if i is None else i}")
        h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expect.append((i, n, "plain", None, None, _sha(text), _sha(text)))
        elif h[3] % 100 < 20:
            out = f"<S>{suffix}<P>{prefix}<M>{middle}"
            expect.append((i, n, "spm", len(prefix), len(middle), _sha(out), _sha(text)))
        else:
            out = f"<P>{prefix}<S>{suffix}<M>{middle}"
            expect.append((i, n, "psm", len(prefix), len(middle), _sha(out), _sha(text)))
    assert got == sorted(map(str, expect))
    assert {"plain", "spm", "psm"} <= {e[2] for e in expect}


def test_long_texts_are_matched_in_parts():
    text = "word. " * 200_000 + "z" * 300_000 + "!"
    assert infilling.unit_ends(text) == [m.end() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)]


@pytest.mark.parametrize("k, size, high", [(16, 64, 9), (7, 2, 3), (1, 3, 4), (16, 3, 2)])
def test_nearest_centroid_equals_all_distances(k, size, high):
    rng = np.random.default_rng(k)
    centroids, vectors = (rng.integers(-high, high, (n, size)) for n in (k, 10_000))
    every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    cluster, distance = clustering.Orchard(centroids).nearest(vectors)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def _clusters(rows, k, rounds, size, scale):
    kept = [(i, [int(np.floor(scale * x)) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (_sha(f"1:{r[0]}"), r))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        found = [nearest(v)[1] for _, v in kept]
        for n in set(found):
            own = [v for (_, v), f in zip(kept, found) if f == n]
            centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    found = [nearest(v) for _, v in kept]
    return sorted(
        (i, n, d, sum(e for e, m in found if m == n), sum(e for e, _ in found), _sha(",".join(map(str, centroids[n]))))
        for (i, _), (d, n) in zip(kept, found)
    )


@pytest.mark.parametrize("rows", [300, 5, 0])
def test_clusters_equal_a_plain_computation(spark, rows):
    rng = np.random.default_rng(5)
    table = [(i, rng.normal(i % 4, 1, 6).round(1).tolist()) for i in range(rows)]
    if rows:
        table += [(900, None), (901, [1.0]), (902, [float("nan")] * 6), (903, [None, *[0.0] * 5]), (904, [float("inf")] * 6)]
        table += [(905, [0.5] * 6)] * 20
    df = _with_clashing_columns(spark.createDataFrame(table, "vec_id long, embedding array<double>"))
    df = df.withColumn("cluster", F.lit("x")).withColumn("distance", F.lit(0))
    got = clustering.cluster_digest(clustering.cluster_vectors(df, 8, 3, 6, 4))
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, got.collect())) == _clusters(table, 8, 3, 6, 4)


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    grams = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    votes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))


def _components(prints, bits):
    group = {i: i for i, _ in prints}
    for i, p in prints:
        for j, q in prints:
            if i < j and (p ^ q).bit_count() <= bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_fingerprints_and_groups_match_brute_force(spark):
    rng, rows = random.Random(6), []
    base = [[f"W{rng.randrange(500)}" for _ in range(n)] for n in (1, 2, 3, 40, 300, 600)]
    for i in range(500):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = rng.choice(["new", "É", "other"])
        rows.append((i, " \n".join(words)))
    rows += [row for k, row in enumerate(ODD) if k != 4]
    got = simhash.near_copies(_with_clashing_columns(spark.createDataFrame(rows, DOCS)))
    prints = [(i, _fingerprint(t)) for i, t in rows]
    group = _components(prints, 3)
    assert len(set(group.values())) > 10
    assert {tuple(r) for r in got.collect()} == {(i, f"{p:016x}", group[i]) for i, p in prints}


@pytest.mark.parametrize("bits", [1, 4])
def test_no_near_pair_is_missed(spark, bits):
    rng = random.Random(bits)
    prints = {0, 1, (1 << 64) - 1}
    for _ in range(12):  # chains of changes around common points, so that cells are crowded
        p = rng.getrandbits(64)
        for _ in range(25):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6)))
            prints.add(p)
    signed = {p: p - (1 << 64) * (p >> 63) for p in prints}
    points = spark.createDataFrame([(p,) for p in signed.values()], "print long")
    found = dict(map(tuple, simhash.near_links(points, bits, simhash.Scratch(spark)).collect()))
    group = _components([(signed[p], p) for p in prints], bits)
    assert {p: found.get(p, p) for p in signed.values()} == group


def test_no_rows_give_no_rows(spark):
    docs = spark.createDataFrame([], DOCS)
    assert infilling.fill_in_middle(docs).count() == simhash.near_copies(docs).count() == 0
