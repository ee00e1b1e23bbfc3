"""Resampling, vector clusters and the similarity join against brute force. All texts
and vectors here are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from storeledger.llm import importance_resampling, similar_sets, vector_clusters

SCHEMA = "doc_id long, text string, weight string, node int"
ODD = [(900, None), (901, ""), (902, "  \n \t"), (903, "one two"), (904, "One two"), (None, "no id at all"), (905, "é▁ 日本語 🙂 a-B c")]


def prose(rnd, n):
    return " ".join(rnd.choice("ka lo mi ten sur pol gar ven dut rim".split()) + rnd.choice("a e i o u an er".split()) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    texts = [prose(rnd, n) for n in (*range(8, 30), *range(40, 200, 9))]
    for base in list(texts):
        for changes in range(1, 5):
            words = base.split()
            for place in rnd.sample(range(len(words)), changes):
                words[place] = f"new{rnd.randrange(10 ** 6)}"
            texts.append(" ".join(words))
        texts.append(base.upper() + " end")
    long = prose(rnd, 150_000)
    texts += [*texts[:5], long, long + " more", "la " * 300]
    return [*enumerate(texts), *ODD]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], SCHEMA).repartition(5)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_similar_groups(docs, rows):
    sets = []
    for doc_id, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", lower(text))
        sets.append((doc_id, {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 90 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: min([s[0] for s, h in zip(sets, group, strict=True) if h == g and s[0] is not None], default=None) for g in group}
    expected = Counter((i, len(s), ids[g]) for (i, s), g in zip(sets, group, strict=True))
    assert len(set(group)) < len(group) - 40
    for link in (similar_sets.Link(), similar_sets.Link(group_tokens=500)):
        assert Counter(map(tuple, similar_sets.similar_groups(docs, link).collect())) == expected


def test_linked_sets_share_a_part():
    draw = np.random.default_rng(2)
    for size in (9, 10, 15, 30, 90, 500, 3000):
        for _ in range(60):
            items = np.unique(draw.integers(0, 1 << 63, size, np.uint64))
            # As many tokens go or come as a link allows.
            gone = draw.integers(0, size // 10 + 1)
            left = items[draw.permutation(len(items))[gone:]]
            came = max((100 * len(left) - 90 * len(items)) // 90, 0)
            other = np.unique(np.concatenate([left, draw.integers(0, 1 << 63, came, np.uint64)]))
            both = len(np.intersect1d(items, other))
            if 100 * both >= 90 * (len(items) + len(other) - both) and len(other) + gone > len(left):
                assert len(np.intersect1d(*map(similar_sets.Link().part_keys, (items, other)))), (size, gone, came)


def test_crc_of_any_run_of_words():
    texts = ["Ab, cd-EF  ü7", None, "...", "x", "日本語 la la"]
    crcs, owners, counts = importance_resampling.ngram_crcs([t and t.encode() for t in texts], 3)
    expected = Counter()
    for number, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        assert counts[number] == len(words)
        expected.update((number, zlib.crc32(" ".join(words[i:i + n]).encode())) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    assert Counter(zip(owners.tolist(), crcs.tolist(), strict=True)) == expected


def test_resampling(spark, docs, rows):
    target = spark.createDataFrame([(1, "mia rime kai mia"), (2, None), (3, "Surer tena!")], "item_id int, text string")

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2) for i in range(len(words) - n + 1)]

    source = Counter(b for _, t in rows for b in features(t)[1])
    wanted = Counter(b for r in target.collect() for b in features(r.text)[1])
    all_source, all_target = source.total() + 10_000, wanted.total() + 10_000
    expected, drawable = [], []
    for doc_id, text in rows:
        n, found = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_target))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        expected.append([doc_id, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
        if n >= 20:
            drawable.append(expected[-1])
    for rank, row in enumerate(sorted(drawable, key=lambda r: (-r[4], r[0]))[:len(drawable) // 4], 1):
        row[-1] = rank
    assert Counter(map(tuple, importance_resampling.resample(docs, target).collect())) == Counter(map(tuple, expected))


def brute_clusters(vectors, clusters, rounds):
    order = sorted(range(len(vectors)), key=lambda i: (hashlib.sha256(f"2:{vectors[i][0]}".encode()).hexdigest(), vectors[i][1]))
    values = np.array([v for _, v in vectors])
    centroids = values[order[:clusters]]
    for last in range(rounds + 1):
        squares = ((values[:, None] - centroids) ** 2).sum(axis=2)
        best = squares.argmin(axis=1)
        if last == rounds:
            return best, squares.min(axis=1), centroids
        for k in range(clusters):
            if (best == k).any():
                centroids[k] = values[best == k].sum(axis=0) // (best == k).sum()


def test_vector_clusters(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(0, 0.3, (6, 8))
    vectors = [(i, (centres[i % 6] + draw.normal(0, 0.1, 8)).tolist()) for i in range(700)]
    vectors += [(700 + i, vectors[i][1]) for i in range(30)] + [(i, [0.25] * 8) for i in (800, 801, 801)]
    odd = [(900, None), (901, []), (902, [0.1] * 7), (903, [0.1] * 7 + [None]), (904, [float("nan")] * 8), (905, [float("inf")] * 8), (906, [1e30] * 8)]
    table = spark.createDataFrame([(i, v, "clash") for i, v in vectors + odd], "vec_id long, embedding array<double>, cluster string").repartition(3)
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors]
    best, squares, centroids = brute_clusters(whole, 12, 4)
    by_cluster = np.bincount(best, squares, 12).astype(int)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    expected = Counter((i, k, d, by_cluster[k], squares.sum(), digests[k]) for (i, _), k, d in zip(whole, best.tolist(), squares.tolist(), strict=True))
    rule = vector_clusters.Clustering(clusters=12, rounds=4, dimensions=8)
    assert Counter(map(tuple, vector_clusters.cluster_vectors(table, rule).collect())) == expected


def test_cells_decide_most_of_clear_clusters():
    draw = np.random.default_rng(4)
    centroids = draw.integers(-200, 200, (10, 16))
    values = centroids[draw.integers(0, 10, 2000)] + draw.integers(-20, 20, (2000, 16))
    choice = vector_clusters.candidates(*vector_clusters.approximate(values, 6), centroids)
    best = ((values[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert choice[np.arange(2000), best].all() and (choice.sum(axis=1) == 1).mean() > 0.9


def test_empty_tables(spark):
    docs, vectors = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert importance_resampling.resample(docs, docs).count() == 0
    assert similar_sets.similar_groups(docs).count() == 0
    assert vector_clusters.cluster_vectors(vectors).count() == 0
