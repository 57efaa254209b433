"""Similar texts, repeated passages and similar vectors against brute force."""

import hashlib
import random
from itertools import combinations

import numpy as np

from chartaudit.llm import components, embeddings, repeats, similar_texts

SCHEMA = "doc_id long, text string"


def _components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_random_graphs_and_a_path(spark):
    draw = random.Random(4)
    edges = [(draw.randrange(60), draw.randrange(60)) for _ in range(40)] + [(k, k + 1) for k in range(100, 130)]
    found = {r["node"]: r["root"] for r in components.connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = _components({n for e in edges for n in e}, edges)
    assert found == {n: r for n, r in expected.items() if n != r}


def _texts():
    """Invented texts with copies, edited copies and shared passages."""
    draw = random.Random(6)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 7)))
    shared = " ".join(word() for _ in range(30))
    rows = []
    for k in range(0, 200, 4):
        words = [word() for _ in range(draw.choice([3, 5, 40, 120]))]
        edited = words[:]
        edited[draw.randrange(len(words))] = "CHANGED"
        rows += [(k, " ".join(words)), (k + 1, "  ".join(edited).upper() if k % 8 else " ".join(edited)),
                 (k + 2, " ".join(words[:len(words) // 2]) + " " + shared), (k + 3, " ".join(words) if k % 12 == 0 else word())]
    # Copies of one text with one to five changed words: some similar to each other, many just not.
    base = [word() for _ in range(90)]
    for k in range(1000, 1150):
        words = base[:]
        for at in draw.sample(range(90), draw.randint(1, 5)):
            words[at] = word()
        rows.append((k, " ".join(words)))
    return rows + [(900, None), (901, ""), (902, " \n "), (903, "x" * 300_000)]


def test_similar_texts(spark):
    rows = _texts()
    sets = {}
    for k, text in rows:
        words = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()).split()
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = {k: (len(sets[k]), root) for k, root in _components(sets, links).items()}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = similar_texts.groups(docs)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == expected
    kept = similar_texts.one_of_each_group(docs.union(spark.createDataFrame([(None, "a b"), (0, "again")], SCHEMA)))
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted([*{r for _, r in expected.values()}, 0])
    assert kept.where("text = 'again'").count() == 1
    assert kept.where("doc_id is null").count() == 1 and similar_texts.groups(docs.limit(0)).count() == 0


def test_repeated_passages(spark):
    rows = _texts() + [(904, "é" * 40), (905, "x" + "é" * 40), (906, "é" * 24), (907, "é" * 25)]
    seen, expected = set(), {}
    for k, text in sorted(rows):
        data = (text or "").encode()
        windows = {i: data[i:i + 50] for i in range(len(data) - 49)}
        gone = bytearray(len(data))
        for i, window in windows.items():
            if window in seen:
                gone[i:i + 50] = b"\1" * 50
        seen.update(windows.values())
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(c for c, g in zip(data, gone) if not g)
        expected[k] = len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {r["doc_id"]: tuple(r)[1:] for r in repeats.repeat_digests(docs).collect()}
    assert found == expected and sum(e[1] for e in expected.values()) > 0
    assert repeats.repeat_digests(docs.limit(0)).count() == 0


def test_suffix_sort():
    data = np.frombuffer(b"abcabc" * 40 + b"abd" * 40 + bytes(60), np.uint8)
    starts = np.arange(300)
    order, group = repeats.sort_suffixes(data, starts)
    suffixes = [data[s:s + repeats.LENGTH].tobytes() for s in starts[order]]
    same = [a == b for a, b in zip(suffixes, suffixes[1:])]
    assert same == (group[1:] == group[:-1]).tolist() and len(set(suffixes)) == len(set(group.tolist()))


def test_similar_vectors(spark):
    draw = np.random.default_rng(9)
    base = draw.standard_normal((40, 64))
    near = base + draw.standard_normal((40, 64)) * 0.25
    vectors = np.vstack([base, near, base[:5] * 3])
    vectors /= np.abs(vectors).max()
    labels = [k % 3 for k in range(40)] * 2 + [0, 1, 2, 0, 1]
    rows = [(k, v.astype("f4").tolist(), label) for k, (v, label) in enumerate(zip(vectors, labels))]
    unit = vectors.astype("f4").astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == labels) & ~np.eye(len(rows), dtype=bool)
    expected = _components(range(len(rows)), np.argwhere(linked).tolist())
    odd = [(900, None, 1), (901, [0.0] * 64, 1), (902, [float("nan")] * 64, 1), (903, rows[0][1], None), (None, rows[0][1], 0), (904, [None] * 64, 1), (905, [], 1)]
    found = embeddings.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"))
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found.collect()}
    assert {k: got[k] for k in range(len(rows))} == {k: (int(linked[k].sum()), r, r == k) for k, r in expected.items()}
    assert all(got[k] == (0, k, True) for k in range(900, 906)) and got[None] == (0, None, True)


def test_similar_vectors_in_crowded_cells(spark):
    """Pairs just above the threshold, in cells that are left whole and in divided ones."""
    draw = np.random.default_rng(4)
    base, other = draw.standard_normal((2, 1500, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    other -= (other * base).sum(axis=1, keepdims=True) * base
    near = 0.935 * base + np.sqrt(1 - 0.935 ** 2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    rows = [(k, v.tolist(), 1) for k, v in enumerate(np.vstack([base, near]))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for crowded in (embeddings.CROWDED, 2):
        found = {r["vec_id"]: r["component_id"] for r in embeddings.near_duplicates(table, crowded=crowded).collect()}
        assert len(found) == 3000 and sum(found[k + 1500] == k for k in range(1500)) >= 0.93 * 1500, crowded
    empty = embeddings.near_duplicates(table.limit(0))
    assert empty.count() == 0


def test_links_do_not_depend_on_how_full_a_cell_is(spark):
    """Pairs just above the threshold are the same in cells compared whole and in pieces."""
    draw = np.random.default_rng(6)
    base, other = draw.standard_normal((2, 400, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    other -= (other * base).sum(axis=1, keepdims=True) * base
    near = 0.932 * base + np.sqrt(1 - 0.932 ** 2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    rows = [(k, v.tolist(), 1) for k, v in enumerate(np.vstack([base, near]))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    whole, pieces = (sorted(map(tuple, embeddings.near_duplicates(table, crowded=n).collect())) for n in (embeddings.CROWDED, 2))
    assert whole == pieces
