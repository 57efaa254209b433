"""Collocations, source divergences and license notices against brute force."""

import random
import re
from collections import Counter, defaultdict

import pytest

from chartaudit.llm import collocations, divergence, license_scan

SCHEMA = "doc_id long, text string, lang string, source string, count long, phrase string, term string, spans string, rank string"
CLASHES = (None, "x", "y", "z", "w")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _texts():
    """Invented texts of few words, so that phrases repeat, with odd rows."""
    draw = random.Random(3)
    pool = ["Alpha", "beta", "gÉnial", "the", "of", "THE", "delta9", "x|y", "(so)"]
    rows = []
    for k in range(1200):
        words = [draw.choice(pool) for _ in range(draw.choice([0, 1, 3, 30]))]
        if k % 3 == 0:
            words += ["fast", "Moving", "average", "model"] * draw.choice([1, 1, 2])
        text = "".join(w + draw.choice([" ", " ", " ", " ", " ", " ", "  ", "\t", ". ", "\n", ", ", "\r\n"]) for w in words)
        rows.append((k, text, draw.choice(["en", "en", "fr", None, ""]), draw.choice(["a", "b", "ü", None]), *CLASHES))
    rows += [(500, None, "en", "a", *CLASHES), (None, "the of the", None, None, *CLASHES), (501, "q q q q q q " * 20_000, "en", "a", *CLASHES),
             (502, "123 !", "de", "only digits", *CLASHES), (503, "", "de", "b", *CLASHES)]
    return rows + rows[:50]


def _expected_phrases(rows, least=30):
    counts, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", _lower(text)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    kept = {key: n for key, n in counts.items() if n >= least and len(key[1]) > 1}
    found = defaultdict(list)
    for (lang, words), a in kept.items():
        inside = lambda longer: any(longer[i:i + len(words)] == words for i in range(len(longer) - len(words) + 1))
        if any(other == lang and len(longer) > len(words) and 100 * n >= 80 * a and inside(longer) for (other, longer), n in kept.items()):
            continue
        cuts = [(2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found[lang].append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return {(lang, rank, phrase.decode(), -a, left, right, total[lang], -score) for lang, phrases in found.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases), 1)}


def test_collocations(spark):
    rows = _texts()
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = _expected_phrases(rows)
    assert len({lang for lang, *_ in expected}) >= 3
    assert {tuple(r) for r in collocations.collocations(docs.repartition(5)).collect()} == expected
    few = {tuple(r) for r in collocations.collocations(docs, top=3).collect()}
    assert few == {row for row in expected if row[1] <= 3}


def _expected_divergences(rows, least):
    groups, documents, counts = set(), Counter(), Counter()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = re.findall(r"[^\x00-\x40\x5b-\x60\x7b-\x7f]+", _lower(text))
        documents.update((lang, term) for term in set(terms))
        counts.update((lang, source, term) for term in terms)
    found = set()
    for lang in {lang for lang, _ in groups}:
        sources = sorted(s for of, s in groups if of == lang)
        kept = [term for (of, term), n in documents.items() if of == lang and n >= least]
        table = {s: {t: counts[lang, s, t] for t in kept} for s in sources}
        table[None] = {t: sum(table[s][t] for s in sources) for t in kept}
        p = {s: {t: 1 + 10 ** 9 * (n + 2) // (sum(row.values()) + 2 * len(kept)) for t, n in row.items()} for s, row in table.items()}
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = sorted((-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            best = sorted((-f(p[s][t], p[None][t]), t.encode()) for t in kept if table[s][t] and p[s][t] > p[None][t])[:10]
            for part, items in (("pair", pairs), ("term", best)):
                found |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


@pytest.mark.parametrize("least", [10, 1, 10_000])
def test_divergences(spark, least):
    rows = _texts()
    found = divergence.divergences(spark.createDataFrame(rows, SCHEMA).repartition(5), least)
    assert {tuple(r) for r in found.collect()} == _expected_divergences(rows, least)


def test_shares_of_counts_beyond_64_bit_products():
    import numpy as np

    counts, total = np.array([3, 10 ** 13 + 7, 9 * 10 ** 14 + 1]), 9 * 10 ** 14 + 1
    assert divergence.shares(counts, total).tolist() == [1 + 10 ** 9 * int(n) // total for n in counts]


def test_counts_are_handed_on_in_parts():
    import pyarrow as pa

    from chartaudit.llm.stripes import fold

    draw = random.Random(1)
    rows = [[(draw.choice("abcdefghij") * draw.randint(1, 9), draw.randint(0, 5)) for _ in range(40)] for _ in range(30)]
    parts = [pa.table([pa.array([k for k, _ in part]), pa.array([n for _, n in part])], ["key", "count"]) for part in rows]
    batches, found, expected = list(fold(iter(parts), ["count"], 60)), Counter(), Counter()
    for batch in batches:
        for key, n in zip(*batch.to_pydict().values()):
            found[key] += n
    for part in rows:
        for key, n in part:
            expected[key] += n
    assert found == expected and 1 < len(batches) and all(len(b) <= 100 for b in batches)


def test_license_notices(spark):
    draw = random.Random(5)
    filler = lambda n: [draw.choice(["and", "the", "license", "mit", "general", "public", "apache", "été", "v2"]) for _ in range(n)]
    notice = next(n.text for n in license_scan.NOTICES if n.text.startswith("Redistribution"))
    words = notice.split()
    # One word changed, one left out; the last word comes late and counts as left out.
    edited = words[:4] + ["Really"] + words[5:12] + words[13:20] + ["and", "more"] + words[20:]
    rows = [(k, " ".join(filler(draw.choice([0, 1, 5, 60]))) + draw.choice([" MIT-License!", " the Apache\nLICENSE", ""])) for k in range(200)]
    rows += [(300, " ".join(filler(20) + edited + filler(20))), (301, " ".join(words[:10])), (302, None), (303, "mit license " * 20_000),
             (None, "MIT license"), (304, "under CC BY-NC 4.0"), (304, "mit licenseé"), (305, " ".join(draw.sample(words, len(words))))]
    rows += rows[:20]
    docs = spark.createDataFrame([(*row, "a", "b", "c") for row in rows], "doc_id long, text string, spans string, text_key string, found string")
    expected, found = Counter(), Counter()
    for doc_id, text in rows:
        text = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", _lower(text))
        at = sorted((i, label) for phrase, label in ((["mit", "license"], "mit"), (["apache", "license"], "apache"),
                                                     (["general", "public", "license"], "gpl"))
                    for i in range(len(text)) if text[i:i + len(phrase)] == phrase)
        expected[doc_id, len(text), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({x for _, x in at}))] += 1
    labels = license_scan.license_labels(docs.repartition(3)).collect()
    for r in labels:
        found[tuple(r)[:6]] += 1
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
    assert found == expected
    of = {(r["doc_id"], r["n_words"]): r for r in labels}
    assert "bsd" in of[300, 40 + len(re.findall(r"\w+", " ".join(edited)))]["labels"]
    assert "bsd" not in of[301, 10]["labels"] and "bsd" not in of[305, len(re.findall(r"\w+", notice))]["labels"]
    assert of[304, 6]["labels"] == "cc-by-nc"
    place = [x for r in license_scan.scan(docs.where("doc_id = 300")).collect() for x in r["found"]
             if license_scan.NOTICES[x["notice"]].text == notice]
    assert [(x["start"], x["words"]) for x in place] == [(20, len(edited) - 3)] and 0.8 <= place[0]["similarity"] < 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for job in (collocations.collocations, divergence.divergences, license_scan.license_labels):
        assert job(docs).count() == 0
