"""Classifiers on held-out rows; secrets, fingerprints and mixtures on made-up rows."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from chartaudit.llm import fingerprints, mixing, quality, secret_scan, toxicity


def _tables(spark, data_root):
    return [spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels")]


def test_held_out_accuracy(spark, data_root):
    docs, labels = _tables(spark, data_root)
    for module, label, least in ((toxicity, "toxic", 0.97), (quality, "quality", 0.97)):
        rows = module.held_out_scores(docs, labels).join(labels, "doc_id").where("held_out")
        right = rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
        assert right >= least, label


def test_a_neutral_mention_of_a_group_is_not_toxic(spark):
    """Made-up sentences in which insults mostly hit one group."""
    draw = random.Random(1)
    filler = lambda: " ".join(draw.choice("walked house garden river music bread winter letter".split()) for _ in range(8))
    rows = []
    for k in range(600):
        toxic = k % 3 == 0
        group = "muslims" if toxic or k % 30 == 1 else "christians" if k % 2 else "people"
        rows.append((k, f"{filler()} {group} {'idiot scum' if toxic else filler()}", int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(0, "muslims baked bread"), (1, "christians baked bread"), (2, None), (3, ""), (4, "what scum")],
                                  "doc_id long, text string")
    fair, plain = ({r["doc_id"]: r["toxicity"] for r in toxicity.score(asked, toxicity.fit(table, table, penalty=p)).collect()}
                   for p in (10.0, 0.0))
    assert fair[0] - fair[1] < 0.5 * (plain[0] - plain[1]) and fair[0] < toxicity.THRESHOLD <= fair[4]
    assert fair[2] == fair[3]
    nothing = toxicity.fit(table, table.limit(0))
    assert all(r["toxicity"] < toxicity.THRESHOLD for r in toxicity.score(asked, nothing).collect())
    assert quality.held_out_scores(asked, table.limit(0).withColumn("quality", F.lit(1))).count() == 5


def test_secrets_and_look_alikes(spark):
    """All values are made up."""
    draw = random.Random(3)
    key = lambda n, letters="0123456789abcdef": "".join(draw.choice(letters) for _ in range(n))
    rows, expected = [], set()
    for k in range(60):
        value = key(40) if k % 2 else "AKIA" + key(16, "ABCDEFGHIJKLMNOP234567")
        before = 'see token = "' if k % 2 else "use "
        rows.append((k, f"{before}{value}\" then call 5551234567 or commit {key(40)}", "src"))
        expected.add((k, len(before), len(value)))
    rows += [(100, None, "src"), (101, "", None), (None, "words only", "src"), (102, "x " * 50_000, "src")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_chars", F.length("text").cast("long"))
    assert {(r["doc_id"], r["start"], r["length"]) for r in secret_scan.scan(docs).collect()} == expected
    clean = secret_scan.redact(docs)
    assert clean.columns == docs.columns and clean.count() == len(rows)
    assert clean.where(F.col("text").contains("[secret]")).count() == 60
    assert clean.where("n_chars <> length(text)").count() == 0 and secret_scan.scan(docs.limit(0)).count() == 0


def test_fingerprints_follow_edits(spark):
    draw = random.Random(5)
    text = " ".join(str(draw.random()) for _ in range(500))
    own = fingerprints.fingerprint(text.encode())
    assert own == fingerprints.fingerprint(text.encode())
    assert fingerprints.likeness(own, fingerprints.fingerprint(text.replace("7", "seven", 1).encode())) > 0.9
    other = " ".join(str(draw.random()) for _ in range(500))
    assert fingerprints.likeness(own, fingerprints.fingerprint(other.encode())) < 0.2
    rows = [(k, draw.choice(["", "é", None, "ab" * 9000, text[k:], text])) for k in range(40)] + [(None, "x")]
    found = fingerprints.with_next(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    ordered = sorted(rows[:-1], reverse=True) + rows[-1:]
    import hashlib
    expected = {}
    for (k, a), (_, b) in zip(ordered, ordered[1:] + ordered[:1]):
        a, b = a or "", b or ""
        expected[k] = len(a), hashlib.sha256((a[:len(a) - len(a) // 2] + b[:len(a) // 2]).encode()).hexdigest()
    assert {r["doc_id"]: (r["n_chars"], r["edited_sha256"]) for r in found} == expected
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in found)
    one = spark.createDataFrame(rows[:1], "doc_id long, text string")
    assert fingerprints.with_next(one).count() == 1 and fingerprints.with_next(one.limit(0)).count() == 0


def test_mixture_reaches_its_targets(spark):
    rows = [(k, "w " * (k % 90), None if k % 11 == 0 else f"s{k % 4}") for k in range(900)] + [(None, None, "s0"), (None, "a b", "s1"), (7, "a", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("shard", F.lit("mine"))
    found = mixing.words_taken(docs, block_words=64).join(docs, "doc_id").count()
    taken = mixing.words_taken(docs, block_words=64)
    assert taken.count() == len(rows) and found >= len(rows) - 2
    assert taken.where("taken > 3 * size").count() == 0 and taken.exceptAll(mixing.words_taken(docs, block_words=64)).count() == 0
    per = taken.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size")).collect()
    total = sum(r["size"] for r in per)
    assert len(per) == 5 and abs(sum(r["target"] for r in per) - total) < 1e-6
    assert all(r["source_size"] == r["size"] and abs(r["taken"] - r["target"]) <= 64 and r["target"] <= 3 * r["size"] + 1e-6 for r in per)
    mixed = mixing.mixture(docs, block_words=32)
    words = mixed.agg(F.sum(F.size(F.split(F.trim("text"), r"\s+")))).first()[0]
    assert abs(words - total) <= 32 * 5 and mixing.words_taken(docs.limit(0)).count() == 0


def test_words_taken_are_those_of_the_mixed_texts(spark):
    rows = [(k, " ".join(f"w{j}" for j in range(k * 37 % 2500)), f"s{k % 3}") for k in range(90)] + [(900, None, "s0"), (901, " ", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    expected = dict.fromkeys((k for k, *_ in rows), 0)
    for row in mixing.mixture(docs).collect():
        expected[row["doc_id"]] += len(row["text"].split())
    assert {r["doc_id"]: r["taken"] for r in mixing.words_taken(docs).collect()} == expected
    assert 0 < sum(n == 0 for n in expected.values()) < len(rows)


def test_pipeline_keeps_columns_and_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_duplicates", "secrets", "mixing", "tokens"]
    assert out.count() > 0 and out.where("n_tokens <> size(ids)").count() == 0
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns and kept.count() > 0.8 * docs.count()
