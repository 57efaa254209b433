"""Source targets by brute force, permutations, and columns of any name."""

import random
from fractions import Fraction

import corpus_pipeline
from pyspark.sql import functions as F

from chartaudit.llm import mixing


def _targets(sizes):
    """Shares by weight; what a full source can't take is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: (5, 2, 1)[k % 3] for k, name in enumerate(names)}
    target, left, open_ = {}, Fraction(sum(sizes.values())), set(names)
    while open_:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] > 3 * sizes[s] * total}
        if not over:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: Fraction(3 * sizes[s]) for s in over}
        left -= sum(3 * sizes[s] for s in over)
        open_ -= over
    return target


def test_sources_meet_their_targets(spark):
    draw = random.Random(9)
    for block in (16, 1024):
        rows = [(k, "\n " + " ".join("w" * draw.randint(1, 3) for _ in range(draw.choice([0, 1, 9, 300]))) + " ",
                 draw.choice(["a", "a", "a", "b", "ü", None, f"small{k % 5}"])) for k in range(300)] + [(900, "only", "Z"), (901, None, "no words")]
        found = mixing.words_taken(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_words=block).collect()
        source, sizes, taken = {k: s for k, _, s in rows}, {}, {}
        for r in found:
            sizes[source[r["doc_id"]]] = sizes.get(source[r["doc_id"]], 0) + r["size"]
            taken[source[r["doc_id"]]] = taken.get(source[r["doc_id"]], 0) + r["taken"]
            assert r["taken"] <= 3 * r["size"] and r["taken"] == sum(part["words"] for part in r["shards"])
        expected = _targets(sizes)
        assert all(abs(r["target"] - expected[source[r["doc_id"]]]) < 1e-6 and r["source_size"] == sizes[source[r["doc_id"]]] for r in found)
        assert all(abs(taken[s] - expected[s]) <= 0.5 + 1e-6 for s in sizes)


def test_permutations(spark):
    sizes = [1, 2, 3, 10, 1000]
    rows = spark.createDataFrame([(size, key, k) for size in sizes for key in range(3) for k in range(size)], "size long, key int, place long")
    orders = {(r["size"], r["key"]): r["order"] for r in rows.withColumn("to", mixing.permuted(F.col("place"), F.col("size"), F.col("key"))).groupBy("size", "key").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "to"))), lambda x: x["to"]).alias("order")).collect()}
    assert all(sorted(order) == list(range(size)) for (size, _), order in orders.items())
    assert len({tuple(orders[1000, key]) for key in range(3)}) == 3
    steps = {(b - a) % 1000 for a, b in zip(orders[1000, 0], orders[1000, 0][1:])}
    assert len(steps) > 500  # no fixed stride


def test_stages_keep_columns_of_any_name(spark, data_root):
    folder = f"{data_root}/sf0.001"
    names = ["name", "run", "block", "size", "target", "words", "values", "clean", "places", "text_key", "row_id", "first_text", "toxicity", "shard",
             "at", "piece", "measures", "label", "own_id", "kept_0", "a.b"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.select(*(F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in names), *docs.columns)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        whole = F.lit(True)
        for column in names:
            whole &= F.col(f"`{column}`") == F.concat(F.lit(column), F.col("doc_id"))
        assert kept.count() > 0 and kept.where(~whole).count() == 0, name
        assert kept.where("n_chars <> length(text)").count() == 0, name
