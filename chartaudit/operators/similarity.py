"""Near-duplicate texts: token shingles, MinHash signatures and banded
locality-sensitive hashing, with the exact Jaccard index verified on the
candidate pairs only. Texts with equal shingle sets are compared once and
expanded into pairs at the end, so a letter copied a thousand times costs one
comparison with each of its neighbours.

Signatures are per-document minima of K universal hashes over the
document's shingle hashes, computed by one grouped aggregation over the
exploded shingles. Two documents become candidates when all R rows of one
of the B bands agree; with R = 4 and B = 16 (64 hashes, few enough for one
code-generated aggregation) a pair of similarity 0.8 is found with
probability above 0.999 and one of 0.7 with probability 0.98.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartaudit.functions.text import tokens

#: Prime modulus of the universal hash family (2^31 - 1).
PRIME = 2_147_483_647


def shingle_hashes(token_column: str, width: int = 5) -> Column:
    """Distinct 64-bit hashes of the ``width``-token shingles of a token
    array column; a text with fewer tokens uses its token set. The tokens
    must be a column of their own, not an expression, or they would be
    recomputed for every window."""
    toks = F.col(token_column)
    n = F.size(toks)
    windows = F.transform(F.sequence(F.lit(0), F.greatest(n - width, F.lit(0))),
                          lambda i: F.xxhash64(F.array_join(F.slice(toks, i + 1, width), " ")))
    singles = F.transform(toks, lambda t: F.xxhash64(t))
    return F.array_distinct(F.when(n >= width, windows).otherwise(singles))


def minhash_signatures(shingles: DataFrame, key: Sequence[str], hashes: int, seed: int = 17) -> DataFrame:
    """(key..., signature array<long>) from (key..., h) shingle-hash rows."""
    rng = random.Random(seed)
    coeffs = [(rng.randrange(1, PRIME), rng.randrange(0, PRIME)) for _ in range(hashes)]
    base = F.pmod(F.col("h"), F.lit(PRIME))
    mins = [F.min(F.pmod(base * a + b, F.lit(PRIME))).alias(f"_m{i}") for i, (a, b) in enumerate(coeffs)]
    grouped = shingles.groupBy(*key).agg(*mins)
    return grouped.select(*key, F.array(*[f"_m{i}" for i in range(hashes)]).alias("signature"))


def near_duplicates(docs: DataFrame, key: Sequence[str] = ("id", "ipp"), text: str = "texte",
                    threshold: float = 0.8, bands: int = 16, rows: int = 4, width: int = 5) -> DataFrame:
    """Pairs of rows (a < b on the key) whose shingle sets have a Jaccard
    index of at least ``threshold``, with that index."""
    from chartaudit.session import checkpoint_root, materialize

    key = list(key)
    checkpoint_root(docs.sparkSession)
    # Filter on the token array, not on the shingles: a predicate on the
    # shingles would be pushed below the projection and re-tokenise the
    # text inside every window.
    tokenised = docs.select(*key, tokens(text).alias("_tokens")).where(F.size("_tokens") > 0)
    texts = tokenised.select(*key, F.array_sort(shingle_hashes("_tokens", width)).alias("shingles"))
    texts = materialize(texts.withColumn("same", F.sha2(F.to_json(F.struct("shingles")), 256)), "shingle-sets")
    sets = materialize(texts.select("same", "shingles").dropDuplicates(["same"]), "distinct-shingle-sets")
    sigs = minhash_signatures(sets.select("same", F.explode("shingles").alias("h")), ["same"], bands * rows)
    band_rows = sigs.select("same", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice("signature", b * rows + 1, rows)))).alias("band", "bucket"))
    other = band_rows.withColumnRenamed("same", "like")
    candidates = band_rows.join(other, ["band", "bucket"]).where("same < like").select("same", "like").distinct()
    scored = (candidates.join(sets, "same").join(sets.select(F.col("same").alias("like"), F.col("shingles").alias("_other")), "like")
              .select("same", "like", (F.size(F.array_intersect("shingles", "_other"))
                                       / F.size(F.array_union("shingles", "_other"))).alias("similarity"))
              .where(F.col("similarity") >= threshold))
    copied = texts.groupBy("same").count().where("count > 1").select("same", F.col("same").alias("like"), F.lit(1.0).alias("similarity"))
    members = texts.select("same", F.struct(*key).alias("a"))
    pairs = (scored.unionByName(copied).join(members, "same")
             .join(members.select(F.col("same").alias("like"), F.col("a").alias("b")), "like")
             .where((F.col("same") != F.col("like")) | (F.col("a") < F.col("b")))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "similarity").where("a < b"))
    return pairs.select(*[F.col(f"a.{k}").alias(f"{k}_a") for k in key], *[F.col(f"b.{k}").alias(f"{k}_b") for k in key], "similarity")
