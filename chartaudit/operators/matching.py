"""Matching rule keywords against sentences in one pass.

Plan, for any number of rules:

1. Each keyword branch (an AND of clauses, see :mod:`.rules`) picks one
   positive *anchor* clause. Its anchor keys are ``t:<token>`` for a term,
   phrase or proximity clause (the longest token), ``p:<prefix>`` for a
   prefix clause, the exact vocabulary tokens within N edits for a fuzzy
   clause, or ``*`` for a branch with only negated clauses.
2. Every sentence emits its distinct keys once: its distinct tokens, their
   prefixes of the lengths the rules use, and ``*``.
3. An equi-join of sentence keys to the (small, size-checked, broadcast)
   anchor table yields candidate (sentence, branch) pairs with no shuffle of
   the sentences; the branch's full clause list is then checked exactly on
   the sentence's tokens.

Fuzzy clauses are expanded once against the vocabulary of the sentences,
using shared deletion variants as an exact index (two strings within N
edits, a swap of neighbours counting as one, share a string reachable by at
most N deletions from each), and each candidate is verified by the optimal
string alignment distance.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from chartaudit.functions.text import tokens
from chartaudit.session import broadcast_if_small, checkpoint_root, materialize

TOKENS = "_tokens"
#: Most anchor keys that sentences are filtered by before they are joined.
MAX_FILTER_KEYS = 10_000


def osa_distance(a: str, b: str) -> int:
    """Optimal string alignment distance: insertions, deletions,
    substitutions and swaps of two neighbouring characters cost one each,
    and no substring is edited twice."""
    la, lb = len(a), len(b)
    prev2: list[int] = []
    prev = list(range(lb + 1))
    for i in range(1, la + 1):
        cur = [i] + [0] * lb
        for j in range(1, lb + 1):
            cost = 0 if a[i - 1] == b[j - 1] else 1
            best = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + cost)
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                best = min(best, prev2[j - 2] + 1)
            cur[j] = best
        prev2, prev = prev, cur
    return prev[lb]


@F.pandas_udf(IntegerType())
def _osa_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([osa_distance(x, y) for x, y in zip(a, b)], dtype="int32")


def _single_deletions(s: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
                       lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, 1 << 20)))


def deletion_variants(s: Column, edits: int) -> Column:
    """The string and every string reachable by at most ``edits`` (<= 2)
    character deletions."""
    one = _single_deletions(s)
    out = F.concat(F.array(s), one)
    if edits >= 2:
        out = F.concat(out, F.flatten(F.transform(one, _single_deletions)))
    return F.array_distinct(out)


def fuzzy_expansions(sentence_tokens: DataFrame, fuzzy: DataFrame, max_edits: int) -> DataFrame:
    """(keyword, branch, clause, token) for vocabulary tokens within the
    clause's edit distance of its term.

    ``sentence_tokens`` has the token array column; ``fuzzy`` has keyword,
    branch, clause, term, distance. Only tokens whose length can be within
    reach of some term enter the (de-duplicated) vocabulary."""
    bounds = fuzzy.agg(F.min(F.length("term")).alias("lo"), F.max(F.length("term")).alias("hi")).first()
    lo, hi = bounds["lo"] - max_edits, bounds["hi"] + max_edits
    vocab = (sentence_tokens.select(F.explode(F.array_distinct(TOKENS)).alias("token"))
             .filter(F.length("token").between(lo, hi)).distinct())
    vocab_keys = vocab.select("token", F.explode(deletion_variants(F.col("token"), max_edits)).alias("variant"))
    term_keys = fuzzy.select("keyword", "branch", "clause", "term", "distance",
                             F.explode(deletion_variants(F.col("term"), max_edits)).alias("variant"))
    candidates = (vocab_keys.join(broadcast_if_small(term_keys), "variant")
                  .filter(F.abs(F.length("token") - F.length("term")) <= F.col("distance"))
                  .select("keyword", "branch", "clause", "term", "distance", "token").distinct())
    return (candidates.filter(_osa_udf("token", "term") <= F.col("distance"))
            .select("keyword", "branch", "clause", "token"))


_CLAUSE_HOLDS = f"""
CASE c.kind
  WHEN 'term' THEN forall(c.terms, x -> array_contains({TOKENS}, x))
  WHEN 'phrase' THEN contains(concat(' ', array_join({TOKENS}, ' '), ' '),
                              concat(' ', array_join(c.terms, ' '), ' '))
  WHEN 'prefix' THEN exists({TOKENS}, t -> startswith(t, c.terms[0]))
  WHEN 'fuzzy' THEN arrays_overlap({TOKENS}, c.expansions)
  WHEN 'proximity' THEN exists(sequence(0, size(c.terms) - 1), j ->
      exists(filter(transform({TOKENS}, (t1, p1) -> IF(t1 = c.terms[j], p1, -1)), p2 -> p2 >= 0), p ->
        forall(sequence(0, size(c.terms) - 1), i ->
          exists(filter(transform({TOKENS}, (t2, q1) -> IF(t2 = c.terms[i], q1, -1)), q2 -> q2 >= 0), q ->
            q - i >= p - j AND q - i <= p - j + c.distance))))
  ELSE false
END
"""

#: SQL test that every clause of the candidate branch holds (a negated
#: clause holds when its condition fails).
BRANCH_HOLDS_SQL = f"forall(_clauses, c -> coalesce(({_CLAUSE_HOLDS}) <> c.negated, false))"


def _longest(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(""), lambda a, t: F.when(F.length(t) > F.length(a), t).otherwise(a))


def keyword_matches(sentences: DataFrame, clauses: DataFrame, text: str = "sentence",
                    distinct_on: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``sentences`` (one per matching keyword) whose ``text``
    satisfies a keyword, with a ``keyword`` column added.

    ``clauses`` is the output of :func:`.rules.rule_clauses`. When
    ``distinct_on`` is given, rows are de-duplicated on those columns plus
    the keyword, which also merges two branches matching one sentence."""
    s = sentences.filter(F.col(text).isNotNull()).withColumn(TOKENS, tokens(text))
    # The clause table is small but read by several planning steps; store
    # it once in the shared checkpoint folder.
    checkpoint_root(sentences.sparkSession)
    clauses = materialize(clauses, "clauses", single_file=True)

    branch_info = clauses.groupBy("keyword", "branch").agg(F.max(~F.col("negated")).alias("has_positive"))
    facts = clauses.agg(
        F.sort_array(F.collect_set(F.when((F.col("kind") == "prefix") & ~F.col("negated"),
                                          F.length(F.col("terms")[0])))).alias("prefix_lengths"),
        F.max(F.when(F.col("kind") == "fuzzy", F.col("distance"))).alias("fuzzy_edits"),
    ).crossJoin(branch_info.agg(F.sum(F.when(~F.col("has_positive"), 1).otherwise(0)).alias("negative_only"))).first()
    prefix_lengths = [int(x) for x in (facts["prefix_lengths"] or [])]
    fuzzy_edits = facts["fuzzy_edits"]
    negative_only = (facts["negative_only"] or 0) > 0

    # Fuzzy clauses: expand to exact vocabulary tokens, materialised once.
    if fuzzy_edits is not None:
        fuzzy = clauses.filter(F.col("kind") == "fuzzy").select(
            "keyword", "branch", "clause", F.col("terms")[0].alias("term"), "distance")
        expansions = materialize(fuzzy_expansions(s.select(TOKENS), fuzzy, int(fuzzy_edits)), "fuzzy")
        per_clause = expansions.groupBy("keyword", "branch", "clause").agg(
            F.collect_set("token").alias("expansions"))
        enriched = clauses.join(per_clause, ["keyword", "branch", "clause"], "left")
    else:
        enriched = clauses.withColumn("expansions", F.lit(None).cast("array<string>"))
    enriched = enriched.withColumn("expansions",
                                   F.coalesce("expansions", F.array().cast("array<string>")))

    rank = (F.when(F.col("negated"), 9).when(F.col("kind").isin("term", "phrase", "proximity"), 0)
            .when(F.col("kind") == "prefix", 1).otherwise(2))
    ranked = enriched.withColumn("_rank", rank).withColumn("_anchor_token", _longest(F.col("terms")))
    branches = ranked.groupBy("keyword", "branch").agg(
        F.sort_array(F.collect_list(F.struct("clause", "negated", "kind", "terms", "distance",
                                             "expansions"))).alias("_clauses"),
        F.min_by(F.struct("_rank", "kind", "_anchor_token", "terms", "expansions", "clause"),
                 F.struct(F.col("_rank"), -F.length("_anchor_token"), F.col("clause"))).alias("_anchor"),
    )
    a = F.col("_anchor")
    anchor_keys = (F.when(a["_rank"] == 0, F.array(F.concat(F.lit("t:"), a["_anchor_token"])))
                   .when(a["_rank"] == 1, F.array(F.concat(F.lit("p:"), a["terms"][0])))
                   .when(a["_rank"] == 2, F.transform(a["expansions"], lambda x: F.concat(F.lit("t:"), x)))
                   .otherwise(F.array(F.lit("*"))))
    # A fuzzy anchor holds where one of its keys is met, so its (possibly many)
    # expansions need not travel with each of them.
    open_clauses = F.filter("_clauses", lambda c: (a["_rank"] != 2) | (c["clause"] != a["clause"]))
    anchors = branches.select("keyword", open_clauses.alias("_clauses"), F.explode(anchor_keys).alias("_key"))
    anchors = materialize(anchors, "anchors", single_file=True)
    known = [r["_key"] for r in anchors.select("_key").distinct().limit(MAX_FILTER_KEYS + 1).collect()]
    anchors = broadcast_if_small(anchors)

    keys = F.transform(F.array_distinct(F.col(TOKENS)), lambda t: F.concat(F.lit("t:"), t))
    if prefix_lengths:
        prefixes = F.flatten(F.transform(
            F.array(*[F.lit(n) for n in prefix_lengths]),
            lambda n: F.transform(F.filter(F.col(TOKENS), lambda t: F.length(t) >= n),
                                  lambda t: F.concat(F.lit("p:"), F.substring(t, F.lit(1), n)))))
        keys = F.array_distinct(F.concat(keys, prefixes))
    if negative_only:
        keys = F.concat(keys, F.array(F.lit("*")))

    # Most tokens are no anchor; dropped here, they don't copy their sentence for the join.
    if len(known) <= MAX_FILTER_KEYS:
        keys = F.filter(keys, lambda key: key.isin(known))
    candidates = s.withColumn("_key", F.explode(keys)).join(anchors, "_key")
    matched = candidates.filter(F.expr(BRANCH_HOLDS_SQL)).drop("_key", "_clauses", TOKENS)
    if distinct_on is not None:
        matched = matched.dropDuplicates(list(distinct_on) + ["keyword"])
    return matched
