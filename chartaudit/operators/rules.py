"""Keyword rules: clause expansion, code lists and validation.

A rule keyword is a small search expression. Clauses are separated by
spaces outside double quotes; ``|`` joins two clauses as OR and a space as
AND, evaluated left to right without precedence, so ``a | b c`` is
``(a OR b) AND c``. A leading ``+`` is dropped and a leading ``-`` negates a
clause. Clause kinds:

* ``"w1 w2"``: phrase, the words adjacent and in order;
* ``"w1 w2"~N``: proximity, the words within N position moves;
* ``t*``: prefix, some token starts with ``t``;
* ``t~N``: fuzzy, some token within N edits of ``t`` (N at most 2);
* anything else: term, every token of it present.

The expansion is a fold over each keyword's clause list that produces the
disjunctive normal form: one row per (keyword, branch, clause).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartaudit.functions.codes import code_list
from chartaudit.functions.text import tokens

#: One lexical item of a keyword: an OR bar, a (signed) quoted phrase with an
#: optional ~N, or a run of characters without spaces or bars.
ITEM_PATTERN = r'\||[+-]?"[^"]*"(?:~\d+)?|[^\s|]+'

#: Largest edit distance of a fuzzy term.
MAX_FUZZY_EDITS = 2

CLAUSE_KINDS = ("term", "phrase", "proximity", "prefix", "fuzzy")


def _classify(items: DataFrame) -> DataFrame:
    """Clause fields of one lexical item per row (column ``text``)."""
    body = F.regexp_replace("text", r"^[+-]", "")
    out = (items.withColumn("negated", F.col("text").startswith("-")).withColumn("_body", body)
           .withColumn("kind", F.when(F.col("_body").rlike(r'^".*"~\d+$'), "proximity")
                       .when(F.col("_body").rlike(r'^".*"$') & (F.length("_body") >= 2), "phrase")
                       .when(F.col("_body").endswith("*"), "prefix")
                       .when(F.col("_body").rlike(r"~\d+$"), "fuzzy")
                       .otherwise("term")))
    number = F.regexp_extract("_body", r"~(\d+)$", 1).cast("int")
    k = F.col("kind")
    out = (out.withColumn("_inner", F.when(k == "proximity", F.regexp_extract("_body", r'^"(.*)"~\d+$', 1))
                          .when(k == "phrase", F.regexp_extract("_body", r'^"(.*)"$', 1))
                          .when(k == "prefix", F.regexp_replace("_body", r"\*$", ""))
                          .when(k == "fuzzy", F.regexp_replace("_body", r"~\d+$", ""))
                          .otherwise(F.col("_body")))
           .withColumn("distance", F.when(k == "proximity", number)
                       .when(k == "fuzzy", F.when(number <= MAX_FUZZY_EDITS, number).otherwise(F.raise_error(F.concat(
                           F.lit(f"at most {MAX_FUZZY_EDITS} edits are supported in a fuzzy term: "), F.col("text"))).cast("int"))))
           .withColumn("_words", tokens("_inner")))
    # Prefix and fuzzy clauses carry one term: the token next to the operator.
    single = F.when(F.size("_words") > 0, F.array(F.element_at("_words", -1))) \
        .otherwise(F.array().cast("array<string>"))
    return out.withColumn("terms", F.when(k.isin("prefix", "fuzzy"), single).otherwise(F.col("_words")))


def rule_clauses(keywords: DataFrame) -> DataFrame:
    """Expand distinct keywords into (keyword, branch, clause, negated, kind,
    terms, distance). A keyword containing parentheses fails the job:
    grouping is written as separate rules instead."""
    # Repeated keywords give identical clause structs, merged by the set
    # below, so no separate de-duplication pass is needed.
    kw = (keywords.select("keyword").where(F.col("keyword").isNotNull())
          .withColumn("_guard", F.when(F.col("keyword").rlike(r"[()]"),
                                       F.raise_error(F.concat(F.lit("parentheses are not supported in keyword: "),
                                                              F.col("keyword"))))))
    kw = kw.withColumn("_items", F.regexp_extract_all(F.col("keyword"), F.lit(ITEM_PATTERN), 0))
    marked = kw.select("keyword", "_guard", F.posexplode(F.transform(
        "_items", lambda x, i: F.struct(x.alias("text"), F.coalesce(
            F.get(F.col("_items"), i - 1) == F.lit("|"), F.lit(False)).alias("or_before")))).alias("pos", "_m"))
    items = marked.select("keyword", "_guard", "pos", "_m.text", "_m.or_before").where(F.col("text") != "|")
    clauses = _classify(items).where(F.size("terms") > 0)
    per_keyword = clauses.groupBy("keyword").agg(
        F.max(F.col("_guard").isNull()).alias("_ok"),
        F.array_sort(F.collect_set(F.struct("pos", "or_before", "negated", "kind", "terms", "distance")))
        .alias("_clauses"))
    empty = F.array().cast("array<array<int>>")
    branches = F.aggregate(
        F.transform("_clauses", lambda c, i: F.struct(i.alias("i"), c["or_before"].alias("o"))),
        empty,
        lambda acc, c: F.when(F.size(acc) == 0, F.array(F.array(c["i"])))
        .when(c["o"], F.concat(acc, F.array(F.array(c["i"]))))
        .otherwise(F.transform(acc, lambda b: F.concat(b, F.array(c["i"])))),
    )
    expanded = (per_keyword.where(F.col("_ok")).withColumn("_branches", branches)
                .select("keyword", "_clauses", F.posexplode("_branches").alias("branch", "_idx"))
                .select("keyword", "branch", "_clauses", F.posexplode("_idx").alias("clause", "_i")))
    c = F.element_at(F.col("_clauses"), F.col("_i") + 1)
    return expanded.select(
        "keyword", F.col("branch").cast("int").alias("branch"), F.col("clause").cast("int").alias("clause"),
        c["negated"].alias("negated"), c["kind"].alias("kind"), c["terms"].alias("terms"),
        c["distance"].alias("distance"))


def clean_rules(rules: DataFrame) -> DataFrame:
    """Rule rows that can be applied: a keyword and at least one code.

    ``rule_codes`` is the comma list trimmed with empty items dropped."""
    return (rules.where(F.col("keyword").isNotNull())
            .withColumn("rule_codes", code_list("codes"))
            .where(F.size("rule_codes") > 0))


def rule_validation(rules: DataFrame) -> DataFrame:
    """One row per distinct (trimmed keyword, code list) with its copy count
    and the first problem found: ``no_code``, ``bad_separator`` (an item
    holding ``;`` or a space) or ``no_keyword``; null when the rule is usable."""
    keyword = F.trim(F.col("keyword"))
    codes = code_list("codes")
    grouped = (rules.select(keyword.alias("keyword"), codes.alias("code_list"),
                            F.col("codes").isNull().alias("_null_codes"))
               .groupBy("keyword", "code_list")
               .agg(F.count(F.lit(1)).alias("copies"), F.max("_null_codes").alias("_null_codes")))
    problem = (F.when(F.col("_null_codes") | (F.size("code_list") == 0), "no_code")
               .when(F.exists("code_list", lambda x: x.contains(";") | x.contains(" ")), "bad_separator")
               .when(F.coalesce(F.col("keyword"), F.lit("")) == "", "no_keyword"))
    return grouped.select("keyword", "code_list", "copies", problem.alias("problem"))
