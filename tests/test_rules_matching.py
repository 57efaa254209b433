import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from chartaudit.operators.matching import keyword_matches, osa_distance
from chartaudit.operators.rules import ITEM_PATTERN, rule_clauses, rule_validation
from tests.test_text_codes import python_tokens


# ---------------------------------------------------------------- model

def model_clauses(keyword):
    """Plain-Python reading of the keyword syntax: list of (or_before, negated, kind, terms, distance)."""
    items = re.findall(ITEM_PATTERN, keyword)
    out = []
    for i, text in enumerate(items):
        if text == "|":
            continue
        or_before = i > 0 and items[i - 1] == "|"
        negated = text.startswith("-")
        body = text[1:] if text[:1] in "+-" else text
        if re.fullmatch(r'".*"~\d+', body):
            kind, inner, dist = "proximity", re.fullmatch(r'"(.*)"~(\d+)', body).group(1), int(body.rsplit("~", 1)[1])
        elif re.fullmatch(r'".*"', body) and len(body) >= 2:
            kind, inner, dist = "phrase", body[1:-1], None
        elif body.endswith("*"):
            kind, inner, dist = "prefix", body[:-1], None
        elif re.search(r"~\d+$", body):
            kind, inner, dist = "fuzzy", re.sub(r"~\d+$", "", body), min(int(body.rsplit("~", 1)[1]), 2)
        else:
            kind, inner, dist = "term", body, None
        terms = python_tokens(inner)
        if kind in ("prefix", "fuzzy"):
            terms = terms[-1:]
        if terms:
            out.append((or_before, negated, kind, terms, dist))
    return out


def model_branches(keyword):
    branches = []
    for or_before, *clause in model_clauses(keyword):
        if not branches:
            branches = [[tuple(clause)]]
        elif or_before:
            branches.append([tuple(clause)])
        else:
            branches = [b + [tuple(clause)] for b in branches]
    return branches


def clause_holds(clause, toks):
    negated, kind, terms, dist = clause
    if kind == "term":
        ok = all(t in toks for t in terms)
    elif kind == "phrase":
        k = len(terms)
        ok = any(toks[p:p + k] == terms for p in range(len(toks) - k + 1))
    elif kind == "proximity":
        positions = [[p for p, t in enumerate(toks) if t == term] for term in terms]
        ok = any(max(p - i for i, p in enumerate(c)) - min(p - i for i, p in enumerate(c)) <= dist
                 for c in itertools.product(*positions))
    elif kind == "prefix":
        ok = any(t.startswith(terms[0]) for t in toks)
    else:
        ok = any(osa_reference(t, terms[0]) <= dist for t in toks)
    return ok != negated


def osa_reference(a, b):
    d = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) + 1):
        d[i][0] = i
    for j in range(len(b) + 1):
        d[0][j] = j
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[len(a)][len(b)]


def model_match(keyword, text):
    if text is None:
        return False
    toks = python_tokens(text)
    return any(all(clause_holds(c, toks) for c in b) for b in model_branches(keyword))


# ---------------------------------------------------------------- cases

# Made-up sentences for the test, with odd rows: empty, null, accents, apostrophes.
SENTENCES = [
    "Neutropénie fébrile sous chimiothérapie.",
    "Pas de neutropénie ; patient fébrile.",
    "Fébrile, neutropénie profonde.",
    "Anémie ferriprive traitée.",
    "ANÉMIE inflammatoire.",
    "Embolie pulmonaire droite.",
    "Pulmonaire embolie inversée.",
    "Embolie segmentaire et pulmonaire bilatérale.",
    "Thrombopénie modérée.",
    "Dénutrition sévère, perte de poids.",
    "Denutirtion modérée.",
    "Dnutrition légère.",
    "L’ulcre gastrique.",
    "Sepsis sévère.",
    "Septicémie à staphylocoque.",
    "Douleur chronique lombaire.",
    "Douleur aiguë.",
    "Lymphœdème du bras.",
    "Insuffisance rénale aiguë sur chronique.",
    "...",
    "",
    None,
    "Hypokaliémie et hyponatrémie.",
    "aplasie aplasie aplasie",
]

KEYWORDS = [
    "neutropénie fébrile", "anémie -ferriprive", '"embolie pulmonaire"~2', '"embolie pulmonaire"',
    "thrombopén*", "dénutrition~1", "ulcer~1", "sepsis | septicémie", "douleur +chronique", "lymphoedème",
    "lymphœdè*", '"insuffisance rénale aiguë"', "-fébrile", "sepsis | douleur aiguë", "hypo*",
    '"pulmonaire embolie"~0', "  aplasie  ", "denutrition~2",
]


def test_clause_expansion_examples(spark):
    kw = spark.createDataFrame([(k,) for k in ["a | b c", "+x -y", '"p q"~3', "abc*", "abc~2", "l'ané*"]],
                               "keyword string")
    rows = {(r["keyword"], r["branch"], r["clause"]): (r["negated"], r["kind"], r["terms"], r["distance"])
            for r in rule_clauses(kw).collect()}
    assert rows[("a | b c", 0, 0)] == (False, "term", ["a"], None)
    assert rows[("a | b c", 0, 1)] == (False, "term", ["c"], None)
    assert rows[("a | b c", 1, 0)] == (False, "term", ["b"], None)
    assert rows[("a | b c", 1, 1)] == (False, "term", ["c"], None)
    assert rows[("+x -y", 0, 1)] == (True, "term", ["y"], None)
    assert rows[('"p q"~3', 0, 0)] == (False, "proximity", ["p", "q"], 3)
    assert rows[("abc*", 0, 0)] == (False, "prefix", ["abc"], None)
    assert rows[("abc~2", 0, 0)] == (False, "fuzzy", ["abc"], 2)
    assert rows[("l'ané*", 0, 0)] == (False, "prefix", ["ane"], None)


def test_parentheses_fail(spark):
    kw = spark.createDataFrame([("(a | b) c",)], "keyword string")
    with pytest.raises(Exception, match="parentheses"):
        rule_clauses(kw).collect()


def test_fuzzy_terms_beyond_the_limit_fail(spark):
    kw = spark.createDataFrame([("abc~5",)], "keyword string")
    with pytest.raises(Exception, match="at most 2 edits"):
        rule_clauses(kw).collect()


def test_osa_distance_matches_reference():
    rng = random.Random(3)
    for _ in range(500):
        a = "".join(rng.choice("abcd") for _ in range(rng.randint(0, 7)))
        b = "".join(rng.choice("abcd") for _ in range(rng.randint(0, 7)))
        assert osa_distance(a, b) == osa_reference(a, b)
    assert osa_distance("ulcre", "ulcer") == 1


def test_keyword_matches_equal_brute_force(spark):
    sentences = spark.createDataFrame([(i, s) for i, s in enumerate(SENTENCES)], "sid int, sentence string")
    clauses = rule_clauses(spark.createDataFrame([(k,) for k in KEYWORDS], "keyword string"))
    got = {(r["keyword"], r["sid"]) for r in keyword_matches(sentences, clauses, distinct_on=["sid"]).collect()}
    expected = {(k, i) for k in KEYWORDS for i, s in enumerate(SENTENCES) if model_match(k, s)}
    assert got == expected
    assert ("ulcer~1", 12) in got
    assert ('"embolie pulmonaire"~2', 6) in got and ('"embolie pulmonaire"', 6) not in got


def test_keyword_matches_random_texts(spark):
    rng = random.Random(11)
    words = ["abc", "abd", "bca", "cab", "abcd", "ab", "x", "éa", "aé", "abcde"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 8))) for _ in range(150)]
    keywords = ["abc", "abc abd", "abc | x", "abc -x", '"abc abd"', '"abc abd"~1', '"abc abd"~3', "ab*",
                "abc~1", "abcd~2", "-abc", "ea", "x | bca cab"]
    sentences = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "sid int, sentence string")
    clauses = rule_clauses(spark.createDataFrame([(k,) for k in keywords], "keyword string"))
    got = {(r["keyword"], r["sid"]) for r in keyword_matches(sentences, clauses, distinct_on=["sid"]).collect()}
    expected = {(k, i) for k in keywords for i, t in enumerate(texts) if model_match(k, t)}
    assert got == expected


def test_rule_validation(spark):
    rules = spark.createDataFrame([
        ("aplasie", "D61.1,D61.8", None), (" aplasie ", "D61.1, D61.8", None), ("mucite", None, None),
        ("lymphoedème", "I89.0;I97.2", None), ("  ", "R52", None), ("x", " , ", None),
    ], "keyword string, codes string, commentaire string")
    rows = {(r["keyword"], tuple(r["code_list"])): (r["copies"], r["problem"]) for r in rule_validation(rules).collect()}
    assert rows[("aplasie", ("D61.1", "D61.8"))] == (2, None)
    assert rows[("mucite", ())] == (1, "no_code")
    assert rows[("lymphoedème", ("I89.0;I97.2",))] == (1, "bad_separator")
    assert rows[("", ("R52",))] == (1, "no_keyword")
    assert rows[("x", ())] == (1, "no_code")
