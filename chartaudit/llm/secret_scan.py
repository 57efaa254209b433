"""Secrets in texts: keys, tokens and passwords.

Character runs that could be a secret, and all values assigned to words like
"password", are taken from every text, and a random forest tells the real ones from look-alikes such as phone numbers, checksums
and identifiers. It looks at length, character transitions, how much of the run
is made of common words, the path of the text and the neighbouring words.

Everything runs as DataFrame functions and Spark's own machine learning."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartaudit.llm.columns import set_aside
from chartaudit.session import materialize

#: Most labelled findings that a forest is fitted on; of more, a share is drawn by hash.
MAX_LABELLED = 50_000
#: A finding is a secret from this probability on.
THRESHOLD = 0.5
#: Probability of a finding that the rule leaves undecided when there is no forest to ask: it counts as a secret.
UNDECIDED = 0.5
#: A secret of this length is replaced wherever its text repeats it; a shorter one, which may be part of a word, only where it was found.
LONG = 8

#: Prefixes that issuers give their keys.
ISSUED = r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{20,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{30,}"
CREDENTIAL_WORDS = r"(?i:password|passwd|pwd|secret|token|api.?key|access.?key|credential|auth|bearer)"
#: What stands between a credential word and the value assigned to it.
_ASSIGNS = r"[\w-]{0,16}[\"'`]?\s{0,4}[:=]\s{0,4}"


def _assigned(quote: str, value: str) -> str:
    """``value`` after a credential word; short looks back come first, as most places fail them."""
    return rf"(?<=[:=\s\"'`])(?<=[:=]\s{{0,4}}{quote})(?<={CREDENTIAL_WORDS}{_ASSIGNS}{quote}){value}"


#: A candidate: an issued key; a whole value assigned to a credential word, up to its closing quote or white space;
#: or eight or more key characters with a digit.
CANDIDATE = "|".join([
    rf"\b(?:{ISSUED})", *(_assigned(q, rf"[^{q}\r\n]+(?={q})") for q in "\"'`"), _assigned("[\"'`]?", r"[^\s\"'`]\S*"),
    r"\b(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{8,}={0,2}"])
HARMLESS_WORDS = r"(?i)(sha\d*|md5|checksum|commit|digest|uuid|guid|isbn|version|phone|tel|order|invoice|card)"
COMMON_WORDS = r"(?i)(example|sample|test|user|name|mail|data|file|page|image|http|www|com|org|html|the|and|ing|tion)"
TEST_PATH = r"(?i)(test|example|sample|mock|fixture|docs?\b)"

_FEATURES = ["length", "digits", "upper", "transitions", "variety", "words", "issued", "credential", "assigned", "quoted",
             "harmless", "test_path"]


def _candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: doc_id, source, its place in the text (in
    characters, from 0), the value, and the text just before and after it."""
    texts = docs.select("doc_id", "source", "text", F.xxhash64("text").alias("text_key"),
                        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values")).where("size(values) > 0")
    texts = texts.withColumn("gaps", F.split("text", CANDIDATE, -1))
    # The place of each candidate: a running sum of what stands before it.
    starts = F.expr("""slice(aggregate(sequence(0, size(values) - 1), array(0), (ends, k) ->
        array_append(ends, element_at(ends, -1) + length(gaps[k]) + length(values[k]))), 1, size(values))""")
    return texts.withColumn("ends", starts).select(
        "doc_id", "source", "text_key", F.posexplode("values").alias("k", "value"), "values", "gaps", "ends").select(
        "doc_id", "source", "text_key", (F.expr("ends[k] + length(gaps[k])")).alias("start"), "value",
        F.expr("right(coalesce(get(values, k - 1), '') || gaps[k], 24)").alias("before"), F.expr("left(gaps[k + 1], 8)").alias("after"))


def _share(pattern: str) -> Column:
    return F.regexp_count("value", F.lit(pattern)) / F.length("value")


def _with_features(findings: DataFrame) -> DataFrame:
    flag = lambda column, pattern: F.coalesce(F.col(column).rlike(pattern).cast("double"), F.lit(0.0))
    return findings.withColumns({
        "length": F.length("value").cast("double"), "digits": _share("[0-9]"), "upper": _share("[A-Z]"),
        "transitions": _share("(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[a-z0-9]|(?<=[0-9])[A-Za-z]"),
        "variety": F.size(F.array_distinct(F.split("value", ""))) / F.length("value"),
        "words": 1 - F.length(F.regexp_replace("value", COMMON_WORDS, "")) / F.length("value"),
        "issued": flag("value", f"^(?:{ISSUED})$"), "credential": flag("before", CREDENTIAL_WORDS),
        "assigned": flag("before", r"[=:]\s*[\"']?$"), "quoted": flag("before", "[\"'`]$"),
        "harmless": flag("before", HARMLESS_WORDS), "test_path": flag("source", TEST_PATH)})


def label_by_rule(findings: DataFrame) -> DataFrame:
    """Findings with a ``label``, for when nobody has reviewed any yet.

    1: an issued key, or a mixed value assigned to a word like "password".
    0: a plain number, a value that a word like "commit" explains, or a short
    plain word without quotes, as in "password: required". Null: others, for the
    forest to decide."""
    assigned = (F.col("credential") > 0) & (F.col("assigned") > 0)
    secret = (F.col("issued") > 0) | (assigned & (F.col("transitions") > 0))
    plain = (F.col("quoted") == 0) & F.col("value").rlike(r"^[A-Za-z]?[a-z]{0,11}[.,;!?]?$")
    harmless = ((F.col("transitions") == 0) & (~assigned | plain)) | ((F.col("harmless") > 0) & (F.col("credential") == 0)) | (F.col("words") > 0.4)
    return findings.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0))


def fit(labelled: DataFrame, most: int = MAX_LABELLED) -> Model | None:
    """A forest fitted on at most about ``most`` labelled findings; None
    unless there are some of both labels."""
    counts = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    share = min(1.0, most / sum(counts.values()))
    drawn = labelled.where(F.pmod(F.xxhash64("value", "before"), F.lit(1_000_000)) < share * 1_000_000)
    weight = F.when(F.col("label") == 1, 0.5 / counts[1.0]).otherwise(0.5 / counts[0.0]) * sum(counts.values())
    rows = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(drawn.withColumn("weight", weight))
    return RandomForestClassifier(numTrees=30, maxDepth=6, seed=5, weightCol="weight").fit(rows.coalesce(8))


def _found(docs: DataFrame, labelled: DataFrame | None) -> DataFrame:
    findings = materialize(_with_features(_candidates(docs)), "secret-candidates")
    model = fit(label_by_rule(findings).where("label is not null") if labelled is None else _with_features(labelled))
    if model is None:
        scored = label_by_rule(findings).withColumn("probability", F.coalesce("label", F.lit(UNDECIDED)))
    else:
        rows = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(findings)
        scored = model.transform(rows).withColumn("probability", vector_to_array("probability")[1])
    return scored.where(F.col("probability") >= THRESHOLD)


def scan(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The secrets in ``docs`` (doc_id, source, text): doc_id, start and length
    in characters, a digest of the value instead of the value, and the
    probability. Every occurrence counts. A null or empty text has none.

    ``labelled``: reviewed findings (value, before, source, and label 0.0 or
    1.0). Without them, findings that a rule is sure of are used."""
    return _found(docs, labelled).select("doc_id", "start", F.length("value").alias("length"),
                                         F.sha2("value", 256).alias("value_sha256"), "probability")


def redact(docs: DataFrame, labelled: DataFrame | None = None, mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret; columns stay the same
    and ``n_chars``, if there is one, is counted anew."""
    docs, restore = set_aside(docs, ["doc_id", "source", "text", "n_chars"])
    values = _found(docs, labelled).groupBy("text_key").agg(
        F.array_sort(F.collect_set(F.struct("start", F.length("value").alias("length")))).alias("places"),
        F.collect_set(F.when(F.length("value") >= LONG, F.col("value"))).alias("values"))
    values = values.withColumn("values", F.expr("array_sort(values, (a, b) -> length(b) - length(a))"))
    between = lambda done, end: F.substring(F.col("text"), done["at"] + 1, end - done["at"])
    marked = F.aggregate(
        "places", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, place: F.struct(F.concat(done["text"], between(done, place["start"]), F.lit(mark)).alias("text"),
                                     (place["start"] + place["length"]).alias("at")),
        lambda done: F.concat(done["text"], between(done, F.length("text"))))
    clean = F.when(F.col("values").isNull(), F.col("text")).otherwise(
        F.aggregate("values", marked, lambda text, value: F.replace(text, value, F.lit(mark))))
    rows = docs.join(values, F.xxhash64("text") == F.col("text_key"), "left").withColumn("text", clean)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))
    return restore(rows)
