"""Phrases whose words belong together.

For each phrase, a stripe counts the words that come next. The stripe of the empty
phrase counts all words. Stripes are added up by phrase and next word, and answer
everything that is asked of a phrase: how often it occurs, how often its parts do,
and how often the longer phrases around it do. All counts are exact.

Most phrases of a corpus are rare, and a phrase is rare if it is so without its
first or its last word. So phrases are first counted by short hashes, one size after
another, each skipping what the size before rules out. Phrases that share a hash
are counted as one there, which can let a rare phrase through but loses none.

Stripes are dealt out in shares by their phrase, and tasks send all stripes of a share
together. The stripe of a very common phrase is split among shares by next word, so
that no task gets it whole."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartaudit.llm.stripes import fold, phrases
from chartaudit.llm.words import Words, byte_codes, chunks, mix, utf8
from chartaudit.session import materialize

#: Words of the longest phrase, and how often a phrase must occur.
MAX_WORDS, MIN_COUNT = 4, 30
#: A phrase is dropped if a longer one around it has this percentage of its occurrences.
SUBSUMED_PERCENT = 80
#: Phrases returned for each language.
TOP_PHRASES = 2000
#: Score of a phrase whose parts occur nowhere else.
FULL_SCORE = 1_000_000
#: Bits of the hashes that phrases are first counted by.
KEY_BITS = 40
#: Bits of the sieve that tells tasks which hashes of a size were frequent. A full
#: sieve lets more phrases through, but loses none.
SIEVE_BITS = 1 << 27
#: Shares that the stripes of a language are dealt out in. A phrase with more than one
#: in COMMON of all words is very common.
SHARES, COMMON = 4096, 2000


def _bytes(values: list[int]) -> np.ndarray:
    table = np.zeros(256, bool)
    table[values] = True
    return table


#: Punctuation and line ends, which phrases don't cross, and what stands between words.
BREAKS = _bytes([*b".,;:!?", 10, 11, 12, 13])
APART = BREAKS | _bytes([9, 32])


def _salt(lang: str) -> int:
    return int.from_bytes(blake2b(lang.encode(), digest_size=8).digest())


class _Salts(dict):
    """A number for each language, so that its phrases have hashes of their own."""

    def __missing__(self, lang: str) -> int:
        self[lang] = _salt(lang)
        return self[lang]

    def of(self, langs: pa.Array) -> np.ndarray:
        return np.array([self[lang] for lang in langs.to_pylist()], np.uint64)


def _known(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(SIEVE_BITS - 1)
    return (sieve[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _places(words: Words, salts: np.ndarray, sieves: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of one word, two words and so on: the hash of the phrase at each
    word, and the words at which one starts that ``sieves`` (of the sizes before)
    don't rule out."""
    single, total = words.hashes(byte_codes(fold_case=True)), salts[words.text]
    piece = np.cumsum(BREAKS[words.data], dtype=np.int32)[words.starts]
    for size in range(1, len(sieves) + 2):
        total = mix(total[:max(0, len(single) - size + 1)] + single[size - 1:])
        start = np.flatnonzero(piece[:len(total)] == piece[size - 1:])
        if size > 1:
            known = _known(sieves[size - 2], shorter)
            start = start[known[start] & known[start + 1]]
        yield total, start
        shorter = total


def _keys(batches: Iterator[pa.RecordBatch], sieves: list) -> Iterator[pa.Table]:
    """Short hashes of the phrases with one word more than ``sieves`` has sizes, with
    their counts. For single words, key -1 has the count of all words."""
    salts, sieves = _Salts(), [sieve.value for sieve in sieves]
    for batch in batches:
        own, done = salts.of(batch.column("lang")), 0
        for part in chunks(utf8(batch.column("text"))):
            for total, start in _places(Words(part, APART), own[done:done + len(part)], sieves):
                pass
            keys, counts = np.unique(total[start] & np.uint64((1 << KEY_BITS) - 1), return_counts=True)
            keys = keys.astype(np.int64)
            if not sieves:
                keys, counts = np.append(keys, -1), np.append(counts, len(start))
            yield pa.table([pa.array(keys), pa.array(counts.astype(np.int64))], ["key", "count"])
            done += len(part)


def _stripes(batches: Iterator[pa.RecordBatch], sieves: list, common: np.ndarray) -> Iterator[pa.Table]:
    """Next words after each phrase, with their counts, where the phrase and the word
    together pass ``sieves``. In the stripe of the empty phrase, an empty word has the
    count of all words."""
    names = ["lang", "phrase", "share", "next", "count"]
    salts, sieves = _Salts(), [sieve.value for sieve in sieves]
    for batch in batches:
        langs, done = batch.column("lang"), 0
        own = salts.of(langs)
        for part in chunks(utf8(batch.column("text"))):
            words, shorter = Words(part, APART), None
            for size, (total, start) in enumerate(_places(words, own[done:done + len(part)], sieves[:-1]), 1):
                start = start[_known(sieves[size - 1], total[start])]
                _, first, counts = np.unique(total[start], return_index=True, return_counts=True)
                first = start[first]
                split = size > 1 and np.isin(shorter[first] & np.uint64((1 << KEY_BITS) - 1), common)
                share = (np.where(split, total[first], shorter[first]) if size > 1 else total[first]) % np.uint64(SHARES)
                before = phrases(words, first, size - 1) if size > 1 else pa.array([""] * len(first), pa.string())
                yield pa.table([langs.take(pa.array(done + words.text[first])), before, pa.array(share.astype(np.int32)),
                                phrases(words, first + size - 1, 1), pa.array(counts.astype(np.int64))], names)
                shorter = total
            n = np.bincount(words.text, minlength=len(part)).astype(np.int64)
            empty = pa.array([""] * len(part), pa.string())
            yield pa.table([langs.slice(done, len(part)), empty, pa.array(np.zeros(len(part), np.int32)), empty, pa.array(n)], names)
            done += len(part)


def _gathered(counts: pa.Table) -> pa.Table:
    """One row for each share: its stripes one after another, as lists of phrases,
    next words and counts."""
    columns = ["phrase", "next", "count"]
    counts = counts.sort_by([(name, "ascending") for name in ("lang", "share", "phrase")])
    found = counts.group_by(["lang", "share"], use_threads=False).aggregate([(name, "list") for name in columns])
    return found.select(["lang", "share", *(f"{name}_list" for name in columns)]).rename_columns(["lang", "share", *columns])


def _sieve(keys: DataFrame) -> np.ndarray:
    """One bit for each of ``keys``. Its size is fixed, whatever their number."""
    place = F.col("key").bitwiseAND(SIEVE_BITS - 1)
    slots = (keys.groupBy(F.shiftright(place, 6).alias("slot"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(key & 63 as int)))").alias("bits")).toArrow())
    sieve = np.zeros(SIEVE_BITS // 64, np.int64)
    sieve[slots["slot"].to_numpy()] = slots["bits"].to_numpy()
    return sieve.view(np.uint8)


def count_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """Every phrase of ``docs`` (text, lang) of up to ``max_words`` words that
    occurs ``min_count`` times or more in its language: lang, phrase, size, count.
    The empty phrase has the number of all words."""
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    sieves, common, n_words = [], [], 0
    for size in range(1, max_words + 1):
        keys = (rows.mapInArrow(lambda batches, sieves=tuple(sieves): fold(_keys(batches, sieves), ["count"]), "key long, count long")
                .repartition("key").groupBy("key").agg(F.sum("count").alias("count")).where(F.col("count") >= min_count))
        keys = materialize(keys, f"phrase-keys-{size}")
        if size == 1:
            n_words = keys.where("key < 0").agg(F.sum("count")).first()[0] or 0
        keys = keys.where("key >= 0")
        # No size has more than COMMON such phrases.
        common.append(keys.where(F.col("count") * COMMON > n_words).select("key").toArrow()["key"].to_numpy())
        sieves.append(rows.sparkSession.sparkContext.broadcast(_sieve(keys)))
    told = np.concatenate(common).astype(np.uint64)
    stripes = rows.mapInArrow(lambda batches: fold(_stripes(batches, sieves, told), ["count"], shape=_gathered),
                              "lang string, share int, phrase array<string>, next array<string>, count array<long>")
    # Tasks have added up what they could, so stripes are dealt out before they are merged.
    counts = (stripes.repartition("lang", "share").select("lang", "share", F.explode(F.arrays_zip("phrase", "next", "count")).alias("of"))
              .groupBy("lang", "share", F.col("of.phrase").alias("phrase"), F.col("of.next").alias("next")).agg(F.sum("of.count").alias("count"))
              .where(F.col("count") >= min_count))
    phrase = F.when(F.col("phrase") == "", F.col("next")).otherwise(F.concat_ws(" ", "phrase", "next"))
    size = F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " ")))
    return materialize(counts.select("lang", phrase.alias("phrase"), size.alias("size"), "count"), "phrases")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The phrases of two to four words that hold together best, by language.

    ``docs`` has text and lang (null: ``und``; a null text is empty). Texts are
    cut at punctuation and line ends, then into words at blanks and tabs, with A-Z
    lower-cased. A phrase with ``min_count`` occurrences a is cut in two where that
    gives the lowest score 2,000,000 * a / (l + r), rounded down, with l and r the
    occurrences of the two parts; the first such cut counts. A phrase is dropped if
    a longer phrase around it has 80 % of its occurrences.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score, the
    first ``top`` of each language by score, occurrences and phrase. Repeated rows
    count each; other columns are ignored. A table without frequent phrases gives
    no rows."""
    counts = count_phrases(docs, min_count=min_count)
    words = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    cuts = counts.where("size >= 2").select("lang", "phrase", "size", F.col("count").alias("a"), words.alias("words"), cut.alias("k"))
    parts = cuts.select("lang", "phrase", "size", "a", "k", F.explode(F.array(
        F.struct(F.lit(True).alias("first"), F.array_join(F.slice("words", 1, F.col("k")), " ").alias("part")),
        F.struct(F.lit(False).alias("first"), F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " ").alias("part")))).alias("of")
    ).select("lang", "phrase", "size", "a", "k", "of.*")
    # The longer phrases around a phrase: it is what is left of them without their last or first word.
    around = (parts.where(F.when(F.col("first"), F.col("k") == F.col("size") - 1).otherwise(F.col("k") == 1))
              .groupBy("lang", F.col("part").alias("phrase")).agg(F.max("a").alias("longer")))
    known = counts.select("lang", F.col("phrase").alias("part"), F.col("count").alias("of_part"))
    score = F.expr(f"cast(a as decimal(20,0)) * {2 * FULL_SCORE} div (l + r)")
    scored = (parts.join(known, ["lang", "part"]).groupBy("lang", "phrase", "a", "k")
              .agg(F.sum(F.when(F.col("first"), F.col("of_part"))).alias("l"), F.sum(F.when(~F.col("first"), F.col("of_part"))).alias("r"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))
              .join(around, ["lang", "phrase"], "left")
              .where(F.coalesce(100 * F.col("longer") < SUBSUMED_PERCENT * F.col("a"), F.lit(True)))
              .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # One language may have most phrases, so the first are chosen within shares of it beforehand.
    share = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    ahead = (scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order)))
             .where(F.col("place") <= top))
    totals = counts.where("size = 0").select("lang", F.col("count").alias("n"))
    return (ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
