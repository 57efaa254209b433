"""License notices in texts, also when they were edited.

Each pair of neighbouring words of a text is joined with the places of the same
pair in the known notices. A match votes for a diagonal: the place in the text
where the notice would start. Words that were added or left out move later votes
to neighbouring diagonals, so these are merged. What gets enough votes is compared
word by word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartaudit.llm.words import Words, byte_codes, chunks, mix, utf8
from chartaudit.session import materialize

#: Share of a notice's words that may be changed, added or left out.
EDITS = 0.2
#: Most words of a notice: its votes are kept as bits of a 64-bit number.
MAX_WORDS = 64
#: Word pairs of a text that travel in one row.
RUN = 4096


class Notice(NamedTuple):
    label: str
    text: str
    #: Whether it is one of the phrases that name a license for certain.
    base: bool = False


#: Names and opening words of common licenses. Those of up to four words must stand as they are.
NOTICES = (
    Notice("mit", "mit license", True),
    Notice("apache", "apache license", True),
    Notice("gpl", "general public license", True),
    Notice("agpl", "affero general public license"),
    Notice("lgpl", "lesser general public license"),
    Notice("mpl", "mozilla public license"),
    Notice("epl", "eclipse public license"),
    Notice("bsd", "bsd license"),
    Notice("isc", "isc license"),
    Notice("cc-by", "cc by 4 0"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by", "creative commons attribution 4"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-sa", "creative commons attribution sharealike"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                  "documentation files (the \"Software\"), to deal in the Software without restriction"),
    Notice("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                  "Public License as published by the Free Software Foundation"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                  "the following conditions are met"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                  "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain"),
)


def between_words() -> np.ndarray:
    """Which bytes stand between words: all of ASCII but letters and digits."""
    table = np.zeros(256, bool)
    table[:48] = table[58:65] = table[91:97] = table[123:128] = True
    return table


def _words(text: bytes) -> list[bytes]:
    words, lower = Words([text], between_words()), text.lower()
    return [lower[a:b] for a, b in zip(words.starts.tolist(), words.stops.tolist())]


def _pairs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each two neighbouring words, and how many pairs each text has."""
    words = Words(texts, between_words())
    hashes = words.hashes(byte_codes(fold_case=True))
    same = words.text[:-1] == words.text[1:]
    return mix(mix(hashes[:-1]) + hashes[1:])[same].astype(np.int64), np.bincount(words.text[:-1][same], minlength=len(texts))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word pairs of each text, in rows of bounded length."""
    for batch in batches:
        done = 0
        for part in chunks(utf8(batch.column("text"))):
            pairs, counts = _pairs(part)
            rows = -(-counts // RUN)
            text = np.repeat(np.arange(len(part)), rows)
            start = (np.arange(len(text)) - np.repeat(np.cumsum(rows) - rows, rows)) * RUN
            ends = np.cumsum(np.minimum(RUN, counts[text] - start))
            at = pa.array(done + text)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(pairs))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(at), batch.column("text_key").take(at),
                                              pa.array(start.astype(np.int64)), lists], ["doc_id", "text_key", "start", "pairs"])
            done += len(part)


def least_edits(notice: list[bytes], words: list[bytes]) -> tuple[int, int]:
    """How many words must be changed, added or left out to find ``notice``
    somewhere in ``words``, and where it then ends; the first such place."""
    ids = {word: k for k, word in enumerate(dict.fromkeys(notice))}
    text, at = np.array([ids.get(word, -1) for word in words], np.int64), np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, np.int64)
    for k, word in enumerate(notice):
        kept = np.concatenate([[k + 1], np.minimum(row[:-1] + (text != ids[word]), row[1:] + 1)])
        row = np.minimum.accumulate(kept - at) + at
    return int(row.min()), int(row.argmin())


FOUND = "array<struct<notice:int,start:long,words:long,similarity:double>>"


def scan(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """The notices in each whole text of ``docs`` (doc_id, text).

    Returns a row for each row of ``docs``: doc_id, n_words, and found, a list of
    notice (its index in ``notices``), start (word of the text, from 0), words (of
    the text) and similarity (share of the notice's words that are as they should
    be, at least 0.8). Words are runs of letters and digits, anything outside ASCII
    included, with A-Z lower-cased. Every place of a short notice is listed; an
    edited place of a longer one that overlaps another counts as one with it.

    A null text has no words. Rows that repeat an id or a whole row are scanned
    each on their own; other columns are ignored."""
    spark = docs.sparkSession
    known = [_words(notice.text.encode()) for notice in notices]
    if any(not 2 <= len(words) <= MAX_WORDS for words in known):
        raise ValueError(f"a notice must have 2 to {MAX_WORDS} words")
    edits = [int(EDITS * len(words)) for words in known]
    places = [(int(pair), k, at) for k, words in enumerate(known) for at, pair in enumerate(_pairs([b" ".join(words)])[0])]
    rules = spark.createDataFrame([(k, edits[k], len(words) - 1 - 2 * edits[k]) for k, words in enumerate(known)],
                                  "notice int, edits int, votes int")
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    votes = (rows.mapInArrow(_runs, "doc_id long, text_key long, start long, pairs array<long>")
             .select("doc_id", "text_key", "start", F.posexplode("pairs").alias("place", "pair"))
             .join(F.broadcast(spark.createDataFrame(places, "pair long, notice int, at int")), "pair")
             .groupBy("doc_id", "text_key", "notice", (F.col("start") + F.col("place") - F.col("at")).alias("diagonal"))
             .agg(F.expr("bit_or(shiftleft(1L, at))").alias("votes")))
    along = Window.partitionBy("doc_id", "text_key", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("edits"), F.lit(False))
    spans = (votes.join(F.broadcast(rules.withColumnRenamed("votes", "least")), "notice")
             .withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(along))
             .groupBy("doc_id", "text_key", "notice", "least", "span")
             .agg(F.min("diagonal").alias("low"), F.max("diagonal").alias("high"), F.expr("bit_count(bit_or(votes))").alias("votes"))
             .where("votes >= least").groupBy("doc_id", "text_key")
             .agg(F.sort_array(F.collect_list(F.struct("notice", "low", "high"))).alias("spans")))
    spans = materialize(spans, "license-spans").select(F.col("doc_id").alias("of"), F.col("text_key").alias("key"), "spans")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [n for part in chunks(utf8(batch.column("text")))
                      for n in np.bincount(Words(part, between_words()).text, minlength=len(part)).tolist()]
            found = []
            for row, spans in enumerate(batch.column("spans").to_pylist()):
                kept, words = [], _words(batch.column("text")[row].as_py().encode()) if spans else []
                for span in spans or []:
                    k, low = span["notice"], max(0, span["low"] - edits[span["notice"]])
                    there = words[low:span["high"] + len(known[k]) + edits[k]]
                    wrong, end = (0, len(there)) if there == known[k] else least_edits(known[k], there)
                    if wrong <= edits[k]:
                        # Read backwards from its end, the notice ends where it starts.
                        size = end if there == known[k] else least_edits(known[k][::-1], there[:end][::-1])[1]
                        kept.append({"notice": k, "start": low + end - size, "words": size, "similarity": 1 - wrong / len(known[k])})
                found.append(kept)
            kind = pa.list_(pa.struct([("notice", pa.int32()), ("start", pa.int64()), ("words", pa.int64()), ("similarity", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, kind)],
                                             ["doc_id", "n_words", "found"])

    return (rows.join(spans, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("key")), "left")
            .select("doc_id", "text", "spans").mapInArrow(verify, f"doc_id long, n_words long, found {FOUND}"))


def license_labels(docs: DataFrame) -> DataFrame:
    """The licenses that each text names: doc_id, n_words, n_base (places of the
    phrases that name a license for certain), first_word and last_word (start of
    the first and last such place), base_labels (licenses by those phrases),
    labels (by any notice), both sorted and joined by commas, and score, the
    greatest similarity of a notice that was found (0 without one)."""
    base = [k for k, notice in enumerate(NOTICES) if notice.base]
    label = F.array(*(F.lit(notice.label) for notice in NOTICES))
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: F.get(label, x["notice"])))), ",")
    sure = F.filter("found", lambda x: x["notice"].isin(base))
    starts = F.transform("sure", lambda x: x["start"])
    return scan(docs).withColumn("sure", sure).select(
        "doc_id", "n_words", F.size("sure").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("sure").alias("base_labels"), labels("found").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["similarity"])), F.lit(0.0)).alias("score"))
