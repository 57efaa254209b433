"""BPE and token files against the tokenizers library."""

import os
import random
import time
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chartaudit.llm import bpe, token_files
from chartaudit.llm.pieces import PieceIds

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def source():
    return bpe.vocabulary()


@pytest.fixture(scope="module")
def library(source):
    return Tokenizer.from_str(source)


@pytest.fixture(scope="module")
def pieces(source):
    return PieceIds(bpe.WordBpe(source).encode, max_pieces=5000)


def _same(pieces, library, texts):
    ids, counts = pieces([t.encode() for t in texts])
    assert np.split(ids, np.cumsum(counts))[:-1] and [x.tolist() for x in np.split(ids, np.cumsum(counts))[:-1]] == [
        x.ids for x in library.encode_batch(texts, add_special_tokens=False)]


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=40), min_size=1, max_size=5))
def test_any_text_encodes_like_the_library(pieces, library, texts):
    _same(pieces, library, texts)


def test_words_that_greedy_matching_gets_wrong(pieces, library):
    draw = random.Random(2)
    words = ["".join(draw.choice("etaoinshrdl") for _ in range(draw.randint(1, 16))) for _ in range(5000)]
    _same(pieces, library, [" ".join(words), "aaaaaaaaaaaa", "I'LL we're 's", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>!", ""])


def test_very_long_words(pieces, library):
    """Time that grew with the square of the length would show here."""
    draw = random.Random(7)
    word = lambda letters, n: "".join(draw.choice(letters) for _ in range(n))
    _same(pieces, library, [word("etaoinshrdl", 3000) + " the " + word("ab", 600), "a" * 5001 + " b", word("éèüß日本語", 2000), "x" + "=" * 4000 + "y"])
    start = time.process_time()
    _same(pieces, library, [word("etaoinshrdlu", 1_000_000)])
    assert time.process_time() - start < 60


ODD = [(3, "Hello wörld's 12"), (None, "no id"), (1, None), (2, ""), (3, "Hello wörld's 12"), (5, "long " * 50_000), (4, " \n\t ")]


def test_round_trip_of_odd_rows(spark, source, library):
    docs = spark.createDataFrame(ODD, SCHEMA).selectExpr("*", "'x' as ids", "'y' as decoded")
    rows = bpe.decode(bpe.encode(docs, source), source).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.token_digests(docs.limit(0), source).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 200), st.integers(-2**63, 2**63 - 1)), max_size=400), st.integers(0, 400), st.integers(0, 400))
def test_packed_blocks_round_trip(values, first, last):
    packed = token_files.pack(np.array(values, np.int64))
    assert token_files.packed_size(packed) == len(packed)
    assert token_files.unpack(packed).tolist() == values
    assert token_files.unpack(packed, 0, first, last).tolist() == values[first:last]


def test_token_files_in_order_of_ids(spark, source, library):
    rows = token_files.token_index(spark.createDataFrame(ODD, SCHEMA), source).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 3, 4, 5]
    texts, start = dict(ODD), 0
    for row in rows:
        ids = [*library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.token_index(spark.createDataFrame([], SCHEMA), source).count() == 0


def test_vocabulary_path():
    assert bpe.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) == bpe.vocabulary()
