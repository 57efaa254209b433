"""Byte-pair encoding by speculation and verification.

A greedy longest match proposes the tokens of a word. A sequence of tokens is
what merging gives exactly when each two neighbours, merged on their own, stay
apart; array operations test that for all neighbours at once. Only words with
a pair that fails are merged step by step.

Takes vocabulary files in the JSON format of the ``tokenizers`` library whose
model is BPE with an end-of-word suffix, whose normaliser composes characters
(NFC) and lower-cases them, and that has no decoder, so decoding joins tokens
with blanks."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartaudit.llm.pieces import PieceIds
from chartaudit.llm.words import chunks, ragged, utf8

#: Later than every merge.
_NEVER = np.int64(1) << 40
#: Bytes from which on a word is merged on its own.
LONG_WORD = 512


def _byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte:
    its own where it is printable in Latin-1, else the next from U+0100 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class WordBpe:
    """Encodes pieces of text with the vocabulary in ``source`` (JSON)."""

    def __init__(self, source: str):
        file = json.loads(source)
        model, suffix = file["model"], file["model"]["end_of_word_suffix"]
        self.special = {t["content"].encode(): t["id"] for t in file["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(regex.escape(t["content"]) for t in file["added_tokens"]) + ")")
        self.words = regex.compile(next(p["pattern"]["Regex"] for p in file["pre_tokenizer"]["pretokenizers"]
                                        if p["type"] == "Split"))
        byte = {character: b for b, character in enumerate(_byte_characters())}
        #: Tokens within a word and at its end, by their bytes.
        self.inner, self.final = {}, {}
        for token, i in model["vocab"].items():
            to = self.final if token.endswith(suffix) else self.inner
            to[bytes(byte[c] for c in token.removesuffix(suffix))] = i
        self.longest = max(map(len, self.final))
        #: The longest token within a word that begins with three given bytes.
        self.reach: dict[bytes, int] = {}
        for token in self.inner:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 2))
        self.leaves = np.array([[group[bytes([b])] for b in range(256)] for group in (self.inner, self.final)])
        self._merges([m if isinstance(m, list) else m.split(" ") for m in model["merges"]], model["vocab"])

    def _merges(self, merges: list[list[str]], ids: dict[str, int]) -> None:
        """Merges by their two tokens, and for each token those at its left
        and right edge while it was merged, with the merge that ended each."""
        left, right, made = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges]).T
        self.made = made
        keys = left << 32 | right
        self.rank_of: dict[int, int] = {}  # filled when a long word needs it
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        size = max(ids.values()) + 1
        made_by = np.full(size, -1)
        made_by[made] = np.arange(len(made))
        self.edges = []
        for side in (left, right):
            half = np.full(size, -1)
            half[made] = side
            token, ended, steps = np.arange(size), np.full(size, _NEVER), []
            while (token >= 0).any():
                steps.append((token, ended))
                ended, token = np.where(token >= 0, made_by[token], -1), np.where(token >= 0, half[token], -1)
            self.edges.append(steps)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of the merge of each two tokens; _NEVER if there is none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NEVER)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of tokens as it is. A merge across
        their border happens if it comes before both its parts are merged into
        something else; of equal merges the one further left comes first."""
        apart = np.ones(len(left), bool)
        for a, a_ended in self.edges[1]:
            for b, b_ended in self.edges[0]:
                x, y = a[left], b[right]
                rank = self.rank(x, y)
                apart &= ~((x >= 0) & (y >= 0) & (rank < a_ended[left]) & (rank <= b_ended[right]) & (rank < _NEVER))
        return apart

    def propose(self, word: bytes) -> list[int]:
        """The tokens of a word by greedy longest match."""
        ids, start, size = [], 0, len(word)
        while size - start > self.longest or (last := self.final.get(word[start:])) is None:
            stop = min(size - 1, start + self.reach.get(word[start:start + 3], 2))
            while (token := self.inner.get(word[start:stop])) is None:
                stop -= 1
            ids.append(token)
            start = stop
        ids.append(last)
        return ids

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The exact ids of all ``words``, one word after another, and how many each has."""
        long = {k: self._merge_long(word) for k, word in enumerate(words) if len(word) > LONG_WORD}
        rest = [word for k, word in enumerate(words) if k not in long]
        ids, counts = self._merge_short(rest) if rest else (np.empty(0, np.int64), np.empty(0, np.int64))
        if not long:
            return ids, counts
        short = iter(np.split(ids, np.cumsum(counts)[:-1]))
        found = [long[k] if k in long else next(short) for k in range(len(words))]
        return np.concatenate(found), np.fromiter(map(len, found), np.int64, len(found))

    def _merge_long(self, word: bytes) -> np.ndarray:
        """The ids of one word. Its merges wait in a heap, so time hardly grows faster than its length."""
        if not self.rank_of:
            self.rank_of.update(zip(self.keys.tolist(), self.ranks.tolist()))
        data = np.frombuffer(word, np.uint8)
        tokens, made, end = [*self.leaves[0][data[:-1]].tolist(), int(self.leaves[1][data[-1]])], self.made, len(word)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        ranks = [self.rank_of.get(a << 32 | b, -1) for a, b in zip(tokens, tokens[1:])] + [-1]
        waiting = [(rank, at) for at, rank in enumerate(ranks) if rank >= 0]
        heapify(waiting)
        while waiting:
            rank, at = heappop(waiting)
            if ranks[at] != rank:
                continue  # one of the two has become part of something else
            tokens[at], gone = int(made[rank]), after[at]
            after[at], ranks[gone], tokens[gone] = after[gone], -1, -1
            if after[at] < end:
                before[after[at]] = at
            for left in (before[at], at):
                right = after[left] if left >= 0 else end
                if left >= 0:
                    ranks[left] = self.rank_of.get(tokens[left] << 32 | tokens[right], -1) if right < end else -1
                    if ranks[left] >= 0:
                        heappush(waiting, (ranks[left], left))
        return np.array([token for token in tokens if token >= 0], np.int64)

    def _merge_short(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``merge``: in every round each word makes its earliest merge, the
        leftmost of equals."""
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        tokens, owner = self.leaves[0][data], np.repeat(np.arange(len(words)), sizes)
        last = np.cumsum(sizes) - 1
        tokens[last] = self.leaves[1][data[last]]
        ranks = np.append(self.rank(tokens[:-1], tokens[1:]), _NEVER)
        ranks[last] = _NEVER
        done = []
        while len(tokens):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(owner)))
            over = best == _NEVER
            if over.any():
                done.append((owner[over], tokens[over]))
                tokens, owner, ranks, best = (x[~over] for x in (tokens, owner, ranks, best))
                if not len(tokens):
                    break
            at = np.flatnonzero(ranks == best)
            at = at[np.diff(owner[at], prepend=-1) > 0]
            tokens[at] = self.made[ranks[at]]
            ranks[at] = ranks[at + 1]
            stay = np.ones(len(tokens), bool)
            stay[at + 1] = False
            at -= np.arange(len(at))  # where they are without those merged away
            tokens, owner, ranks = tokens[stay], owner[stay], ranks[stay]
            for left in (at, at[at > 0] - 1):
                left = left[left < len(tokens) - 1]
                left = left[owner[left] == owner[left + 1]]
                ranks[left] = self.rank(tokens[left], tokens[left + 1])
        owner = np.concatenate([x for x, _ in done])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([x for _, x in done])[order], np.bincount(owner, minlength=len(words))

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``pieces``, one after another, and how many each has."""
        words: list[bytes] = []
        ends = []
        for piece in pieces:
            for part in self.special_pattern.split(piece) if "<|" in piece else (piece,):
                if part.encode() in self.special:
                    words.append(part.encode())
                    continue
                if not part.isascii():
                    part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
                words += [word.encode() for word in self.words.findall(part.lower())]
            ends.append(len(words))
        ids = [[self.special[word]] if word in self.special else self.propose(word) for word in words]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int64, lengths.sum())
        starts = np.cumsum(lengths) - lengths
        owner = np.repeat(np.arange(len(ids)), lengths)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inside] << 32 | flat[inside + 1], return_inverse=True)
        wrong = np.unique(owner[inside[~self.stay_apart(pairs >> 32, pairs & 0xFFFFFFFF)[which]]])
        if len(wrong):
            exact, lengths[wrong] = self.merge([words[k] for k in wrong.tolist()])
            starts[wrong] = len(flat) + np.cumsum(lengths[wrong]) - lengths[wrong]
            flat = np.concatenate([flat, exact])
        return flat[ragged(starts, lengths)], np.diff(np.append(0, np.cumsum(lengths))[ends], prepend=0)


def vocabulary(path: str | None = None) -> str:
    """The vocabulary file at ``path``, or ``word_bpe_49k.json`` in the folder
    that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, source: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in a new column ``ids``
    (an earlier column of that name is replaced).

    A null or blank text has no ids. ``source`` is the vocabulary's JSON."""
    shared = docs.sparkSession.sparkContext.broadcast({"source": source})
    docs = docs.drop(ids)
    schema = T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = shared.value
        if "pieces" not in tables:
            tables["pieces"] = PieceIds(WordBpe(tables["source"]).encode)
        for batch in batches:
            at = 0
            for part in chunks(utf8(batch.column(text))):
                flat, counts = tables["pieces"](part)
                column = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), flat.astype(np.int32))
                yield pa.RecordBatch.from_arrays([*batch.slice(at, len(part)).columns, column], [*batch.schema.names, ids])
                at += len(part)

    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, source: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of its token ids in a new column ``text``:
    tokens joined with blanks, special tokens included. Null or empty ids give
    an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast({"source": source})
    docs = docs.drop(text)
    schema = T.StructType([*docs.schema.fields, T.StructField(text, T.StringType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = shared.value
        if "tokens" not in tables:
            file = json.loads(tables["source"])
            named = file["model"]["vocab"] | {t["content"]: t["id"] for t in file["added_tokens"]}
            tokens = [b""] * (max(named.values()) + 1)
            for token, i in named.items():
                tokens[i] = token.encode() + b" "
            lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
            tables["tokens"] = np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths
        letters, starts, lengths = tables["tokens"]
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                lists = part.column(ids)
                flat = lists.flatten().to_numpy(zero_copy_only=False)
                counts = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
                data = letters[ragged(starts[flat], lengths[flat])].tobytes()
                ends = np.append(0, np.cumsum(lengths[flat]))[np.append(0, np.cumsum(counts))].tolist()
                texts = [data[a:max(a, b - 1)].decode() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, text])

    return docs.mapInArrow(run, schema)


def token_digests(docs: DataFrame, source: str) -> DataFrame:
    """For each document its number of tokens and the SHA-256 of its ids, as
    decimals joined by blanks, and of its decoded text."""
    encoded = encode(docs.select("doc_id", "text"), source).drop("text")
    return decode(encoded, source).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
