"""Token ids in binary files of patched frame-of-reference blocks.

128 values make a block. The smallest is subtracted, the rest are packed with
as many bits as 90 % of them need, and the high bits of the others go to a
list of exceptions. An index holds where each block starts, so any range of
values can be read alone.

A file holds segments, each followed by one line feed: Spark's own text writer
stores them, with its commits and on any file system it knows. A segment:

    8 bytes    ``TOKBLK01``
    5 x int64  bytes of the segment, part and place of the segment in the
               collection, documents, values
    columns    document ids, which of them are null, values of each document
    values     token ids

where columns and values are each a packed array (see ``pack``)."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartaudit.llm.pieces import PieceIds
from chartaudit.llm.words import chunks, ragged, utf8
from chartaudit.session import materialize, work_dir

BLOCK = 128
#: Share of a block's values that its width must hold.
PACKED_SHARE = 0.9
#: Values after which a segment is closed (with the document at hand).
SEGMENT_VALUES = 1 << 19
#: Segments in one file.
SEGMENTS_PER_FILE = 64
MAGIC = b"TOKBLK01"

_INDEX = np.dtype([("start", "<i8"), ("least", "<i8"), ("width", "u1"), ("exceptions", "u1")])


def pack(values: np.ndarray) -> bytes:
    """Integers as blocks: their number, the index of blocks, the blocks."""
    n = len(values)
    blocks = -(-n // BLOCK)
    padded = np.resize(values.astype(np.int64), blocks * BLOCK) if n else np.empty(0, np.int64)
    padded[n:] = values[-1] if n else 0
    rows = padded.reshape(blocks, BLOCK)
    index = np.zeros(blocks, _INDEX)
    index["least"] = rows.min(axis=1) if blocks else 0
    rows = (rows - index["least"][:, None]).astype(np.uint64)
    ranked = np.partition(rows, int(BLOCK * PACKED_SHARE) - 1, axis=1)[:, int(BLOCK * PACKED_SHARE) - 1]
    index["width"] = width = _bits(ranked)
    over = (rows >> np.minimum(width, 63)[:, None].astype(np.uint64) > 0) & (width < 64)[:, None]
    index["exceptions"] = over.sum(axis=1)
    sizes = BLOCK // 8 * width.astype(np.int64) + 9 * index["exceptions"]
    index["start"] = np.cumsum(sizes) - sizes
    body = np.zeros(int(sizes.sum()), np.uint8)
    for w in np.unique(width).tolist():
        own = np.flatnonzero(width == w)
        lanes, words = rows[own].T, np.zeros((2 * w, len(own)), np.uint64)
        mask = np.uint64((1 << w) - 1)
        for k in range(BLOCK if w else 0):
            word, shift = divmod(k * w, 64)
            words[word] |= (lanes[k] & mask) << np.uint64(shift)
            if shift + w > 64:
                words[word + 1] |= (lanes[k] & mask) >> np.uint64(64 - shift)
        flat = np.ascontiguousarray(words.T).view(np.uint8).reshape(-1)
        body[ragged(index["start"][own], np.full(len(own), 16 * w))] = flat
    block, place = np.nonzero(over)
    if len(block):
        at = (index["start"] + 16 * width.astype(np.int64))[block]
        at += 9 * (np.arange(len(block)) - np.searchsorted(block, block))
        body[at] = place
        high = rows[block, place] >> width[block].astype(np.uint64)
        body[at[:, None] + np.arange(1, 9)] = high.view(np.uint8).reshape(-1, 8)
    return np.array([n, len(body)], "<i8").tobytes() + index.tobytes() + body.tobytes()


def _bits(values: np.ndarray) -> np.ndarray:
    """How many bits each value needs."""
    bits = np.zeros(len(values), np.uint8)
    for step in (32, 16, 8, 4, 2, 1):
        large = values >> np.uint64(step) > 0
        bits[large] += step
        values = np.where(large, values >> np.uint64(step), values)
    return bits + (values > 0).astype(np.uint8)


def packed_size(data: memoryview, at: int = 0) -> int:
    """Bytes of the packed array that starts at ``at``."""
    n, body = np.frombuffer(data, "<i8", 2, at).tolist()
    return 16 + -(-n // BLOCK) * _INDEX.itemsize + body


def unpack(data: memoryview, at: int = 0, first: int = 0, last: int | None = None) -> np.ndarray:
    """Values ``first`` to ``last`` (exclusive; all by default) of the packed
    array that starts at ``at``. Only their blocks are read."""
    n = int(np.frombuffer(data, "<i8", 1, at)[0])
    last = n if last is None else min(last, n)
    if first >= last:
        return np.empty(0, np.int64)
    from_block, to_block = first // BLOCK, -(-last // BLOCK)
    all_blocks = -(-n // BLOCK)
    index = np.frombuffer(data, _INDEX, all_blocks, at + 16)[from_block:to_block]
    body = np.frombuffer(data, np.uint8, offset=at + 16 + all_blocks * _INDEX.itemsize)
    rows = np.zeros((len(index), BLOCK), np.uint64)
    width = index["width"]
    for w in np.unique(width).tolist():
        own = np.flatnonzero(width == w)
        if w:
            flat = body[ragged(index["start"][own], np.full(len(own), 16 * w))]
            words, mask = np.ascontiguousarray(flat.view(np.uint64).reshape(-1, 2 * w).T), np.uint64((1 << w) - 1)
            lanes = np.empty((BLOCK, len(own)), np.uint64)
            for k in range(BLOCK):
                word, shift = divmod(k * w, 64)
                lanes[k] = words[word] >> np.uint64(shift)
                if shift + w > 64:
                    lanes[k] |= words[word + 1] << np.uint64(64 - shift)
            rows[own] = (lanes & mask).T
    count = index["exceptions"].astype(np.int64)
    block = np.repeat(np.arange(len(index)), count)
    if len(block):
        where = (index["start"] + 16 * width.astype(np.int64))[block]
        where += 9 * (np.arange(len(block)) - np.repeat(np.cumsum(count) - count, count))
        high = np.ascontiguousarray(body[where[:, None] + np.arange(1, 9)]).view(np.uint64).reshape(-1)
        rows[block, body[where]] |= high << width[block].astype(np.uint64)
    values = (rows.astype(np.int64) + index["least"][:, None]).reshape(-1)
    return values[first - from_block * BLOCK:last - from_block * BLOCK]


def segment(part: int, place: int, doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    values = np.concatenate(ids)
    body = b"".join([
        pack(np.fromiter((i or 0 for i in doc_ids), np.int64, len(doc_ids))),
        pack(np.fromiter((i is None for i in doc_ids), np.int64, len(doc_ids))),
        pack(np.fromiter(map(len, ids), np.int64, len(ids))), pack(values)])
    head = np.array([48 + len(body), part, place, len(doc_ids), len(values)], "<i8")
    return MAGIC + head.tobytes() + body


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of each whole text by the ``tokenizers`` library, without
    added special tokens, and ``end_id`` after each document.

    Documents stand in ascending ``doc_id`` order, those without an id first;
    a null text has only the end id. ``tokenizer``: the JSON of a tokenizer
    that treats words apart. ``path`` must be new; an empty table leaves a
    file without segments."""
    shared = docs.sparkSession.sparkContext.broadcast({"source": tokenizer})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tables = shared.value
        if "pieces" not in tables:
            library = Tokenizer.from_str(tables["source"])
            library.no_truncation()
            library.no_padding()

            def by_library(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
                found = [x.ids for x in library.encode_batch_fast(pieces, add_special_tokens=False)]
                return np.array([i for ids in found for i in ids], np.int64), np.fromiter(map(len, found), np.int64)

            tables["pieces"] = PieceIds(by_library)
        part, place, held, doc_ids, ids = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            at, numbers = 0, batch.column("doc_id").to_pylist()
            for texts in chunks(utf8(batch.column("text"))):
                flat, counts = tables["pieces"](texts)
                ends = np.cumsum(counts)
                flat = np.insert(flat, ends, end_id)
                ids += np.split(flat, (ends + np.arange(1, len(ends) + 1))[:-1])
                doc_ids += numbers[at:at + len(texts)]
                at, held = at + len(texts), held + len(flat)
                if held >= SEGMENT_VALUES:
                    yield pa.RecordBatch.from_arrays([pa.array([segment(part, place, doc_ids, ids)])], ["segment"])
                    place, held, doc_ids, ids = place + 1, 0, [], []
        if doc_ids:
            yield pa.RecordBatch.from_arrays([pa.array([segment(part, place, doc_ids, ids)])], ["segment"])

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(F.col("doc_id").asc_nulls_first())
     .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
     .mapInArrow(run, "segment binary")
     .select(F.col("segment").cast("string"))  # the same bytes
     .write.option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files in ``path``: part and segment it is
    in, doc_id, where its values start in the segment, their number and their
    CRC-32 as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("content"):
                data = memoryview(file.as_buffer())
                at = 0
                while at < len(data):
                    if bytes(data[at:at + 8]) != MAGIC:
                        raise ValueError("not a token file, or a damaged one")
                    size, part, place, _, _ = np.frombuffer(data, "<i8", 5, at + 8).tolist()
                    columns, where = [], at + 48
                    for _ in range(4):
                        columns.append(unpack(data, where))
                        where += packed_size(data, where)
                    numbers, missing, counts, values = columns
                    ends = np.cumsum(counts)
                    raw = memoryview(values.astype("<u4").tobytes())
                    sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip((ends - counts).tolist(), ends.tolist())]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(ends), part)), pa.array(np.full(len(ends), place)),
                        pa.array(numbers, mask=missing.astype(bool)), pa.array(ends - counts),
                        pa.array(counts), pa.array(sums, pa.int64())],
                        ["part", "place", "doc_id", "start_in_segment", "n_tokens", "ids_crc32"])
                    at += size + 1

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path).select("content")
    return files.mapInArrow(run, "part long, place long, doc_id long, start_in_segment long, n_tokens long, ids_crc32 long")


def token_index(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as token files and list, from those files, where each
    document starts among all ids, its length and its checksum."""
    spark = docs.sparkSession
    path = work_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer, end_id)
    rows = materialize(read_token_files(spark, path), "token-index")
    sizes = rows.groupBy("part", "place").agg(F.sum("n_tokens").alias("size"))
    earlier = lambda *by: F.sum("size").over(Window.partitionBy(*by[:-1]).orderBy(by[-1])) - F.col("size")
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select("part", earlier("part").alias("before_part"))
    starts = sizes.select("part", "place", earlier("part", "place").alias("before")).join(parts, "part")
    return rows.join(starts, ["part", "place"]).select(
        "doc_id", (F.col("before_part") + F.col("before") + F.col("start_in_segment")).alias("start"),
        "n_tokens", "ids_crc32")
