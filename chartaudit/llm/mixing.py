"""Mixing sources of text to target weights.

The words of each source stand in one long row, cut into blocks of a fixed
length. A source's target gives the number of slots it fills in the mixture; the
last slot takes only part of its block, so that the target is met to the word.
Each slot falls into one of the output shards, so a shard's counts by source
are a multinomial draw, while every source keeps its exact total. A
pseudorandom permutation of each source's blocks says which block a slot
takes; a source that is taken more than once gets another one for each pass.
Everything is done with DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartaudit.llm.columns import set_aside
from chartaudit.session import materialize

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Times that a source may be repeated.
MOST_TIMES = 3
#: Words in a block.
BLOCK_WORDS = 1024
#: Pieces that each source is cut into to add up word counts side by side.
RUNS = 1024
#: Rounds of swaps that a permutation is made of.
ROUNDS = 24

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """For rows of source and size: each source's number in order of its name
    (null last), its size, and its target. Targets share the sum of all sizes
    by weight; none is above ``MOST_TIMES`` its source's size, and what that
    leaves over goes to the others by weight.

    With the sources in order of size per weight, those before the turning
    point get all they can give. The share per weight that the rest then gets
    is highest at that point."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.col("source_no") - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    most = MOST_TIMES * F.col("source_size")
    by_room = Window.orderBy(most / F.col("weight"), "source_no")
    left = F.sum("source_size").over(Window.partitionBy()) - F.sum(most).over(by_room) + most
    weights_left = F.sum("weight").over(Window.partitionBy()) - F.sum("weight").over(by_room) + F.col("weight")
    return (sources.withColumn("source_no", number).withColumn("weight", weight)
            .withColumn("level", left / weights_left)
            .withColumn("level", F.max("level").over(Window.partitionBy()))
            .select("source", "source_no", "source_size",
                    F.least(F.col("weight") * F.col("level"), most.cast("double")).alias("target")))


def permuted(place: Column, size: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0 .. ``size`` - 1, drawn by ``key``, puts
    ``place``. In each round every place has a partner, its mirror image around a
    drawn point, and a coin drawn for the two says whether they swap."""
    def swap(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *key), size) - x, size)
        return F.when(F.xxhash64(F.greatest(x, partner), turn, *key) % 2 == 0, x).otherwise(partner)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), place, swap)


def _slots(sources: DataFrame, block_words: int, shards: int, seed: int) -> DataFrame:
    """The blocks that the mixture takes: source number, block, output shard, and how
    many words from its start, null for all.

    A pass over a source takes its full blocks in the order of a permutation, then
    the short one at its end. The last pass stops at the target."""
    many = 1 << 16
    wanted = F.least(F.round("target").cast("long"), MOST_TIMES * F.col("source_size"))
    runs = (sources.where("source_size > 0").withColumn("wanted", wanted).where("wanted > 0")
            .withColumn("full", F.expr(f"source_size div {block_words}"))
            .withColumn("blocks", F.expr(f"(source_size + {block_words - 1}) div {block_words}"))
            .withColumn("last", F.expr("wanted % source_size"))
            .withColumn("slots", F.expr(f"wanted div source_size * blocks + (last + {block_words - 1}) div {block_words}"))
            .select("source_no", "blocks", "full", "last", "slots", F.explode(F.expr(f"sequence(0L, (slots - 1) div {many})")).alias("part"))
            .repartition("source_no", "part"))
    slot = F.explode(F.expr(f"sequence(part * {many}, least(slots, (part + 1) * {many}) - 1)"))
    place, turn = F.expr("slot % blocks"), F.expr("slot div blocks")
    drawn = permuted(place, F.greatest("full", F.lit(1)), F.col("source_no"), turn, F.lit(seed))
    return runs.select("source_no", "blocks", "full", "last", "slots", slot.alias("slot")).select(
        "source_no", F.when(place < F.col("full"), drawn).otherwise(place).alias("block"),
        F.pmod(F.xxhash64("source_no", "slot", F.lit(seed)), F.lit(shards)).cast("int").alias("shard"),
        F.when((F.col("slot") == F.col("slots") - 1) & (F.col("last") % block_words > 0), F.col("last") % block_words).alias("words_taken"))


def _count_words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")


def _placed(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``docs`` with its size in words and the place of its first word in its
    source; the same without texts, from a stored table of sizes; and the
    sources with their targets."""
    sized = docs.withColumn("size", _count_words())
    sizes = materialize(sized.select("doc_id", "source", "size"), "mixing-documents")
    run = F.pmod(F.xxhash64("doc_id", "size"), F.lit(RUNS)).alias("run")
    sums = materialize(sizes.groupBy("source", run).agg(F.sum("size").alias("size")), "mixing-sizes")
    sources = materialize(source_targets(sums), "mixing-sources")
    before = F.sum("size").over(Window.partitionBy("source").orderBy("run")) - F.col("size")
    runs = sums.select("source", "run", before.alias("before")).join(
        sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")
    names = sources.select(F.col("source").alias("name"), "source_no")
    within = F.sum("size").over(Window.partitionBy("source", "run").orderBy("doc_id", "size")
                                .rowsBetween(Window.unboundedPreceding, -1))

    def place(rows: DataFrame) -> DataFrame:
        numbered = rows.withColumn("run", run).withColumn("within", F.coalesce(within, F.lit(0))).join(
            names, F.col("source").eqNullSafe(F.col("name"))).drop("name")
        return (numbered.join(runs, ["source_no", "run"])
                .withColumn("first_word", F.col("before") + F.col("within")).drop("run", "before", "within"))

    return place(sized), place(sizes), sources


def _mixed(placed: DataFrame, sources: DataFrame, columns: list[str], block_words: int, shards: int, seed: int) -> DataFrame:
    """The pieces of texts that slots take, with ``columns`` and the ``shard``."""
    def words() -> Column:
        return F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{_WORD}(?:[\x20\x09-\x0D]+$)?"), F.lit(0))

    # The words are bound to a name of their own; as a column they would be looked for again in each block.
    cut = F.get(F.transform(F.array(words()), lambda found: F.transform(
        F.expr(f"sequence(first_word div {block_words}, (first_word + size - 1) div {block_words})"), lambda b: F.struct(
            b.alias("block"), F.greatest(F.col("first_word") - b * block_words, F.lit(0)).alias("at"),
            F.array_join(F.slice(found, (F.greatest(b * block_words - F.col("first_word"), F.lit(0)) + 1).cast("int"),
                                 (F.least(F.col("first_word") + F.col("size"), (b + 1) * block_words)
                                  - F.greatest("first_word", b * block_words)).cast("int")), "").alias("text")))), F.lit(0))
    whole = F.expr(f"first_word div {block_words} = (first_word + size - 1) div {block_words}")
    others = list(dict.fromkeys(c for c in [*columns, "source_no"] if c != "text"))
    pieces = (placed.where("size > 0")
              .withColumn("pieces", F.when(whole, F.array(F.struct(
                  F.expr(f"first_word div {block_words}").alias("block"), F.expr(f"first_word % {block_words}").alias("at"), "text"))).otherwise(cut))
              # No list is empty; the plain explode would have each text cut once more to see that.
              .select(*others, F.explode_outer("pieces").alias("piece"))
              .select(*others, "piece.block", "piece.at", "piece.text"))
    # Of a block that is taken in part, later texts are left out and one is cut.
    left = F.col("words_taken") - F.col("at")
    text = F.when(left.isNull(), F.col("text")).otherwise(F.array_join(F.slice(words(), F.lit(1), left.cast("int")), ""))
    return (pieces.join(_slots(sources, block_words, shards, seed), ["source_no", "block"])
            .where(left.isNull() | (left > 0)).withColumn("text", text).select(*columns, "shard"))


def mixture(docs: DataFrame, block_words: int = BLOCK_WORDS, shards: int = 16, seed: int = 1, shard: str | None = "shard") -> DataFrame:
    """The mixed texts: one row for each piece of a document that a slot takes,
    with the columns of ``docs`` and the output shard in a column named by ``shard``
    (None: without it; an earlier column of that name is replaced).

    A document that lies in one block stays whole; a longer one is cut between
    words. ``n_chars``, if there is one, is counted anew. Documents without
    words are not part of a mixture."""
    rows, restore = set_aside(docs.drop(shard) if shard else docs, ["doc_id", "text", "source", "n_chars"])
    placed, _, sources = _placed(rows)
    mixed = _mixed(placed, sources, rows.columns, block_words, shards, seed)
    if "n_chars" in rows.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast("long"))
    return restore(mixed, *([F.col("shard").alias(shard)] if shard else []))


def words_taken(docs: DataFrame, block_words: int = BLOCK_WORDS, shards: int = 16, seed: int = 1) -> DataFrame:
    """How many words of each document are in the texts of ``mixture``, repeats
    counted.

    Returns doc_id, size, source_size, target, taken, and shards: the words taken for
    each output shard. The same table gives the same mixture. A null or blank text has no
    words, and none are taken."""
    placed, sizes, sources = _placed(docs.select("doc_id", "text", "source"))
    # Of the documents with words, no two of a source begin at the same word.
    place = ["source_no", "first_word", "size"]
    taken = (_mixed(placed, sources, [*place, "text"], block_words, shards, seed)
             .groupBy(*place, "shard").agg(F.sum(_count_words()).alias("words"))
             .groupBy(place).agg(F.sum("words").alias("taken"), F.array_sort(F.collect_list(F.struct("shard", "words"))).alias("shards")))
    return sizes.join(taken, place, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.coalesce("shards", F.array().cast("array<struct<shard:int,words:bigint>>")).alias("shards"))
