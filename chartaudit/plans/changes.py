"""What changed between two versions: passages of document texts, cells of
workbooks, findings of two runs of the audit."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartaudit.functions.codes import codes_overlap
from chartaudit.functions.dates import day_as_written
from chartaudit.operators.intervals import LOOKBACK_DAYS, place_in_stays
from chartaudit.operators.joins import null_safe_join
from chartaudit.operators.rules import clean_rules
from chartaudit.operators.stays import STAY_SOURCE, period_stays
from chartaudit.operators.textruns import text_runs
from chartaudit.plans.search import search_sentences
from chartaudit.session import broadcast_if_small, materialize
from chartaudit.sources.tables import CURRENT
from chartaudit.sources.workbook import read_sheet, sheet_names


# ------------------------------------------------------------------- texts

def text_changes(docs: DataFrame, old: str = "2024_06", new: str = CURRENT) -> DataFrame:
    """The passages deleted from ('-') and inserted into ('+') each document
    text between two collection versions.

    Documents are matched by (id, ipp), null ids equal; of several rows in a
    version the last indexed one counts. Returns id, ipp, diff_type, startidx,
    endidx (places in the text that holds the passage) and string. Without its
    passages the old text equals the new one."""
    def latest(context: str) -> F.Column:
        own = F.col("context") == context
        return F.max_by(F.when(own, F.col("texte")), F.when(own, F.col("indexed_at")))

    pairs = (docs.where(F.col("context").isin(old, new)).groupBy("id", "ipp")
             .agg(latest(old).alias("_old"), latest(new).alias("_new")).where(F.col("_old") != F.col("_new")))
    return pairs.select("id", "ipp", F.explode(text_runs("_old", "_new")).alias("_run")).select("id", "ipp", "_run.*")


# --------------------------------------------------------------- workbooks

CELL = "path string, sheet string, row_number int, position int, value string"


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every filled cell of some workbooks; row 0 stands for the sheet itself."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for sheet in sheet_names(bytes(content)):
                rows = [(path, sheet, number, position, value) for number, cells in read_sheet(bytes(content), sheet)
                        for position, value in cells.items()]
                yield pd.DataFrame([(path, sheet, 0, 0, None), *rows], columns=["path", "sheet", "row_number", "position", "value"])


def workbook_diff(files: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Differences of expected and output workbooks, given as pairs of paths.

    ``files`` has path, modified and content; of several rows with a path the
    last modified counts. One row per difference, by ``kind``: the output ``file``
    is missing, it lacks an expected ``sheet``, a ``column`` header is on one side
    only, or a ``cell`` under a shared header differs at the same row number.
    Columns are matched by the header in row 1 (the first of equal ones), whatever
    their order; sheets that only the output has are ignored. Empty cells are null."""
    pair = ["expected_path", "output_path"]
    wanted = files.sparkSession.createDataFrame(list(dict.fromkeys(pairs)), "expected_path string, output_path string")
    books = (files.where(F.col("path").isin(sorted({path for both in pairs for path in both})))
             .groupBy("path").agg(F.max_by("content", "modified").alias("content")))
    cells = materialize(books.mapInPandas(_cells, CELL), "workbook-cells")
    sheets = cells.where("row_number = 0").select("path", "sheet")

    found = wanted.join(sheets.select(F.col("path").alias("output_path")).distinct(), "output_path", "left_semi")
    expected = found.join(sheets.withColumnRenamed("path", "expected_path"), "expected_path")
    output = sheets.withColumnRenamed("path", "output_path")
    shared = expected.join(output, ["output_path", "sheet"], "left_semi")

    headers = (cells.where("row_number = 1").groupBy("path", "sheet", F.col("value").alias("column"))
               .agg(F.min("position").alias("position")))
    named = cells.where("row_number >= 1").join(headers, ["path", "sheet", "position"])

    def side(path: str, value: str, other: str) -> DataFrame:
        rows = named.select(F.col("path").alias(path), "sheet", "column", "row_number", F.col("value").alias(value))
        return shared.join(rows, [path, "sheet"]).withColumn(other, F.lit(None).cast("string"))

    both = (side("expected_path", "expected_value", "output_value").unionByName(side("output_path", "output_value", "expected_value"))
            .groupBy(*pair, "sheet", "column", "row_number")
            .agg(F.max("expected_value").alias("expected_value"), F.max("output_value").alias("output_value")))
    both = materialize(both, "workbook-sides")
    titles = both.where("row_number = 1")
    common = titles.where("expected_value = output_value").select(*pair, "sheet", "column")
    differs = ~F.col("expected_value").eqNullSafe(F.col("output_value"))

    def rows(kind: str, table: DataFrame) -> DataFrame:
        types = {"sheet": "string", "column": "string", "row_number": "int", "expected_value": "string", "output_value": "string"}
        return table.select(*pair, F.lit(kind).alias("kind"), *(
            F.col(name) if name in table.columns else F.lit(None).cast(kind_of).alias(name) for name, kind_of in types.items()))

    return reduce(DataFrame.union, [
        rows("file", wanted.join(found, pair, "left_anti")),
        rows("sheet", expected.join(shared, [*pair, "sheet"], "left_anti")),
        rows("column", titles.where(differs).drop("row_number")),
        rows("cell", both.where((F.col("row_number") > 1) & differs).join(common, [*pair, "sheet", "column"], "left_semi"))])


# ------------------------------------------------------------------ audits

def collection_at(docs: DataFrame, times: Sequence[dt.datetime]) -> DataFrame:
    """Which rows of ``docs`` made up the collection at each time: id, ipp,
    indexed_at, context and run (the index in ``times``).

    That is the last indexed row of each (id, ipp) at or before the time, whatever
    its version; on a tie the current one, then the greatest version name."""
    rows = docs.select("id", "ipp", "indexed_at", "context")
    last = F.max(F.struct("indexed_at", (F.col("context") == CURRENT).alias("is_current"), "context")).alias("_last")
    found = []
    for run, time in enumerate(times):
        moment = F.timestamp_seconds(F.lit(int(time.replace(tzinfo=time.tzinfo or dt.timezone.utc).timestamp())))
        found.append(rows.where(F.col("indexed_at") <= moment).groupBy("id", "ipp").agg(last)
                     .select("id", "ipp", "_last.indexed_at", "_last.context", F.lit(run).alias("run")))
    return reduce(DataFrame.union, found)


def audit_run_changes(docs: DataFrame, rules: DataFrame, earlier: dt.datetime, later: dt.datetime,
                      start: str, end: str, tags: Sequence[str]) -> DataFrame:
    """The findings of one audit at two times (UTC), with their ``status``:
    ``new`` if only the later run has them, ``closed`` if only the earlier one,
    else ``open``. Each run sees the collection as it was at its time.

    Both runs share one search over all versions of the documents; hits and stays
    are then taken from the version that a run saw. Columns: patient_ipp,
    code_visite, id, sentence, keyword, codes, status."""
    rules = materialize(rules.select("keyword", "codes"), "rules", single_file=True)
    seen = materialize(collection_at(docs, [earlier, later]), "collection-versions")
    version = ["id", "ipp", "indexed_at", "context"]

    def stays_of(run: int) -> DataFrame:
        own = null_safe_join(docs.where(F.col("source") == STAY_SOURCE), seen.where(F.col("run") == run), version)
        return period_stays(own.withColumn("context", F.lit(CURRENT)), [(start, end)]).withColumn("run", F.lit(run))

    stays = materialize(stays_of(0).union(stays_of(1)), "eligible-stays")
    spans = stays.groupBy("patient_ipp").agg(F.date_sub(F.min("entreele"), LOOKBACK_DAYS).alias("_lo"), F.max("sortie").alias("_hi"))
    hits = search_sentences(docs, rules.select("keyword"), tag_free_of=tags, context=None, spans=broadcast_if_small(spans))
    hits = hits.select(*version, "type", "keyword", "sentence", day_as_written("dateDebut").alias("day"))
    when = F.sort_array(F.collect_set(F.struct("run", "day", "type"))).alias("moments")
    hits = (null_safe_join(hits, seen, version).where(F.col("ipp").isNotNull())
            .groupBy(F.col("ipp").alias("patient_ipp"), "id", "sentence", "keyword").agg(when))
    hits = materialize(hits, "run-sentences")
    # Sentences with the same keyword and moments fall in the same stays, so they are placed as one event.
    events = (hits.select("patient_ipp", "keyword", "moments").distinct()
              .select(F.col("patient_ipp").alias("ipp"), "keyword", F.col("moments").alias("id"), F.inline("moments")))
    pairs = reduce(DataFrame.union, [
        place_in_stays(stays.where(F.col("run") == run).drop("run"), events.where(F.col("run") == run))
        .select("patient_ipp", "code_visite", "diagcodes", "keyword", F.col("id").alias("moments"), "run") for run in (0, 1)])
    found = (pairs.join(broadcast_if_small(clean_rules(rules).select("keyword", "codes", "rule_codes")), "keyword")
             .where(~codes_overlap("diagcodes", "rule_codes")))
    first, last = F.min("run"), F.max("run")
    found = (found.groupBy("patient_ipp", "code_visite", "keyword", "moments", "codes")
             .agg(F.when(first == 1, "new").when(last == 0, "closed").otherwise("open").alias("status")))
    # The findings themselves can far outnumber the sentences: they leave this join without being gathered again.
    return (hits.hint("merge").join(found, ["patient_ipp", "keyword", "moments"])
            .select("patient_ipp", "code_visite", "id", "sentence", "keyword", "codes", "status"))
