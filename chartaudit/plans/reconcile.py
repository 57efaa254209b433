"""Reconciliation: compare two versions of a dataset and return the
differences as tables (columns, cells, texts, whole folders)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartaudit.operators.documents import drop_copies
from chartaudit.operators.joins import null_safe_join
from chartaudit.operators.textdiff import change_measures
from chartaudit.sources.files import csv_lines, decode_text

EXPECTED_ROOT = "referentiels/"
OUTPUT_ROOT = "output/"


def _json_value(col: F.Column) -> F.Column:
    """A value rendered as JSON text; null for null."""
    wrapped = F.to_json(F.struct(col.alias("v")))
    return F.when(col.isNotNull(), F.regexp_extract(wrapped, r'^\{"v":(.*)\}$', 1))


def cell_diff(left: DataFrame, right: DataFrame, key: Sequence[str] = ("id", "ipp"),
              ignore: Sequence[str] = ("context", "indexed_at")) -> DataFrame:
    """(key, column, left_value, right_value) for every differing value of
    rows matched on a null-safe key; a key on one side only reports its
    non-null values. Repeated keys are compared by every combination."""
    cols = [c for c in left.columns if c not in key and c not in ignore and c in right.columns]
    lk = left.select(*[F.col(k).alias(f"_lk_{k}") for k in key], *[F.col(c).alias(f"_l_{c}") for c in cols])
    rk = right.select(*[F.col(k).alias(f"_rk_{k}") for k in key], *[F.col(c).alias(f"_r_{c}") for c in cols])
    cond = None
    for k in key:
        part = F.col(f"_lk_{k}").eqNullSafe(F.col(f"_rk_{k}"))
        cond = part if cond is None else cond & part
    joined = lk.join(rk, cond, "full")
    # Outer-join rows missing on one side carry nulls there, so every
    # non-null value of the present side is reported.
    cells = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_l_{c}").eqNullSafe(F.col(f"_r_{c}")).alias("same"),
                 _json_value(F.col(f"_l_{c}")).alias("left_value"),
                 _json_value(F.col(f"_r_{c}")).alias("right_value"))
        for c in cols])
    exploded = joined.select(
        *[F.coalesce(F.col(f"_lk_{k}"), F.col(f"_rk_{k}")).alias(k) for k in key],
        F.explode(cells).alias("cell"))
    return exploded.where(~F.col("cell.same")).select(
        *key, F.col("cell.column").alias("column"), "cell.left_value", "cell.right_value")


def document_versions_diff(docs: DataFrame, left: str = "current", right: str = "2024_06") -> DataFrame:
    """:func:`cell_diff` of two collection versions, copies removed."""
    lhs = drop_copies(docs.where(F.col("context") == left))
    rhs = drop_copies(docs.where(F.col("context") == right))
    return cell_diff(lhs, rhs)


def text_diff(docs: DataFrame, new: str = "current", old: str = "2024_06",
              threshold: float = 0.0) -> DataFrame:
    """Changed characters of each document text between two versions,
    for (id, ipp) present in both with unequal non-null texts."""
    def side(ctx: str, name: str) -> DataFrame:
        return (docs.where((F.col("context") == ctx) & F.col("texte").isNotNull())
                .select("id", "ipp", F.col("texte").alias(name)).distinct())

    pairs = null_safe_join(side(old, "_old"), side(new, "_new"), ["id", "ipp"]).where(F.col("_old") != F.col("_new"))
    m = change_measures("_old", "_new")
    return pairs.select("id", "ipp", m["deleted"].alias("deleted"), m["inserted"].alias("inserted"),
                        m["changed_pct"].alias("changed_pct")).withColumn(
        "over_threshold", F.col("changed_pct") > F.lit(threshold))


def _relative(files: DataFrame) -> DataFrame:
    root = F.when(F.col("path").startswith(EXPECTED_ROOT), "expected") \
        .when(F.col("path").startswith(OUTPUT_ROOT), "output")
    return (files.withColumn("side", root).where(F.col("side").isNotNull())
            .withColumn("rel", F.regexp_replace("path", r"^(referentiels|output)/", "")))


def schema_diff(files: DataFrame) -> DataFrame:
    """(relative path, column, side) for CSV columns present in only one of
    an expected file and its output counterpart."""
    csv = _relative(files.where(F.col("path").endswith(".csv")))
    headers = (csv.select("rel", "side", F.split(F.split(F.regexp_replace(decode_text("content"), "\r\n", "\n"),
                                                            "\n")[0], ";", -1).alias("header")))
    exp = headers.where(F.col("side") == "expected").select("rel", F.col("header").alias("_e"))
    out = headers.where(F.col("side") == "output").select("rel", F.col("header").alias("_o"))
    both = exp.join(out, "rel")
    diff = both.select("rel", F.array_union(
        F.transform(F.array_except("_e", "_o"), lambda c: F.struct(c.alias("column"), F.lit("expected").alias("side"))),
        F.transform(F.array_except("_o", "_e"), lambda c: F.struct(c.alias("column"), F.lit("output").alias("side"))))
        .alias("_d"))
    return diff.select(F.col("rel").alias("path"), F.explode("_d").alias("d")).select("path", "d.column", "d.side")


def _csv_compare(files: DataFrame) -> DataFrame:
    csv = _relative(files.where(F.col("path").endswith(".csv")))
    lines = csv_lines(csv.select("path", "content")).join(csv.select("path", "rel", "side"), "path")
    lines = lines.withColumn("_row", F.row_number().over(Window.partitionBy("path").orderBy("line")))  # blank lines don't count
    exp = lines.where(F.col("side") == "expected").select("rel", "_row", F.col("header").alias("_eh"),
                                                          F.col("values").alias("_ev"))
    out = lines.where(F.col("side") == "output").select("rel", "_row", F.col("header").alias("_oh"),
                                                        F.col("values").alias("_ov"))
    headers = (csv.select("rel", "side", F.split(F.split(F.regexp_replace(decode_text("content"), "\r\n", "\n"), "\n")[0], ";", -1).alias("h"))
               .groupBy("rel").agg(F.max(F.when(F.col("side") == "expected", F.col("h"))).alias("eh"),
                                   F.max(F.when(F.col("side") == "output", F.col("h"))).alias("oh")))
    shared = headers.select("rel", F.array_intersect("eh", "oh").alias("shared"),
                            (F.size(F.array_except("eh", "oh")) + F.size(F.array_except("oh", "eh")))
                            .cast("long").alias("missing_columns"))
    rows = exp.join(out, ["rel", "_row"], "full").join(shared, "rel")

    def val(h, v, c):
        idx = F.array_position(F.col(h), c)
        return F.when(idx > 0, F.get(F.col(v), (idx - 1).cast("int")))

    differing = F.when(F.col("_ev").isNull() | F.col("_ov").isNull(), F.size("shared")).otherwise(
        F.size(F.filter("shared", lambda c: ~val("_eh", "_ev", c).eqNullSafe(val("_oh", "_ov", c)))))
    cells = rows.groupBy("rel").agg(F.sum(differing).cast("long").alias("differing_cells"))
    return shared.join(cells, "rel", "left").select(
        "rel", F.coalesce("differing_cells", F.lit(0)).cast("long").alias("differing_cells"), "missing_columns")


def dataset_diff(files: DataFrame, threshold: float = 10.0) -> DataFrame:
    """One row per expected file: ``missing`` without an output counterpart,
    else ``different`` or ``equal`` by table (CSV), text (.txt, changed
    share against ``threshold`` percent) or bytes (other files)."""
    rel = _relative(files)
    exp = rel.where(F.col("side") == "expected").select("rel", F.col("content").alias("_ec"))
    out = rel.where(F.col("side") == "output").select("rel", F.col("content").alias("_oc"))
    pairs = exp.join(out, "rel", "left")
    csv = _csv_compare(files)
    m = change_measures(decode_text("_ec"), decode_text("_oc"))
    is_txt = F.col("rel").endswith(".txt")
    base = pairs.join(csv, "rel", "left").select(
        "rel", "_oc", "_ec", "differing_cells", "missing_columns",
        F.when(is_txt & F.col("_oc").isNotNull(), m["changed_pct"]).alias("changed_pct"))
    is_csv = F.col("rel").endswith(".csv")
    different = ((F.coalesce("differing_cells", F.lit(0)) > 0) | (F.coalesce("missing_columns", F.lit(0)) > 0)
                 | F.coalesce(F.col("changed_pct") > threshold, F.lit(False))
                 | (~is_csv & ~is_txt & (F.col("_ec") != F.col("_oc"))))
    status = F.when(F.col("_oc").isNull(), "missing").when(different, "different").otherwise("equal")
    return base.select(
        F.col("rel").alias("path"), status.alias("status"),
        F.when(F.col("_oc").isNotNull() & is_csv, F.col("differing_cells")).alias("differing_cells"),
        F.when(F.col("_oc").isNotNull() & is_csv, F.col("missing_columns")).alias("missing_columns"),
        F.when(F.col("_oc").isNotNull() & is_txt & (F.length(decode_text("_ec")) > 0), F.col("changed_pct"))
        .cast("double").alias("changed_pct"))
