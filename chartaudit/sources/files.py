"""File sources: rule workbooks, semicolon-separated stay exports and text
files, read from a table of (path, modified, length, content) rows such as
Spark's ``binaryFile`` source produces."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from chartaudit.sources.workbook import read_sheet, sheet_names

#: Columns of a rule sheet, found by header text.
RULE_HEADERS = ("keyword", "codes", "commentaire")
#: Columns of a stay export, found by header name.
STAY_CSV_COLUMNS = ("patient_ipp", "code_visite", "entreele", "sortie", "diagcodes", "ghm_code", "ghm_lib")

RULE_ROW = StructType([
    StructField("path", StringType()), StructField("sheet", StringType()),
    StructField("row_number", IntegerType()), StructField("keyword", StringType()),
    StructField("codes", StringType()), StructField("commentaire", StringType()),
])


def binary_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Files of a folder tree as (path, modified, length, content)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(folder)
            .select("path", F.col("modificationTime").alias("modified"), "length", "content"))


def _rule_rows(batches, sheet: str | None):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = read_sheet(bytes(content), sheet)
            if not rows:
                continue
            first = dict(rows[0][1]) if rows[0][0] == 1 else {}
            header = {text: col for col, text in sorted(first.items(), reverse=True)}
            positions = {name: header.get(name) for name in RULE_HEADERS}
            for number, cells in rows:
                if number == 1 or not cells:
                    continue
                values = {name: (cells.get(pos) if pos is not None else None)
                          for name, pos in positions.items()}
                out.append((path, sheet, number, values["keyword"], values["codes"], values["commentaire"]))
        frame = pd.DataFrame(out, columns=RULE_ROW.fieldNames())
        if sheet is None and len(frame):
            frame["sheet"] = None
        yield frame.astype({"row_number": "int32"})


def _first_sheet_names(batches):
    for pdf in batches:
        yield pd.DataFrame({"path": pdf["path"],
                            "first_sheet": [sheet_names(bytes(c))[0] for c in pdf["content"]]})


def rule_workbook_rows(files: DataFrame, sheet: str | None = None) -> DataFrame:
    """One row per data row of the chosen sheet (default the first) of each
    ``.xlsx`` file: path, sheet, row_number, keyword, codes, commentaire.
    Columns are found by header text in row 1; cell text is kept exactly
    and empty cells are null; rows with every cell empty are skipped."""
    books = files.where(F.col("path").endswith(".xlsx")).select("path", "content")
    rows = books.mapInPandas(lambda it: _rule_rows(it, sheet), RULE_ROW)
    if sheet is not None:
        return rows
    names = books.mapInPandas(_first_sheet_names, "path string, first_sheet string")
    return rows.drop("sheet").join(names, "path").select(
        "path", F.col("first_sheet").alias("sheet"), "row_number", "keyword", "codes", "commentaire")


@F.pandas_udf(StringType())
def _decode_utf8(content: pd.Series) -> pd.Series:
    return content.map(lambda b: None if b is None else bytes(b).decode("utf-8", errors="replace"))


@F.pandas_udf(StringType())
def _decode_latin1(content: pd.Series) -> pd.Series:
    return content.map(lambda b: None if b is None else bytes(b).decode("latin-1", errors="replace"))


def decode_text(content: Column | str, encoding: str = "utf-8") -> Column:
    """Bytes decoded in ``encoding`` (UTF-8 or Latin-1), undecodable bytes
    replaced by U+FFFD."""
    c = F.col(content) if isinstance(content, str) else content
    enc = encoding.lower().replace("_", "-")
    if enc in ("utf-8", "utf8"):
        return _decode_utf8(c)
    if enc in ("latin-1", "latin1", "iso-8859-1"):
        return _decode_latin1(c)
    raise ValueError(f"unsupported encoding {encoding}")


def text_files(files: DataFrame) -> DataFrame:
    """``.txt`` files decoded whole: path, encoding (Latin-1 when the path
    says ``latin1``, else UTF-8), text and its length in characters."""
    txt = files.where(F.col("path").endswith(".txt"))
    latin = F.col("path").contains("latin1")
    out = txt.select("path", F.when(latin, "Latin-1").otherwise("UTF-8").alias("encoding"),
                     F.when(latin, decode_text("content", "latin-1"))
                     .otherwise(decode_text("content", "utf-8")).alias("text"))
    return out.withColumn("chars", F.length("text").cast("int"))


def csv_lines(files: DataFrame, sep: str = ";") -> DataFrame:
    """Lines of semicolon-separated files with a header, without quoting:
    (path, line, header, values) with 1-based line numbers; empty lines
    skipped. Values are kept as written."""
    text = files.select("path", decode_text("content").alias("_text"))
    lines = text.select("path", F.split(F.regexp_replace("_text", "\r\n", "\n"), "\n").alias("_lines"))
    lines = lines.select("path", F.split(F.col("_lines")[0], sep, -1).alias("header"),
                         F.posexplode("_lines").alias("_i", "_line"))
    return (lines.where((F.col("_i") > 0) & (F.col("_line") != ""))
            .select("path", (F.col("_i") + 1).cast("int").alias("line"), "header",
                    F.split("_line", sep, -1).alias("values")))


def by_header(name: str) -> Column:
    """The value of the column named ``name`` in a ``csv_lines`` row; null
    when the header lacks it or the row is short."""
    idx = F.array_position("header", F.lit(name))
    return F.when(idx > 0, F.get(F.col("values"), (idx - 1).cast("int")))


def stay_csv_rows(files: DataFrame) -> DataFrame:
    """Rows of ``sejours.csv`` exports, columns taken by header name."""
    lines = csv_lines(files.where(F.col("path").endswith("sejours.csv")))
    return lines.select("path", "line", *[by_header(c).alias(c) for c in STAY_CSV_COLUMNS])
