"""Readers for sheets as offices export them: title rows, a header row, data and footer rows.

Each text file is one sheet.  Its columns may stand in any order, since cells
are found by the labels in the header row.  Quoted cells may hold the
separator, but not a line break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardcast.functions.text import decoded


def numbered_lines(spark: SparkSession, paths: list[str], encoding: str = "UTF-8") -> DataFrame:
    """All lines of all files with their number in the file: ``sheet, line, lines, text``.

    Spark reads a large file in blocks, each whole in one task, and numbers the
    rows of a task without gaps.  The lines before a block are summed from one
    row per block, so no line has to be sorted or shuffled to get its number.
    """
    meta = F.col("_metadata")
    read = spark.read.option("recursiveFileLookup", "true").text(paths).select(
        meta["file_path"].alias("sheet"), meta["file_block_start"].alias("block"), F.monotonically_increasing_id().alias("id"), decoded("value", encoding).alias("text"))
    blocks = read.groupBy("sheet", "block").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
    of_sheet = Window.partitionBy("sheet")
    before = F.sum("n").over(of_sheet.orderBy("block")) - F.col("n")
    blocks = blocks.select("sheet", "block", (before - F.col("first_id") + 1).alias("shift"), F.sum("n").over(of_sheet).alias("lines"))
    return read.join(blocks, ["sheet", "block"]).select("sheet", (F.col("id") + F.col("shift")).alias("line"), "lines", "text")


def read_sheets(spark: SparkSession, paths: list[str], title_rows: int = 0, footer_rows: int = 0,
                encoding: str = "UTF-8", sep: str = ",") -> DataFrame:
    """The data rows of many sheets in one table: ``sheet, title, line, cells``.

    ``title`` is the first cell of a sheet's first title row, null if blank.
    ``cells`` maps each header label to the row's text, null for an empty cell;
    of columns with the same label the first counts.  Title and footer rows are
    left out, and a sheet without data rows gives none.
    """
    lines = numbered_lines(spark, paths, encoding)
    header_line = title_rows + 1
    heads = lines.where(F.col("line") <= header_line)
    width = heads.where(F.col("line") == header_line).agg(F.max(F.size(F.split("text", f"\\Q{sep}\\E")))).first()[0] or 1
    names = [f"c{i}" for i in range(width)]
    parsed = F.from_csv("text", ", ".join(f"{n} STRING" for n in names), {"sep": sep})
    # Binding the parsed row to a name makes Spark parse it once, not once per cell.
    values = F.transform(F.array(parsed), lambda row: F.array(*(row[n] for n in names)))[0]

    # Columns without a label of their own only hold a place.
    labels = F.transform("values", lambda x: F.trim(x))
    labels = F.transform(labels, lambda x, i: F.when(x.isNotNull() & (F.array_position("values", F.get("values", i)) == i + 1), x)
                         .otherwise(F.concat(F.lit("\u0000"), i.cast("string"))))
    heads = heads.select("sheet", "line", values.alias("values")).groupBy("sheet").agg(
        F.max(F.when((F.col("line") == 1) & F.lit(title_rows > 0), F.col("values")[0])).alias("title"),
        F.max(F.when(F.col("line") == header_line, labels)).alias("labels"))
    data = lines.where((F.col("line") > header_line) & (F.col("line") <= F.col("lines") - footer_rows))
    return data.join(heads, "sheet").select("sheet", "title", "line", F.map_from_arrays("labels", values).alias("cells"))
