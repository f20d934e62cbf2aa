"""Exported sheets: rows are numbered, trimmed, filled and unpivoted like a plain loop over the file would."""

from wardcast import queries
from wardcast.operators.windows import forward_fill
from wardcast.sources.sheets import numbered_lines

# Made-up sheets: columns in different orders, blank names, a quoted comma, an empty cell and a zero.
NORTH = """"Norte, alto"
Made up

CODIGO COMUNA,NOMBRE COMUNA,EDAD,HOMBRES 2017,MUJERES 2018
0,TOTAL,0,9,9
7,"ñuñoa, la",0,5,
,,20,0,4
Fuente: inventada
"""
NAMELESS = """
Made up

EDAD,MUJERES 2018,,NOMBRE COMUNA,CODIGO COMUNA,HOMBRES 1999
1,3,x,SUR,8,77
Fuente: inventada
"""


def test_sheets_with_titles_footers_and_blanks_give_the_clean_census(spark, tmp_path):
    for encoding in ("UTF-8", "ISO-8859-1"):
        folder = tmp_path / encoding
        folder.mkdir()
        (folder / "a.csv").write_text(NORTH, encoding=encoding)
        (folder / "b.csv").write_text(NAMELESS, encoding=encoding)
        got = {tuple(r) for r in queries.import_census_sheets(spark, [str(folder)], title_rows=3, footer_rows=1, encoding=encoding).collect()}
        assert got == {
            (7, "Norte, alto", "Ñuñoa, La", 0, "Infantil", 1, 2017, 5), (7, "Norte, alto", "Ñuñoa, La", 20, "Adulto", 1, 2017, 0),
            (7, "Norte, alto", "Ñuñoa, La", 20, "Adulto", 2, 2018, 4), (8, None, "Sur", 1, "Infantil", 2, 2018, 3)}


def test_lines_keep_their_number_when_a_file_is_read_in_blocks(spark, tmp_path):
    (tmp_path / "long.txt").write_text("".join(f"{i}\n" for i in range(1, 5001)))
    (tmp_path / "short.txt").write_text("1\n2")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = numbered_lines(spark, [str(tmp_path)])
        assert lines.rdd.getNumPartitions() > 1 and lines.count() == 5002
        assert lines.where("line <> int(text) or lines not in (2, 5000)").count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_filling_across_blocks_equals_a_plain_loop(spark):
    rows = [(k, i, i if i % 11 == 5 else None, str(i) if i == 3 else None) for k in ("a", None) for i in range(60)]
    expected, last = set(), {}
    for k, i, *values in rows:
        for c, v in enumerate(values):
            last[k, c] = v if v is not None else last.get((k, c))
        expected.add((k, i, last[k, 0], last[k, 1]))
    df = spark.createDataFrame(rows, "k string, i int, x int, y string")
    for block_rows in (1, 7, 1000):
        assert {tuple(r) for r in forward_fill(df, ["k"], "i", ["x", "y"], block_rows).collect()} == expected
