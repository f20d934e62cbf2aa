"""Result tables: published sets are replaced as a whole, and CSV output reads back in its encoding."""

import pytest
from pyspark.sql import functions as F

from wardcast.sources.sinks import publish_bundle, read_published, write_table
from wardcast.sources.tables import read_csv_set


def test_a_set_is_replaced_at_once_and_survives_a_failed_run(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published(spark, root)

    def tables(n):
        return {"a": spark.range(n), "b": spark.range(n)}

    def sizes():
        return {name: df.count() for name, df in read_published(spark, root).items()}

    publish_bundle(tables(3), root)
    reader = read_published(spark, root)
    publish_bundle(tables(5), root)
    assert sizes() == {"a": 5, "b": 5} and reader["b"].count() == 3  # an earlier reader keeps its set
    with pytest.raises(Exception, match="made to fail"):
        publish_bundle({"a": spark.range(9), "b": spark.range(9).select(F.raise_error(F.lit("made to fail")).alias("id"))}, root)
    assert sizes() == {"a": 5, "b": 5}
    for _ in range(2):
        publish_bundle(tables(7), root)
        assert sizes() == {"a": 7, "b": 7}


def test_csv_output_reads_back_in_its_encoding(spark, tmp_path):
    rows = spark.createDataFrame([("Ñuñoa, \"centro\"", 1.5), (None, 2.0)], "`región` string, beds double")
    for encoding in ("UTF-8", "ISO-8859-1"):
        path = write_table(rows, str(tmp_path / encoding), "csv", encoding=encoding)
        assert {tuple(r) for r in read_csv_set(spark, [path], rows.schema, encoding).collect()} == {("Ñuñoa, \"centro\"", 1.5), (None, 2.0)}
