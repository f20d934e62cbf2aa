"""Declared schemas and scans of the source tables.

Tables are read with an explicit schema so that a file with other types, or a
CSV export with its columns in another order, cannot silently change values.
"""

from __future__ import annotations

import csv
import functools
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardcast.functions.text import decoded

_POP_YEARS = range(2017, 2041)
_PREVIOUS_POP_YEARS = range(2017, 2036)


def _struct(spec: str) -> T.StructType:
    return T.StructType.fromDDL(spec)


SCHEMAS: dict[str, str] = {
    "census": "commune_code INT, region_name STRING, commune_name STRING, age INT, sex INT, "
    + ", ".join(f"pop_{y} BIGINT" for y in _POP_YEARS),
    "census_previous_edition": "commune_name STRING, region_name STRING, age INT, sex INT, "
    + ", ".join(f"pop_{y} BIGINT" for y in _PREVIOUS_POP_YEARS),
    "insured_rolls": "roll_line_id BIGINT, month_stamp INT, holder_type STRING, bracket STRING, sex STRING, "
    "age_band STRING, nationality STRING, region STRING, commune STRING, beneficiaries BIGINT",
    "tracers": "tracer STRING, contained_codes STRING, pathway_label STRING, statistic STRING, "
    "cases_per_100k STRING, cohort STRING, catchment_formal STRING, catchment STRING, take_on_share DOUBLE, "
    "inpatient_share DOUBLE, surgical_share DOUBLE, cathlab_share DOUBLE, day_surgery_share DOUBLE, "
    "surgical_specialty STRING, cathlab_hours DOUBLE, day_surgery_hours DOUBLE",
    "portfolio": "specialty STRING, patient_group INT, pathway STRING, dx_list STRING, attend_share DOUBLE, "
    "explanation STRING, kind STRING",
    "metric_overrides": "item STRING, uptake_inpatient DOUBLE, uptake_outpatient DOUBLE, "
    "per_user_inpatient DOUBLE, per_user_outpatient DOUBLE, note STRING",
    "holidays": "holiday_date DATE, holiday_name STRING",
    "hours_per_visit": "specialty STRING, hours_per_visit DOUBLE",
    "discharges": "discharge_id BIGINT, discharge_year INT, dx STRING, patient_id STRING, admit_date DATE, "
    "discharge_date DATE, los_days INT, had_surgery INT, activity_type INT, care_level STRING",
    "surgeries": "surgery_id BIGINT, surgery_year INT, dx STRING, dx2_text STRING, patient_id STRING, "
    "op_date STRING, surgery_type STRING, total_time STRING, specialty STRING, operation_name STRING",
    "visits": "visit_id BIGINT, patient_id STRING, visit_date DATE, visit_year INT, kind STRING, "
    "unit_desc STRING, professional STRING, coverage STRING, status STRING, recorded_at TIMESTAMP",
    "exams": "exam_id BIGINT, feed STRING, patient_id STRING, exam_year INT, item STRING, setting STRING, "
    "quantity DOUBLE",
    "emergency_visits": "er_visit_id BIGINT, patient_id STRING, visit_year INT, arrived_at TIMESTAMP, "
    "recorded_at TIMESTAMP, triage STRING, age INT, commune STRING",
}


def column_names(name: str) -> list[str]:
    """Column names of a source table, without needing a Spark session."""
    return [part.strip().split(" ")[0] for part in SCHEMAS[name].split(",")]


def schema_of(name: str) -> T.StructType:
    """The declared schema of a source table."""
    return _struct(SCHEMAS[name])


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of a source table: ``<root>/<name>.<fmt>`` (a file or a folder of parts)."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one source table by name with its declared schema.

    Parquet columns are matched by name, so only the declared columns are read
    and the scan prunes everything else.
    """
    path = table_path(root, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema_of(name)).parquet(path)
    if fmt == "csv":
        return read_csv_set(spark, [path], schema_of(name))
    raise ValueError(f"unsupported format {fmt!r}")


def csv_layouts(spark: SparkSession, paths: list[str], sep: str = ",", encoding: str = "UTF-8") -> dict[tuple[str, ...], list[str]]:
    """All files under ``paths`` by the column names in their first line, found in one scan."""
    meta = F.col("_metadata")
    lines = spark.read.text(paths).select(meta["file_path"].alias("file"), meta["file_block_start"].alias("start"), F.monotonically_increasing_id().alias("line"), decoded("value", encoding).alias("value"))
    headers = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    by_header = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for header, files in by_header.toLocalIterator():
        names = tuple(x.strip().removeprefix("\ufeff") for x in next(csv.reader([header], delimiter=sep)))
        layouts.setdefault(names, []).extend(map(unquote, files))
    return layouts


def read_csv_set(spark: SparkSession, paths: list[str], schema: T.StructType,
                 encoding: str = "UTF-8", sep: str = ",") -> DataFrame:
    """Read CSV exports whose column order may differ, matching columns by name.

    Every file that ``paths`` name is read, whatever its suffix; finding none is an
    error.  Files with the same header are one scan; names count without padding.
    Columns that a layout lacks are null, and so are values of another type.
    """
    frames = []
    for header, files in csv_layouts(spark, paths, sep, encoding).items():
        # Names that repeat or aren't asked for only hold a place.
        places = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
        raw = spark.read.schema(places).option("header", "true").option("encoding", encoding).option("sep", sep).csv(files)
        frames.append(raw.select(*(
            (F.col(f"c{header.index(f.name)}") if f.name in header else F.lit(None)).try_cast(f.dataType).alias(f.name) for f in schema.fields)))
    if not frames:
        raise FileNotFoundError(f"no CSV file with a header under {paths}")
    return functools.reduce(DataFrame.unionByName, frames)
