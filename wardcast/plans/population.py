"""Population stage: census and insurer rolls to insured population by cohort.

census (wide, one column per year) -> long persons per commune, age, sex, year
insurer rolls -> normalised rows -> matched to census communes
both -> placed in every stratum (country, region, district, commune) they belong to
     -> summed per cohort (13 overlapping age/sex predicates)
     -> insured share per cohort and stratum (pooled ratio of sums)
     -> projected insured population = census projection x pooled share
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions import sql as S
from wardcast.functions.numbers import age_band_floor, year_from_period
from wardcast.functions.text import strip_ws, title_case
from wardcast.operators.reshape import unpivot_labels, unpivot_years
from wardcast.operators.windows import forward_fill
from wardcast.params import PlanningParams


class DuplicateStratumError(ValueError):
    """Two strata share a name, so their populations would overwrite each other."""


def clean_census(census: DataFrame, p: PlanningParams) -> DataFrame:
    """Wide census projection to persons by commune, age, sex and year.

    Drops the national total row (code 0), trims and title-cases commune names
    and labels ages 15 and above as adults.
    """
    rows = census.where(F.col("commune_code") != 0)
    long = unpivot_years(
        rows, ["commune_code", "region_name", "commune_name", "age", "sex"], "pop_", p.years, "persons"
    )
    return _label_persons(long)


def _label_persons(long: DataFrame) -> DataFrame:
    return long.select(
        "commune_code",
        F.col("region_name").alias("region"),
        title_case(strip_ws("commune_name")).alias("commune"),
        "age",
        F.when(F.col("age") >= 15, "Adulto").otherwise("Infantil").alias("age_group"),
        "sex",
        "year",
        F.col("persons").cast("bigint").alias("persons"),
    )


def census_from_sheets(rows: DataFrame, p: PlanningParams) -> DataFrame:
    """The clean census from exported sheets, each titled with its region.

    A commune's code and name stand only in its first row, and persons in one
    column per sex and year.  ``rows`` come from :func:`read_sheets`.
    """
    code, name, age = (F.col("cells")[label] for label in p.sheet_labels)
    named = rows.select("sheet", "line", F.col("title").alias("region_name"), code.try_cast("int").alias("commune_code"),
                        name.alias("commune_name"), age.try_cast("int").alias("age"), "cells")
    filled = forward_fill(named, ["sheet"], "line", ["commune_code", "commune_name"]).where("commune_code <> 0")
    ids = ["region_name", "commune_code", "commune_name", "age"]
    sexes = dict(p.sheet_sexes)
    long = unpivot_labels(filled, ids, "cells", f"({'|'.join(sexes)}) ([0-9]{{4}})", ["sex", "year"], "persons")
    sex = F.coalesce(*(F.when(F.col("sex") == label, F.lit(number)) for label, number in sexes.items()))
    return _label_persons(long.withColumns({"sex": sex, "year": F.col("year").cast("int")}).where(F.col("year").isin(p.years)))


def census_communes(census: DataFrame) -> DataFrame:
    """One row per census commune: code, region, title name and match key."""
    return (
        census.where(F.col("commune_code") != 0)
        .groupBy("commune_code")
        .agg(
            F.max("region_name").alias("region"),
            F.min(title_case(strip_ws("commune_name"))).alias("commune"),
            F.min(F.upper(strip_ws("commune_name"))).alias("commune_key"),
        )
    )


def assign_strata(census: DataFrame, p: PlanningParams) -> DataFrame:
    """Every planning stratum of each commune: country, region, district, commune.

    Every commune is in the country and in its region; communes of the capital
    region are also in a district ((code - base) mod 7), and those of the
    commune-level district are also a stratum of their own.
    """
    districts = ", ".join(S.quote(d) for d in p.districts)
    capital = S.quote(p.capital_region)
    return census.sparkSession.sql(
        f"""
        SELECT commune_code, s.stratum, s.level FROM (
            SELECT *, element_at(array({districts}),
                       CAST(pmod(commune_code - {p.district_base_code}, {len(p.districts)}) + 1 AS INT)) AS district
            FROM (
                SELECT commune_code, max(region_name) AS region,
                       min({S.title_case(S.strip_ws('commune_name'))}) AS commune
                FROM {{census}} WHERE commune_code <> 0 GROUP BY commune_code
            ) communes
        ) placed
        LATERAL VIEW inline(filter(array(
            named_struct('stratum', {S.quote(p.country_stratum)}, 'level', 'country'),
            CASE WHEN region IS NOT NULL THEN named_struct('stratum', region, 'level', 'region') END,
            CASE WHEN region = {capital} THEN named_struct('stratum', district, 'level', 'district') END,
            CASE WHEN region = {capital} AND district = {S.quote(p.commune_strata_district)}
                 THEN named_struct('stratum', commune, 'level', 'commune') END
        ), x -> x IS NOT NULL)) s AS stratum, level
        """,
        census=census,
    )


def duplicate_strata(strata: DataFrame) -> DataFrame:
    """Stratum names used at two levels, or by two communes at commune level."""
    return (
        strata.groupBy("stratum")
        .agg(
            F.count_distinct("level").alias("levels"),
            F.count_distinct(F.when(F.col("level") == "commune", F.col("commune_code"))).alias("communes"),
        )
        .where((F.col("levels") > 1) | (F.col("communes") > 1))
    )


def check_distinct_strata(strata: DataFrame) -> None:
    """Raise :class:`DuplicateStratumError` when a stratum name is ambiguous."""
    dups = sorted(r["stratum"] for r in duplicate_strata(strata).toLocalIterator())
    if dups:
        raise DuplicateStratumError(f"{len(dups)} stratum names are not distinct: {dups}")


def _cohort_columns(p: PlanningParams) -> str:
    return ", ".join(f"`{c.name}`" for c in p.cohorts)


def census_by_cohort(census: DataFrame, strata: DataFrame, p: PlanningParams) -> DataFrame:
    """Census persons for every cohort, stratum and year; empty cells are 0.

    Rows are first reduced to one row per commune and year holding all cohort
    sums (one conditional sum per cohort in a single aggregate), and only then
    joined to the strata bridge; the cohort columns are unpivoted at the end.
    Communes without a stratum, such as the national total row, don't count.
    """
    stack = ", ".join(f"{y}, pop_{y}" for y in p.years)
    sums = ", ".join(f"sum(CASE WHEN {c.census} THEN persons END) AS `{c.name}`" for c in p.cohorts)
    totals = ", ".join(f"sum(`{c.name}`) AS `{c.name}`" for c in p.cohorts)
    return census.sparkSession.sql(
        f"""
        SELECT cohort, stratum, CAST(year AS INT) AS year, CAST(coalesce(persons, 0) AS BIGINT) AS persons
        FROM (
            SELECT s.stratum, per_commune.year, {totals}
            FROM (
                SELECT commune_code, year, {sums}
                FROM (
                    SELECT commune_code, age, sex, stack({len(p.years)}, {stack}) AS (year, persons)
                    FROM {{census}}
                ) long_rows
                GROUP BY commune_code, year
            ) per_commune
            JOIN {{strata}} s ON per_commune.commune_code = s.commune_code
            GROUP BY s.stratum, per_commune.year
        ) per_stratum
        UNPIVOT INCLUDE NULLS (persons FOR cohort IN ({_cohort_columns(p)}))
        """,
        census=census, strata=strata,
    )


def clean_insured(rolls: DataFrame) -> DataFrame:
    """Normalise insurer roll rows; rows with a null or unknown region are dropped."""
    region = F.upper(strip_ws("region"))
    kept = rolls.where(F.col("region").isNotNull() & (region != F.lit("DESCONOCIDA")))
    return kept.select(
        "roll_line_id",
        year_from_period("month_stamp").alias("year"),
        region.alias("region"),
        title_case(strip_ws("commune")).alias("commune"),
        F.upper(strip_ws("sex")).alias("sex"),
        age_band_floor("age_band").alias("age_floor"),
        "holder_type",
        "bracket",
        "nationality",
        "beneficiaries",
    )


def insured_by_cohort(rolls: DataFrame, census: DataFrame, strata: DataFrame, p: PlanningParams) -> DataFrame:
    """Insured persons by cohort, stratum and year; cells with no rows are absent.

    Roll lines are aggregated to (commune, year, band, sex) before they are
    matched to census communes (trimmed, case-insensitive; unmatched lines
    drop out) and placed in strata, so the joins carry one row per
    combination rather than one per roll line.
    """
    sums = ", ".join(
        f"sum(CASE WHEN coalesce({c.insured}, false) THEN persons END) AS `{c.name}`" for c in p.cohorts
    )
    totals = ", ".join(f"sum(`{c.name}`) AS `{c.name}`" for c in p.cohorts)
    return rolls.sparkSession.sql(
        f"""
        SELECT cohort, stratum, CAST(year AS INT) AS year, CAST(persons AS BIGINT) AS persons
        FROM (
            SELECT s.stratum, per_commune.year, {totals}
            FROM (
                SELECT c.commune_code, pre.year, {sums}
                FROM (
                    SELECT commune_key, year, band, sex, sum(beneficiaries) AS persons
                    FROM (
                        SELECT upper({S.strip_ws('commune')}) AS commune_key,
                               {S.year_from_period('month_stamp')} AS year,
                               {S.age_band_floor('age_band')} AS band,
                               CASE upper({S.strip_ws('sex')}) WHEN 'HOMBRE' THEN 'M' WHEN 'MUJER' THEN 'F' END AS sex,
                               beneficiaries
                        FROM {{rolls}}
                        WHERE region IS NOT NULL AND upper({S.strip_ws('region')}) <> 'DESCONOCIDA'
                    ) lines
                    GROUP BY commune_key, year, band, sex
                ) pre
                JOIN (
                    SELECT commune_code, min(upper({S.strip_ws('commune_name')})) AS commune_key
                    FROM {{census}} WHERE commune_code <> 0 GROUP BY commune_code
                ) c ON pre.commune_key = c.commune_key
                GROUP BY c.commune_code, pre.year
            ) per_commune
            JOIN {{strata}} s ON per_commune.commune_code = s.commune_code
            GROUP BY s.stratum, per_commune.year
        ) per_stratum
        UNPIVOT EXCLUDE NULLS (persons FOR cohort IN ({_cohort_columns(p)}))
        """,
        rolls=rolls, census=census, strata=strata,
    )


def insured_share(census_cohort: DataFrame, insured_cohort: DataFrame, p: PlanningParams) -> DataFrame:
    """Insured / census per cohort and stratum, yearly and pooled, with borrowing.

    The pooled share is a ratio of sums over the share years: a year with no
    insured rows adds 0 to the numerator while its census still counts.
    Cohorts marked ``borrows`` take all shares of the donor cohort in the same
    stratum (a window over the stratum, no second pass).
    """
    yrs = list(p.share_years)
    ratio = "try_divide(CAST(insured AS DOUBLE), CAST(nullif(persons, 0) AS DOUBLE))"
    yearly = ", ".join(f"max(CASE WHEN year = {y} THEN {ratio} END) AS share_{y}" for y in yrs)
    cols = [f"share_{y}" for y in yrs] + ["pooled_share"]
    borrowers = S.in_list([c.name for c in p.cohorts if c.borrows]) or "''"
    donor = S.quote(p.share_donor)
    picked = ", ".join(
        f"CASE WHEN cohort IN ({borrowers}) THEN max(CASE WHEN cohort = {donor} THEN {c} END) "
        f"OVER (PARTITION BY stratum) ELSE {c} END AS {c}"
        for c in cols
    )
    return census_cohort.sparkSession.sql(
        f"""
        SELECT cohort, stratum, {picked} FROM (
            SELECT cohort, stratum, {yearly},
                   try_divide(CAST(sum(coalesce(insured, 0)) AS DOUBLE),
                              CAST(nullif(sum(persons), 0) AS DOUBLE)) AS pooled_share
            FROM (
                SELECT c.cohort, c.stratum, c.year, c.persons, i.persons AS insured
                FROM {{cbc}} c LEFT JOIN {{ibc}} i
                  ON c.cohort = i.cohort AND c.stratum = i.stratum AND c.year = i.year
                WHERE c.year IN ({S.in_list(yrs)})
            ) joined
            GROUP BY cohort, stratum
        ) shares
        """,
        cbc=census_cohort, ibc=insured_cohort,
    )


def project_insured(census_cohort: DataFrame, shares: DataFrame) -> DataFrame:
    """Projected insured persons: census projection x pooled share (not rounded)."""
    j = census_cohort.join(shares.select("cohort", "stratum", "pooled_share"), ["cohort", "stratum"], "left")
    return j.select(
        "cohort", "stratum", "year",
        F.col("persons").alias("census_persons"),
        "pooled_share",
        (F.col("persons") * F.col("pooled_share")).alias("insured_persons"),
    )


def _places(census: DataFrame) -> DataFrame:
    """An edition of the census whose communes are known by region and name alone."""
    key = F.upper(strip_ws("commune_name"))
    return census.withColumn("commune_key", key).withColumn("commune_code", F.concat_ws("/", "region_name", key))


def compare_census_editions(previous: DataFrame, census_cohort: DataFrame, insured_cohort: DataFrame, communes: DataFrame,
                            strata: DataFrame, p: PlanningParams) -> DataFrame:
    """Projected insured persons on the previous and the current census edition, and the relative change.

    Covers the years of both editions.  The previous one has no commune codes: its
    rows count in the country, in the region they name, and in the district and
    commune strata of the current commune of the same name (``communes``).  One
    share, insured persons over those of the previous edition, serves both.
    """
    years = [y for y in p.years if f"pop_{y}" in previous.columns]
    places = _places(previous)
    named = places.select("commune_code", "commune_key", "region_name").distinct()
    wide = named.select("commune_code", F.explode(F.array(F.lit(p.country_stratum), "region_name")).alias("stratum"))
    local = strata.where(F.col("level").isin("district", "commune")).join(communes.select(F.col("commune_code"), "commune_key"), "commune_code")
    near = named.select("commune_code", "commune_key").join(local.select("commune_key", "stratum"), "commune_key").select("commune_code", "stratum")
    bridge = wide.unionByName(near).where("stratum is not null").distinct()
    key = ["cohort", "stratum", "year"]
    counted = census_by_cohort(places, bridge, replace(p, first_year=years[0], last_year=years[-1])).withColumnRenamed("persons", "counted")
    both = census_cohort.where(F.col("year").between(years[0], years[-1])).join(counted, key, "left").select(
        *key, F.coalesce("counted", F.lit(0).cast("bigint")).alias("previous_persons"), F.col("persons").alias("current_persons"))
    shares = insured_share(both.select(*key, F.col("previous_persons").alias("persons")), insured_cohort, p)
    rows = both.join(shares.select("cohort", "stratum", F.col("pooled_share").alias("share")), ["cohort", "stratum"], "left")
    insured = rows.withColumn("previous_insured", F.col("previous_persons") * F.col("share")).withColumn("current_insured", F.col("current_persons") * F.col("share"))
    return insured.select(*key, "previous_persons", "current_persons", "share", "previous_insured", "current_insured",
                          (F.try_divide("current_insured", "previous_insured") - 1).alias("change"))


def communes_of_one_edition(previous: DataFrame, communes: DataFrame) -> DataFrame:
    """Communes, by upper-case name, that only the ``previous`` or only the ``current`` census edition has."""
    old = _places(previous).select("commune_key").distinct().withColumn("edition", F.lit("previous"))
    new = communes.select("commune_key").distinct().withColumn("edition", F.lit("current"))
    return old.join(new, "commune_key", "left_anti").unionByName(new.join(old, "commune_key", "left_anti"))


def count_insured_attributes(rolls: DataFrame) -> DataFrame:
    """Row counts and beneficiary sums per attribute combination, as stored."""
    keys = ["month_stamp", "holder_type", "bracket", "sex", "age_band", "nationality", "region", "commune"]
    return rolls.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("beneficiaries").cast("bigint").alias("beneficiaries")
    )


def prepare_population_sources(census: DataFrame, rolls: DataFrame, p: PlanningParams) -> dict[str, DataFrame]:
    """Raw census and insurer rolls to one long population table by source.

    Returns ``population`` (the combined table), ``clean_census``,
    ``clean_insured`` and ``dropped`` (insurer rows dropped per reason).
    """
    cc = clean_census(census, p)
    census_part = cc.groupBy(
        F.lit("census").alias("source"), "commune", "age",
        F.when(F.col("sex") == 1, "M").when(F.col("sex") == 2, "F").alias("sex"), "year",
    ).agg(F.sum("persons").alias("persons"))

    ci = clean_insured(rolls)
    communes = census_communes(census).select(F.col("commune").alias("census_commune"), "commune_key")
    matched = ci.join(communes, F.upper(ci["commune"]) == communes["commune_key"])
    insured_part = matched.groupBy(
        F.lit("insured").alias("source"), F.col("census_commune").alias("commune"),
        F.col("age_floor").alias("age"),
        F.when(F.col("sex") == "HOMBRE", "M").when(F.col("sex") == "MUJER", "F").alias("sex"), "year",
    ).agg(F.sum("beneficiaries").alias("persons"))

    population = census_part.unionByName(insured_part).select(
        "source", "commune", F.col("age").cast("int"), "sex", F.col("year").cast("int"),
        F.col("persons").cast("bigint"),
    )

    region = F.upper(strip_ws("region"))
    bad_region = F.col("region").isNull() | (region == F.lit("DESCONOCIDA"))
    tagged = rolls.join(communes, F.upper(strip_ws(rolls["commune"])) == communes["commune_key"], "left")
    dropped = (
        tagged.select(
            F.when(bad_region, "unknown_region")
            .when(F.col("commune_key").isNull(), "unknown_commune")
            .alias("reason"),
            "beneficiaries",
        )
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("beneficiaries").alias("beneficiaries"))
    )
    return {"population": population, "clean_census": cc, "clean_insured": ci, "dropped": dropped}
