"""Case stage: tracer assumptions and population to cases by care pathway.

tracers -> yearly rate (incidence, prevalence / 5) or fixed count (supply-capped)
rate x cohort population -> expected cases per stratum and year
expected cases summed over each tracer's catchment -> x take-on share
taken (or fixed) cases x pathway shares -> cases per pathway; pathways overlap
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions import sql as S
from wardcast.functions.text import diagnosis_code, strip_ws
from wardcast.operators.reshape import split_items, year_grid
from wardcast.operators.windows import keep_positive_at_year, with_total
from wardcast.params import PlanningParams

AREA = "area_de_influencia"
INPATIENT = "hospitalizados"
SURGICAL = "quirurgicos"
CATHLAB = "hmd"
DAY_SURGERY = "cma"


def annual_rates(tracers: DataFrame, p: PlanningParams) -> DataFrame:
    """Per tracer: code, kind, parsed value, yearly rate or fixed count, shares.

    ``rate`` is value / 100,000, divided again by 5 for prevalence; text that is
    not a number gives a null value.  Supply-capped tracers carry the value as
    ``fixed_cases`` instead of a rate.
    """
    capped = f"coalesce(statistic = {S.quote(p.supply_capped_label)}, false)"
    return tracers.sparkSession.sql(
        f"""
        SELECT tracer_code, kind, value, statistic, cohort, catchment, take_on_share, inpatient_share,
               surgical_share, cathlab_share, day_surgery_share, surgical_specialty, cathlab_hours,
               day_surgery_hours, contained_codes,
               CASE WHEN kind = 'supply_capped' THEN CAST(NULL AS DOUBLE)
                    WHEN statistic = 'Prevalencia' THEN value / 100000 / 5
                    ELSE value / 100000 END AS rate,
               CASE WHEN kind = 'supply_capped' THEN value END AS fixed_cases
        FROM (
            SELECT {S.diagnosis_code('tracer')} AS tracer_code,
                   CASE WHEN {capped} THEN 'supply_capped' ELSE 'rate' END AS kind,
                   {S.coerce_number('cases_per_100k')} AS value, *
            FROM {{tracers}}
        ) parsed
        """,
        tracers=tracers,
    )


def tracer_code_set(tracers: DataFrame) -> DataFrame:
    """Each tracer's own code (is_own) and every contained code, as written."""
    t = tracers.select(diagnosis_code("tracer").alias("tracer_code"), "contained_codes")
    own = t.select("tracer_code", F.col("tracer_code").alias("code"), F.lit(True).alias("is_own"))
    contained = t.select(
        "tracer_code", F.explode(split_items("contained_codes")).alias("code"), F.lit(False).alias("is_own")
    )
    return own.unionByName(contained).groupBy("tracer_code", "code").agg(F.max("is_own").alias("is_own"))


def expected_cases(rates: DataFrame, projected: DataFrame) -> DataFrame:
    """Rate x census and insured population of the tracer's cohort, per stratum and year."""
    return rates.sparkSession.sql(
        """
        SELECT r.tracer_code, p.stratum, p.year, p.census_persons, p.insured_persons,
               r.rate * p.census_persons AS census_cases, r.rate * p.insured_persons AS insured_cases
        FROM {rates} r JOIN {projected} p ON r.cohort = p.cohort
        WHERE r.kind = 'rate' AND r.rate IS NOT NULL
        """,
        rates=rates, projected=projected,
    )


def _catchment_items() -> str:
    return f"explode(transform(split(catchment, ','), x -> {S.strip_ws('x')}))"


def catchment_cases(rates: DataFrame, expected: DataFrame, p: PlanningParams) -> DataFrame:
    """Insured cases summed over the catchment strata, before and after take-on.

    The catchment list is exploded on the small tracer side before the join.
    Each listing counts, so a stratum listed twice (or a region with one of its
    districts) counts people twice; unknown names match nothing.
    """
    return rates.sparkSession.sql(
        f"""
        SELECT g.tracer_code, CAST(g.year AS INT) AS year, coalesce(m.summed, 0D) AS catchment_cases,
               coalesce(m.summed, 0D) * g.take_on_share AS taken_cases
        FROM (
            SELECT r.tracer_code, r.take_on_share, y.year
            FROM {{rates}} r CROSS JOIN (SELECT explode(sequence({p.first_year}, {p.last_year})) AS year) y
            WHERE r.kind = 'rate'
        ) g
        LEFT JOIN (
            SELECT i.tracer_code, e.year, sum(coalesce(e.insured_cases, 0D)) AS summed
            FROM (SELECT tracer_code, {_catchment_items()} AS stratum FROM {{rates}} WHERE kind = 'rate') i
            JOIN {{expected}} e ON i.tracer_code = e.tracer_code AND i.stratum = e.stratum
            GROUP BY i.tracer_code, e.year
        ) m ON g.tracer_code = m.tracer_code AND g.year = m.year
        """,
        rates=rates, expected=expected,
    )


def supply_capped_cases(rates: DataFrame, p: PlanningParams) -> DataFrame:
    """Supply-capped tracers: the stated figure as a fixed count in every year."""
    return rates.sparkSession.sql(
        f"""
        SELECT tracer_code, {S.quote(p.supply_capped_label)} AS stratum, CAST(y.year AS INT) AS year, value AS cases
        FROM {{rates}} CROSS JOIN (SELECT explode(sequence({p.first_year}, {p.last_year})) AS year) y
        WHERE kind = 'supply_capped' AND value IS NOT NULL
        """,
        rates=rates,
    )


def _pathway_items(p: PlanningParams) -> str:
    """SQL array of (pathway, cases) structs over columns ``base`` and the shares."""
    def item(name, value):
        return f"named_struct('pathway', {S.quote(name)}, 'cases', CAST({value} AS DOUBLE))"

    hosp = "(base * inpatient_share)"
    surg = "(base * surgical_share)"
    items = [item(AREA, "base"), item(INPATIENT, hosp)]
    items += [item(level, f"{hosp} * {share!r}D") for level, share in p.care_levels]
    items.append(item(SURGICAL, surg))
    items += [item(sp, f"CASE WHEN {S.strip_ws('surgical_specialty')} = {S.quote(sp)} THEN {surg} END")
              for sp in p.surgical_subpathways]
    items += [item(CATHLAB, "base * cathlab_share"), item(DAY_SURGERY, "base * day_surgery_share")]
    return "array(" + ", ".join(items) + ")"


def pathway_cases(rates: DataFrame, catchment: DataFrame, capped: DataFrame, p: PlanningParams) -> DataFrame:
    """Cases per tracer, pathway and year; one pass over an array of pathway factors.

    A null share gives no rows for that pathway, a share of 0 gives zeros.
    Every pathway except the catchment total keeps a tracer's series only if
    its base-year value is above 0.
    """
    return rates.sparkSession.sql(
        f"""
        SELECT tracer_code, pathway, year, cases FROM (
            SELECT *, max(CASE WHEN year = {p.base_year} THEN cases END)
                      OVER (PARTITION BY tracer_code, pathway) AS at_base
            FROM (
                SELECT b.tracer_code, b.year, x.pathway, x.cases
                FROM (
                    SELECT tracer_code, year, taken_cases AS base FROM {{catchment}}
                    UNION ALL
                    SELECT tracer_code, year, cases AS base FROM {{capped}}
                ) b
                JOIN {{rates}} r ON b.tracer_code = r.tracer_code
                LATERAL VIEW inline({_pathway_items(p)}) x AS pathway, cases
            ) fanned
            WHERE cases IS NOT NULL
        ) flagged
        WHERE pathway = {S.quote(AREA)} OR coalesce(at_base > 0, false)
        """,
        rates=rates, catchment=catchment, capped=capped,
    )


def case_funnel(rates: DataFrame, census_cohort: DataFrame, expected: DataFrame, shares: DataFrame,
                catchment: DataFrame, p: PlanningParams) -> DataFrame:
    """Target-year audit row per tracer: population, cases, share, catchment, taken."""
    y, country = p.target_year, p.country_stratum
    nat = census_cohort.where((F.col("stratum") == country) & (F.col("year") == y)).select(
        "cohort", F.col("persons").alias("national_persons")
    )
    exp = expected.where((F.col("stratum") == country) & (F.col("year") == y)).select(
        "tracer_code", "census_cases", "insured_cases"
    )
    sh = shares.where(F.col("stratum") == country).select("cohort", F.col("pooled_share").alias("insured_share"))
    cat = catchment.where(F.col("year") == y).select("tracer_code", "catchment_cases", "taken_cases")
    j = (
        rates.select("tracer_code", "kind", "rate", "cohort", "fixed_cases")
        .join(nat, "cohort", "left")
        .join(sh, "cohort", "left")
        .join(exp, "tracer_code", "left")
        .join(cat, "tracer_code", "left")
    )
    live = (F.col("kind") == "rate") & F.col("rate").isNotNull()
    return j.select(
        "tracer_code",
        F.when(live, F.col("national_persons")).cast("bigint").alias("national_persons"),
        F.when(live, F.col("census_cases")).cast("double").alias("census_cases"),
        F.when(live, F.col("insured_share")).cast("double").alias("insured_share"),
        F.when(live, F.col("insured_cases")).cast("double").alias("insured_cases"),
        F.when(live, F.col("catchment_cases")).cast("double").alias("catchment_cases"),
        F.when(live, F.col("taken_cases"))
        .when(F.col("kind") == "supply_capped", F.col("fixed_cases"))
        .cast("double")
        .alias("taken_cases"),
    )


def outpatient_only_cases(pathways: DataFrame, p: PlanningParams) -> DataFrame:
    """Catchment cases minus inpatient cases per tracer and year, plus a yearly total."""
    pc = pathways.where(F.col("pathway").isin(AREA, INPATIENT))
    per = pc.groupBy("tracer_code", "year").agg(
        (
            F.coalesce(F.sum(F.when(F.col("pathway") == AREA, F.col("cases"))), F.lit(0.0))
            - F.coalesce(F.sum(F.when(F.col("pathway") == INPATIENT, F.col("cases"))), F.lit(0.0))
        ).alias("cases")
    )
    kept = keep_positive_at_year(per, ["tracer_code"], "cases", p.base_year)
    return with_total(kept.select("tracer_code", "year", "cases"), "tracer_code", "Total", ["year"], ["cases"])


def cases_by_specialty(pathways: DataFrame, rates: DataFrame, p: PlanningParams) -> DataFrame:
    """Surgical cases per surgical specialty and planning year, then a total row."""
    s = pathways.where((F.col("pathway") == SURGICAL) & F.col("year").isin(list(p.planning_years)))
    j = s.join(rates.select("tracer_code", strip_ws("surgical_specialty").alias("specialty")), "tracer_code", "left")
    per = j.groupBy("specialty", "year").agg(F.sum("cases").alias("cases"))
    total = s.groupBy("year").agg(F.sum("cases").alias("cases")).select(
        F.lit("Total").alias("specialty"), "year", "cases"
    )
    return per.select("specialty", "year", "cases").unionByName(total)


def pathway_cases_by_stratum(rates: DataFrame, expected: DataFrame, capped: DataFrame, p: PlanningParams) -> DataFrame:
    """Pathway cases per catchment stratum, before the sum over the catchment.

    Supply-capped tracers have one stratum, their label.  Except for the whole
    catchment's pathway, a series without cases in the base year is left out.
    """
    r = rates.where(F.col("kind") == "rate").select("tracer_code", "catchment", "take_on_share")
    items = r.select("tracer_code", "take_on_share",
                     F.explode(F.transform(F.split("catchment", ","), strip_ws)).alias("stratum"))
    per = (
        items.join(expected.select("tracer_code", "stratum", "year", "insured_cases"), ["tracer_code", "stratum"])
        .groupBy("tracer_code", "stratum", "year")
        .agg(F.sum(F.coalesce(F.col("insured_cases"), F.lit(0.0)) * F.col("take_on_share")).alias("base"))
    )
    base = per.unionByName(capped.select("tracer_code", "stratum", "year", F.col("cases").alias("base")))
    t = rates.select(
        "tracer_code", "inpatient_share", "surgical_share", "cathlab_share", "day_surgery_share",
        strip_ws("surgical_specialty").alias("spec"),
    )
    j = base.join(t, "tracer_code")
    b = F.col("base")
    hosp = b * F.col("inpatient_share")
    surg = b * F.col("surgical_share")

    def item(name, value):
        return F.struct(F.lit(name).alias("pathway"), value.cast("double").alias("cases"))

    arr = [item(AREA, b), item(INPATIENT, hosp)]
    arr += [item(level, hosp * F.lit(share)) for level, share in p.care_levels]
    arr.append(item(SURGICAL, surg))
    arr += [item(s, F.when(F.col("spec") == s, surg)) for s in p.surgical_subpathways]
    arr += [item(CATHLAB, b * F.col("cathlab_share")), item(DAY_SURGERY, b * F.col("day_surgery_share"))]
    long = j.select("tracer_code", "stratum", "year", F.inline(F.array(*arr))).where(F.col("cases").isNotNull())
    flowing = keep_positive_at_year(long.where(F.col("pathway") != AREA), ["tracer_code", "pathway", "stratum"], "cases", p.base_year)
    return long.where(F.col("pathway") == AREA).unionByName(flowing.select(*long.columns)).select("tracer_code", "pathway", "stratum", "year", "cases")
