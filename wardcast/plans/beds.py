"""Bed stage: discharge history and inpatient cases to beds.

discharges -> diagnosis codes regrouped onto tracers (contained-code rules)
           -> per tracer group: discharges, patients, bed-days, per patient, mean stay
inpatient cases x discharges per patient x mean stay / 365.25 x 1.25 -> beds
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.numbers import distinct_with_null
from wardcast.functions.text import strip_ws
from wardcast.operators.reshape import pivot_years
from wardcast.params import PlanningParams
from wardcast.plans.cases import INPATIENT


def clean_stays(discharges: DataFrame) -> DataFrame:
    """Inpatient stays: discharge minus admission in days, exactly 0 counted as 1."""
    d = discharges.where(F.col("activity_type") == 1)
    days = F.datediff("discharge_date", "admit_date")
    return d.select(
        "discharge_id", "patient_id", F.year("discharge_date").alias("year"),
        F.when(days == 0, 1).otherwise(days).cast("int").alias("stay_days"),
    )


def code_rules(code_set: DataFrame) -> DataFrame:
    """One rule per contained code (upper-cased): the smallest tracer containing it."""
    return (
        code_set.where(~F.col("is_own"))
        .groupBy(F.upper("code").alias("src"))
        .agg(F.min("tracer_code").alias("dst"))
    )


def resolve_rules(rules: DataFrame) -> DataFrame:
    """Follow rules to their end for every rule source code.

    A recursive query walks each chain, carrying the codes already visited; a
    step that would return to a visited code is not taken, so cycles stop at
    the last new code.  Returns ``(code, group_code, steps_taken)``.
    """
    # No chain is longer than the number of rules.
    return rules.sparkSession.sql(
        """
        WITH RECURSIVE walk(code, cur, steps, seen) MAX RECURSION LEVEL {longest} AS (
            SELECT src, src, 0, array(src) FROM {rules}
            UNION ALL
            SELECT w.code, r.dst, w.steps + 1, array_append(w.seen, upper(r.dst))
            FROM walk w JOIN {rules} r ON upper(w.cur) = r.src
            WHERE NOT array_contains(w.seen, upper(r.dst))
        )
        SELECT code, max_by(cur, steps) AS group_code, max(steps) AS steps_taken
        FROM walk GROUP BY code
        """,
        rules=rules, longest=rules.count() + 2,
    )


def tracer_groups(code_set: DataFrame) -> DataFrame:
    """Lookup from every code the tracers mention to the tracer group it ends in.

    ``(code, group_code, steps_taken, is_tracer)`` with codes upper-cased; a code
    without a rule maps to itself.  The table is bounded by the assumptions,
    not by the history.
    """
    closure = resolve_rules(code_rules(code_set))
    own = code_set.where(F.col("is_own")).select(F.upper("code").alias("own")).distinct()
    codes = code_set.select(F.upper("code").alias("code")).distinct()
    mapped = codes.join(closure, "code", "left").select(
        "code",
        F.coalesce("group_code", "code").alias("group_code"),
        F.coalesce("steps_taken", F.lit(0)).cast("int").alias("steps_taken"),
    )
    return mapped.join(own, F.upper(mapped["group_code"]) == own["own"], "left").select(
        "code", "group_code", "steps_taken", F.col("own").isNotNull().alias("is_tracer")
    )


def regroup_codes(codes: DataFrame, groups: DataFrame, own_codes: DataFrame) -> DataFrame:
    """Attach ``group_code``, ``steps_taken`` and ``is_tracer`` to a table of codes."""
    g = groups.select("code", F.col("group_code").alias("_g"), F.col("steps_taken").alias("_s"))
    own = own_codes.select(F.upper("code").alias("_own")).distinct()
    j = codes.join(g, "code", "left")
    j = j.select(
        *[c for c in codes.columns],
        F.coalesce("_g", "code").alias("group_code"),
        F.coalesce("_s", F.lit(0)).cast("int").alias("steps_taken"),
    )
    return j.join(own, F.upper(j["group_code"]) == own["_own"], "left").select(
        *codes.columns, "group_code", "steps_taken", F.col("_own").isNotNull().alias("is_tracer")
    )


def regroup_diagnoses(discharges: DataFrame, groups: DataFrame, code_set: DataFrame) -> DataFrame:
    """Distinct discharge codes (trimmed, upper-cased) and the tracer group each ends in."""
    codes = discharges.where(F.col("dx").isNotNull()).select(F.upper(strip_ws("dx")).alias("code")).distinct()
    own = code_set.where(F.col("is_own")).select("code")
    return regroup_codes(codes, groups, own)


def tracer_discharges(discharges: DataFrame, groups: DataFrame) -> DataFrame:
    """Discharges whose regrouped code is a tracer, tagged with ``group_code``."""
    g = groups.where(F.col("is_tracer")).select(F.col("code").alias("_code"), "group_code")
    d = discharges.where(F.col("dx").isNotNull())
    return d.join(g, F.upper(strip_ws(d["dx"])) == g["_code"]).drop("_code")


def _metrics(discharges_col="discharges", patients_col="patients", bed_days_col="bed_days"):
    return [
        F.try_divide(F.col(discharges_col).cast("double"), F.col(patients_col).cast("double")).alias("per_patient"),
        F.try_divide(F.col(bed_days_col).cast("double"), F.col(discharges_col).cast("double")).alias("mean_stay"),
    ]


def _counts():
    return [
        F.count(F.lit(1)).alias("discharges"),
        distinct_with_null("patient_id").cast("bigint").alias("patients"),
        F.sum("los_days").cast("bigint").alias("bed_days"),
    ]


def discharge_metrics(tagged: DataFrame) -> DataFrame:
    """Per tracer group and year: discharges, patients, bed-days and two ratios."""
    agg = tagged.groupBy("group_code", F.col("discharge_year").alias("year")).agg(*_counts())
    return agg.select("group_code", "year", "discharges", "patients", "bed_days", *_metrics())


def history_period_metrics(tagged: DataFrame, discharges: DataFrame) -> DataFrame:
    """Discharge metrics per tracer group for every range of the years in ``discharges``.

    A patient counts once in a range, in the first of its years there.  So patients
    are counted by year and by the year they were seen before, in one pass over
    the history; a range takes those whose earlier year lies before it.  What is
    spread over the ranges no longer grows with the history.
    """
    seen = tagged.groupBy("group_code", "patient_id", "discharge_year").agg(F.count("*").alias("discharges"), F.sum("los_days").alias("bed_days"))
    before = F.lag("discharge_year").over(Window.partitionBy("group_code", "patient_id").orderBy("discharge_year"))
    counts = seen.withColumn("before", before).groupBy("group_code", "discharge_year", "before").agg(
        F.count("*").alias("patients"), F.sum("discharges").alias("discharges"), F.sum("bed_days").alias("bed_days"))
    years = discharges.agg(F.collect_set("discharge_year")).scalar()
    ranges = counts.withColumn("years", years).withColumn("first_year", F.explode(F.filter("years", lambda y: y <= F.col("discharge_year"))))
    ranges = ranges.withColumn("last_year", F.explode(F.filter("years", lambda y: y >= F.col("discharge_year"))))
    new = F.col("before").isNull() | (F.col("before") < F.col("first_year"))
    totals = ranges.groupBy("group_code", "first_year", "last_year").agg(
        F.sum("discharges").alias("discharges"), F.sum(F.when(new, F.col("patients")).otherwise(0)).alias("patients"), F.sum("bed_days").cast("bigint").alias("bed_days"))
    return totals.select("*", *_metrics())


def occupied_beds(discharges: DataFrame) -> DataFrame:
    """Beds occupied on each date, per care level and in all (``Total``), for whole calendar years.

    A stay takes a bed from its admission to the day before its discharge, at least
    for one date.  Only arrivals and departures per date are counted from the
    history; their running sum gives the beds.
    """
    stays = discharges.where("activity_type = 1 and discharge_date >= admit_date").select("discharge_id", "admit_date", "discharge_date", "care_level").distinct()
    leaves = F.greatest("discharge_date", F.date_add("admit_date", 1))
    moves = F.inline(F.array(F.struct(F.col("admit_date").alias("date"), F.lit(1).alias("change")), F.struct(leaves.alias("date"), F.lit(-1).alias("change"))))
    levels = stays.withColumn("care_level", F.explode(F.array("care_level", F.lit("Total"))))
    changes = levels.select("care_level", moves).groupBy("care_level", "date").agg(F.sum("change").alias("change"))
    last = F.last_day(F.make_date(F.year(F.max("date")), F.lit(12), F.lit(1)))
    years = changes.groupBy("care_level").agg(F.sequence(F.trunc(F.min("date"), "year"), last).alias("dates"))
    dates = years.select("care_level", F.explode("dates").alias("date"))
    so_far = Window.partitionBy("care_level").orderBy("date")
    return dates.join(changes, ["care_level", "date"], "left").select("date", "care_level", F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("beds"))


def bed_occupancy(occupied: DataFrame) -> DataFrame:
    """Bed-days, mean, 95th percentile and peak of :func:`occupied_beds` per year and care level."""
    years = occupied.groupBy(F.year("date").alias("year"), "care_level").agg(
        F.sum("beds").alias("bed_days"), F.avg("beds").alias("mean_beds"), F.percentile("beds", 0.95).alias("p95_beds"),
        F.max("beds").alias("peak_beds"), F.min_by("date", F.struct(-F.col("beds"), "date")).alias("peak_date"))
    return years.where("peak_beds > 0").withColumn("factor", F.col("p95_beds") / F.col("mean_beds"))


def readmissions(discharges: DataFrame, groups: DataFrame, days: int = 30, span: int = 360) -> DataFrame:
    """Stays per tracer group and year, and those followed by another stay of the patient within ``days`` days.

    Admissions are looked up per patient and stretch of ``span`` days, once for each
    day, so that an id which many people share isn't one ever-growing group.  An
    admission counts in its own stretch and in the one that ends shortly before it.
    """
    stays = discharges.where("activity_type = 1 and patient_id is not null and discharge_date >= admit_date").select(
        "discharge_id", "patient_id", "dx", "admit_date", "discharge_date").distinct()

    def stretch(day):
        return F.floor(day / span)

    admitted, left = F.unix_date("admit_date"), F.unix_date("discharge_date")
    own = groups.where("is_tracer").select("code", "group_code")
    ends = stays.join(own, F.upper(strip_ws(stays["dx"])) == own["code"]).groupBy("patient_id", left.alias("day"), "group_code", F.year("discharge_date").alias("year")).agg(F.count("*").alias("stays"))
    ends = ends.withColumn("stretch", stretch(F.col("day"))).withColumn("admission", F.lit(None).cast("int"))
    starts = stays.select("patient_id", admitted.alias("day")).distinct().withColumn("admission", F.col("day"))
    starts = starts.withColumn("stretch", F.explode(F.array_distinct(F.array(stretch(F.col("day")), stretch(F.col("day") - days)))))
    later = Window.partitionBy("patient_id", "stretch").orderBy("day").rangeBetween(1, days)
    both = ends.unionByName(starts, allowMissingColumns=True).withColumn("next", F.min("admission").over(later)).where("stays is not null")
    counts = both.groupBy("group_code", "year").agg(F.sum("stays").alias("stays"), F.sum(F.when(F.col("next").isNotNull(), F.col("stays")).otherwise(0)).alias("readmitted"))
    return counts.select("*", (F.col("readmitted") / F.col("stays")).alias("share"))


def discharge_period_summary(tagged: DataFrame, p: PlanningParams) -> DataFrame:
    """Yearly counts (zero-filled) beside the five metrics pooled over the period.

    One aggregate with two grouping sets (group and year; group alone), so
    period patients are recounted as distinct over the whole period rather
    than summed.  A second, small aggregate per group lays the yearly cells and
    the total side by side, and ``inline`` turns them back into rows, which
    fills years without discharges with zeros in the same pass.
    """
    years = list(p.history_years)
    d = tagged.where(F.col("discharge_year").isin(years))
    agg = d.groupingSets(
        [["group_code", "discharge_year"], ["group_code"]], "group_code", "discharge_year"
    ).agg(*_counts(), F.grouping_id().alias("_gid"))
    counts = F.struct("discharges", "patients", "bed_days")
    wide = agg.groupBy("group_code").agg(
        *[F.max(F.when((F.col("_gid") == 0) & (F.col("discharge_year") == y), counts)).alias(f"y{y}") for y in years],
        F.max(F.when(F.col("_gid") == 1, counts)).alias("tot"),
    )

    def cell(period, src, metrics):
        zero = F.lit(0).cast("bigint")
        vals = [
            (F.col(f"{src}.{c}").cast("bigint") if metrics else F.coalesce(F.col(f"{src}.{c}").cast("bigint"), zero)).alias(c)
            for c in ("discharges", "patients", "bed_days")
        ]
        if metrics:
            ratios = [
                F.try_divide(F.col(f"{src}.discharges").cast("double"), F.col(f"{src}.patients").cast("double")),
                F.try_divide(F.col(f"{src}.bed_days").cast("double"), F.col(f"{src}.discharges").cast("double")),
            ]
        else:
            ratios = [F.lit(None).cast("double"), F.lit(None).cast("double")]
        return F.struct(F.lit(period).alias("period"), *vals,
                        ratios[0].alias("per_patient"), ratios[1].alias("mean_stay"))

    cells = [cell(str(y), f"y{y}", False) for y in years] + [cell("total", "tot", True)]
    return wide.select("group_code", F.inline(F.array(*cells)))


def tracer_coverage(discharges: DataFrame, code_set: DataFrame) -> DataFrame:
    """Per year, percent of discharges (and of surgical ones) that tracers cover."""
    codes = code_set.select(F.upper("code").alias("_key")).distinct()
    d = discharges.select("discharge_year", "had_surgery", "dx", F.upper(strip_ws("dx")).alias("key"))
    j = d.join(codes, d["key"] == codes["_key"], "left")
    has_dx = F.col("dx").isNotNull()
    covered = has_dx & F.col("_key").isNotNull()
    surgical = F.col("had_surgery") == 1
    agg = j.groupBy(F.col("discharge_year").alias("year")).agg(
        F.count_if(has_dx).alias("rows"),
        F.count_if(covered).alias("covered"),
        F.count_if(has_dx & surgical).alias("s_rows"),
        F.count_if(covered & surgical).alias("s_covered"),
    )

    def pct(num, den):
        return F.when(F.col(num) > 0, F.bround(F.lit(100.0) * F.col(num) / F.col(den), 2))

    return agg.select("year", pct("covered", "rows").alias("pct_all"), pct("s_covered", "s_rows").alias("pct_surgical"))


def bed_demand(pathways: DataFrame, summary: DataFrame, p: PlanningParams) -> DataFrame:
    """Projected discharges, bed-days and beds per tracer and planning year."""
    cases = pathways.where((F.col("pathway") == INPATIENT) & F.col("year").isin(list(p.planning_years)))
    tot = summary.where(F.col("period") == "total").select(
        F.col("group_code").alias("tracer_code"), "per_patient", "mean_stay"
    )
    j = cases.select("tracer_code", "year", "cases").join(tot, "tracer_code", "left")
    discharges = F.col("cases") * F.col("per_patient")
    bed_days = discharges * F.col("mean_stay")
    return j.select(
        "tracer_code", "year", "cases", "per_patient", "mean_stay",
        discharges.alias("discharges"), bed_days.alias("bed_days"),
        (bed_days / F.lit(p.days_per_year) * F.lit(p.occupancy_gross_up)).alias("beds"),
    )


def bed_mix(demand: DataFrame, p: PlanningParams) -> DataFrame:
    """Target-year beds split by care level; each part and the total rounded alone."""
    levels = F.array(*[
        F.struct(F.lit(name).alias("care_level"), F.lit(float(factor)).alias("factor"))
        for name, factor in list(p.care_levels) + [("total", 1.0)]
    ])
    total = demand.where(F.col("year") == p.target_year).agg(F.sum("beds").alias("total_beds"))
    j = total.select("total_beds", F.inline(levels))
    beds = F.col("total_beds") * F.col("factor")
    return j.select("care_level", beds.alias("beds"), F.bround(beds, 0).cast("bigint").alias("rounded"))


def beds_year_matrix(demand: DataFrame, p: PlanningParams) -> DataFrame:
    """One row per tracer, one rounded beds column per planning year."""
    rounded = demand.select("tracer_code", "year", F.bround("beds", 2).alias("beds"))
    return pivot_years(rounded, ["tracer_code"], "beds", list(p.planning_years), "beds_")


def bed_audit(demand: DataFrame, funnel: DataFrame, p: PlanningParams) -> DataFrame:
    """Target-year audit: the case funnel beside the bed factors of each tracer."""
    d = demand.where(F.col("year") == p.target_year).drop("year")
    return funnel.join(d.withColumnRenamed("cases", "inpatient_cases"), "tracer_code", "right")


def deduplicate_discharges(discharges: DataFrame) -> DataFrame:
    """Distinct full discharge rows with the number of copies of each."""
    cols = discharges.columns
    return discharges.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def compare_bed_plans(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Cases and beds of two plans side by side; null where a plan lacks the tracer and year."""
    key = ["tracer_code", "year"]
    old = previous.select(*key, F.col("cases").alias("previous_cases"), F.col("beds").alias("previous_beds"))
    both = old.join(current.select(*key, "cases", "beds"), key, "full")
    return both.select(*key, "previous_cases", "cases", "previous_beds", "beds", (F.try_divide("beds", "previous_beds") - 1).alias("change"))
