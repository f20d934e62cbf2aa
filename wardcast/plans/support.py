"""Support services: exam history and projected drivers to exam volumes.

The five feeds (lab, pharmacy, imaging, pathology, transfusion) share one
table.  Exam rows are reduced once to distinct (feed, item, setting, year,
patient) users; uptake, intensity and overlap all derive from that, joined
to the setting base populations on (setting, year, patient) -- both sides
aggregated first, with the patient in the key so no single task receives a
hot item or a frequent patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.numbers import distinct_with_null
from wardcast.operators.stats import describe
from wardcast.params import PlanningParams
from wardcast.plans.cases import INPATIENT

INPATIENT_SETTING = "inpatient"
OUTPATIENT_SETTING = "outpatient"
EMERGENCY_SETTING = "emergency"

# Raw setting codes of each feed and the care setting they stand for.
SETTING_CODES: tuple[tuple[str, str, str], ...] = (
    ("lab", "AC", "inpatient"),
    ("lab", "AA", "outpatient"),
    ("pharmacy", "HOSP", "inpatient"),
    ("pharmacy", "AMB", "outpatient"),
    ("imaging", "HOSPITALIZADO", "inpatient"),
    ("imaging", "AMBULATORIO", "outpatient"),
    ("imaging", "URGENCIA", "emergency"),
    ("pathology", "HOSPITALIZADO", "inpatient"),
    ("pathology", "AMBULATORIO", "outpatient"),
    ("pathology", "URGENCIA", "emergency"),
    ("transfusion", "AC", "inpatient"),
    ("transfusion", "AA", "outpatient"),
    ("transfusion", "URG", "emergency"),
)

QUANTITY_FEEDS = ("pathology",)
PAIRED_FEEDS = ("lab", "pharmacy")


def exam_setting(codes: tuple[tuple[str, str, str], ...] = SETTING_CODES) -> Column:
    """Care setting of an exam row; null when its feed doesn't know the code."""
    mapping = F.create_map(*[x for f, c, s in codes for x in (F.lit(f"{f}|{c}"), F.lit(s))])
    setting = F.try_element_at(mapping, F.concat_ws("|", F.col("feed"), F.col("setting")))
    return F.when(F.col("setting").isNull() | F.col("feed").isNull(), F.lit(None).cast("string")).otherwise(setting)


def has_item() -> Column:
    """False for rows of feeds with quantities that don't name what was examined."""
    return ~(F.col("feed").isin(list(QUANTITY_FEEDS)) & F.col("item").isNull())


def clean_exams(exams: DataFrame, codes: tuple[tuple[str, str, str], ...] = SETTING_CODES) -> DataFrame:
    """One row per exam row with its care setting (null when the code is unknown)."""
    amount = F.when(F.col("feed").isin(list(QUANTITY_FEEDS)), F.col("quantity")).otherwise(F.lit(1.0))
    return exams.where(has_item()).select(
        "exam_id", "feed", "patient_id", F.col("exam_year").alias("year"), "item",
        exam_setting(codes).alias("setting"), amount.cast("double").alias("amount"),
    )


def setting_rows(stays: DataFrame, medical_visits: DataFrame, er: DataFrame) -> DataFrame:
    """Patient rows of the three care settings, keyed by setting and year."""
    return (
        stays.select(F.lit(INPATIENT_SETTING).alias("setting"), "year", "patient_id")
        .unionByName(medical_visits.select(F.lit(OUTPATIENT_SETTING).alias("setting"), "year", "patient_id"))
        .unionByName(er.select(F.lit(EMERGENCY_SETTING).alias("setting"), F.col("visit_year").alias("year"), "patient_id"))
    )


def setting_base_patients(rows: DataFrame) -> DataFrame:
    """Distinct patients per setting and year, a null id counting once."""
    return rows.groupBy("setting", "year").agg(distinct_with_null("patient_id").cast("bigint").alias("patients"))


def setting_base_pairs(rows: DataFrame) -> DataFrame:
    """Distinct (setting, year, patient) with a non-null patient."""
    return rows.where(F.col("patient_id").isNotNull()).select("setting", "year", "patient_id").distinct()


def _exam_users(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct patients of each group; one with unknown patients only keeps a row without a patient."""
    return clean.where(F.col("setting").isNotNull()).select(*keys, "patient_id").distinct()


def exam_uptake(clean: DataFrame, base_pairs: DataFrame, base_sizes: DataFrame) -> DataFrame:
    """Share of each setting's patients who had each exam item, per year."""
    keys = ["feed", "item", "setting", "year"]
    users = _exam_users(clean, keys)
    flagged = users.join(base_pairs.withColumn("_in", F.lit(True)), ["setting", "year", "patient_id"], "left")
    agg = flagged.groupBy(*keys).agg(F.count_if(F.coalesce(F.col("_in"), F.lit(False))).alias("users"))
    j = agg.join(base_sizes, ["setting", "year"])
    return j.select(*keys, "users", F.try_divide(F.col("users").cast("double"), F.col("patients").cast("double")).alias("uptake"))


def patient_overlap(clean: DataFrame, base_pairs: DataFrame, base_sizes: DataFrame) -> DataFrame:
    """Per feed, setting and year: patients in both, only in exams, and the share."""
    keys = ["feed", "setting", "year"]
    users = _exam_users(clean, keys)
    flagged = users.join(base_pairs.withColumn("_in", F.lit(True)), ["setting", "year", "patient_id"], "left")
    inb = F.coalesce(F.col("_in"), F.lit(False))
    agg = flagged.groupBy(*keys).agg(F.count_if(inb).alias("in_both"), F.count_if(~inb & F.col("patient_id").isNotNull()).alias("only_exams"))
    j = agg.join(base_sizes, ["setting", "year"])
    return j.select(*keys, "in_both", "only_exams",
                    F.try_divide(F.col("in_both").cast("double"), F.col("patients").cast("double")).alias("share"))


def intensity_ratio(clean: DataFrame, stays: DataFrame, feeds: tuple[str, ...] = PAIRED_FEEDS) -> DataFrame:
    """Inpatient exam rows per bed-day of each inpatient-year, described per feed and year."""
    bd = (
        stays.where(F.col("patient_id").isNotNull())
        .groupBy("year", "patient_id")
        .agg(F.sum("stay_days").alias("bed_days"))
        .where(F.col("bed_days") > 0)
    )
    ex = (
        clean.where(F.col("feed").isin(list(feeds)) & (F.col("setting") == INPATIENT_SETTING)
                    & F.col("patient_id").isNotNull())
        .groupBy("feed", "year", "patient_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    grid = bd.withColumn("feed", F.explode(F.array(*[F.lit(f) for f in feeds])))
    r = grid.join(ex, ["feed", "year", "patient_id"], "left").withColumn(
        "ratio", F.coalesce(F.col("rows"), F.lit(0)).cast("double") / F.col("bed_days").cast("double")
    )
    stats = r.groupBy("feed", "year").agg(
        *describe("ratio", "n", quantiles=(0.75,), with_min=False)
    )
    inpatient = clean.where(F.col("feed").isin(list(feeds)) & (F.col("setting") == INPATIENT_SETTING))
    patients = inpatient.groupBy("feed", "year").agg(F.count_distinct("patient_id").alias("exam_patients"))
    out = stats.join(patients, ["feed", "year"]).where(F.col("n") >= 2)
    return out.select("feed", "year", F.col("n").cast("bigint"), "mean", "std", "p75", "max",
                      F.col("exam_patients").cast("bigint"))


def exams_per_user(clean: DataFrame) -> DataFrame:
    """Exams per user (sum of amount) per feed, item, setting, year and patient; null for unknown patients together.

    Most users have few exams of an item, so adding up before the shuffle would save few
    rows.  Rows are dealt out and sorted by setting, year and patient first, which a join
    on these three uses again: it needs no second shuffle or sort.
    """
    keys = ["setting", "year", "patient_id", "feed", "item"]
    user = Window.partitionBy(*keys).orderBy("item")
    all_exams = user.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    exams = F.sum(F.when(F.col("patient_id").isNotNull(), F.coalesce(F.col("amount"), F.lit(0.0))))
    dealt = clean.where(F.col("setting").isNotNull()).repartition(*keys[:3])
    rows = dealt.select(*keys, exams.over(all_exams).alias("exams"), F.row_number().over(user).alias("exam"))
    return rows.where("exam = 1").select("feed", "item", "setting", "year", "patient_id", "exams")


def exams_per_patient(clean: DataFrame) -> DataFrame:
    """Describe exams per user by feed, item, setting and year."""
    per = exams_per_user(clean).where("patient_id is not null")
    stats = per.groupBy("feed", "item", "setting", "year").agg(
        *describe("exams", "n_users", quantiles=(0.75,), with_min=False)
    )
    return stats.select("feed", "item", "setting", "year", F.col("n_users").cast("bigint"), "mean", "std", "p75", "max")


def exam_history(clean: DataFrame, base_pairs: DataFrame, base_sizes: DataFrame) -> DataFrame:
    """Uptake beside exams per user, by feed, item, setting and year, from one pass over the exams.

    ``uptake`` is null where the setting had no patients that year.
    """
    keys = ["feed", "item", "setting", "year"]
    known = base_pairs.withColumn("known", F.lit(1))
    users = exams_per_user(clean).join(known, ["setting", "year", "patient_id"], "left")
    stats = users.groupBy(*keys).agg(F.count("known").alias("users"), *describe("exams", "n_users", quantiles=(0.75,), with_min=False))
    uptake = F.try_divide(F.col("users").cast("double"), F.col("patients").cast("double")).alias("uptake")
    counted = stats.join(base_sizes, ["setting", "year"], "left").where("n_users > 0 or patients is not null")
    return counted.select(*keys, "users", uptake, "n_users", "mean", "std", "p75", "max")


def select_metrics(history: DataFrame, statistic: str = "p75") -> DataFrame:
    """Highest yearly uptake and, separately, highest yearly statistic per item and setting."""
    return history.groupBy("feed", "item", "setting").agg(
        F.max("uptake").alias("uptake"), F.max(statistic).cast("double").alias("per_user"))


def override_metrics(selected: DataFrame, overrides: DataFrame) -> DataFrame:
    """Apply expert values for inpatient and outpatient rows; emergency keeps its own."""
    o = overrides.groupBy("item").agg(
        F.max_by(F.struct("uptake_inpatient", "uptake_outpatient", "per_user_inpatient",
                          "per_user_outpatient", "note"), F.col("note")).alias("o")
    )
    j = selected.join(o, "item", "left")
    inp = (F.col("setting") == INPATIENT_SETTING) & F.col("o").isNotNull()
    outp = (F.col("setting") == OUTPATIENT_SETTING) & F.col("o").isNotNull()
    uptake = (
        F.when(inp, F.coalesce(F.col("o.uptake_inpatient"), F.col("uptake")))
        .when(outp, F.coalesce(F.col("o.uptake_outpatient"), F.col("uptake")))
        .otherwise(F.col("uptake"))
    )
    per_user = (
        F.when(inp, F.coalesce(F.col("o.per_user_inpatient"), F.col("per_user")))
        .when(outp, F.coalesce(F.col("o.per_user_outpatient"), F.col("per_user")))
        .otherwise(F.col("per_user"))
    )
    note = F.when(inp | outp, F.col("o.note"))
    return j.select("feed", "item", "setting", uptake.alias("uptake"), per_user.alias("per_user"), note.alias("note"))


def current_production(clean: DataFrame) -> DataFrame:
    """Yearly production of each feed (rows, quantity, or inpatient + outpatient rows)."""
    agg = clean.groupBy("feed", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount"),
        F.count_if(F.col("setting") == INPATIENT_SETTING).alias("inp"),
        F.count_if(F.col("setting") == OUTPATIENT_SETTING).alias("outp"),
    )
    produced = (
        F.when(F.col("feed").isin(list(QUANTITY_FEEDS)), F.col("amount"))
        .when(F.col("feed").isin(list(PAIRED_FEEDS)),
              F.when((F.col("inp") > 0) & (F.col("outp") > 0), F.col("inp") + F.col("outp")))
        .otherwise(F.col("rows"))
    )
    return agg.select("feed", "year", produced.cast("double").alias("produced"))


def projected_setting_patients(pathways: DataFrame, patients: DataFrame, er_demand: DataFrame,
                               p: PlanningParams) -> DataFrame:
    """Projected patients per care setting and planning year."""
    yrs = list(p.planning_years)
    inp = pathways.where((F.col("pathway") == INPATIENT) & F.col("year").isin(yrs)).groupBy("year").agg(
        F.sum("cases").alias("patients")
    ).select(F.lit(INPATIENT_SETTING).alias("setting"), "year", "patients")
    outp = patients.where((F.col("kind") == "medical") & F.col("year").isin(yrs)).groupBy("year").agg(
        F.sum("patients").alias("patients")
    ).select(F.lit(OUTPATIENT_SETTING).alias("setting"), "year", "patients")
    emer = er_demand.where(F.col("year").isin(yrs)).groupBy("year").agg(F.sum("patients").alias("patients")).select(
        F.lit(EMERGENCY_SETTING).alias("setting"), "year", "patients"
    )
    return inp.unionByName(outp).unionByName(emer)


def project_exams(metrics: DataFrame, setting_patients: DataFrame) -> DataFrame:
    """Projected patients x uptake x exams per user, by feed, item, setting and year."""
    m = metrics.where(F.col("uptake").isNotNull() & F.col("per_user").isNotNull())
    j = m.join(F.broadcast(setting_patients), "setting")
    return j.select("feed", "item", "setting", "year", "patients",
                    (F.col("patients") * F.col("uptake") * F.col("per_user")).alias("exams"))


def _year_frame(spark, p: PlanningParams) -> DataFrame:
    return spark.createDataFrame([(y,) for y in p.planning_years], "year int")


def lab_demand(bed_demand: DataFrame, intensity: DataFrame, rooms: DataFrame, er_demand: DataFrame,
               p: PlanningParams) -> DataFrame:
    """Projected lab exams from bed-days, medical visits and emergency visits."""
    spark = bed_demand.sparkSession
    bd = bed_demand.groupBy("year").agg(F.sum("bed_days").alias("bed_days"))
    pbd = intensity.where(F.col("feed") == "lab").agg(F.max("p75")).scalar()
    mv = rooms.groupBy("year").agg(F.sum("visits").alias("medical_visits"))
    ev = er_demand.groupBy("year").agg(F.sum("visits").alias("er_visits"))
    j = (_year_frame(spark, p).join(bd, "year", "left").join(mv, "year", "left").join(ev, "year", "left")
         .withColumn("per_bed_day", pbd))
    exams = (F.col("bed_days") * F.col("per_bed_day") + F.lit(p.lab_visit_factor) * F.col("medical_visits")
             + F.lit(p.lab_er_factor) * F.col("er_visits"))
    return j.select("year", "bed_days", "per_bed_day", "medical_visits", "er_visits", exams.alias("exams"))


def pharmacy_demand(bed_demand: DataFrame, intensity: DataFrame, rooms: DataFrame, allocation: DataFrame,
                    p: PlanningParams) -> DataFrame:
    """Projected prescriptions from bed-days, medical visits and emergency visits by acuity."""
    spark = bed_demand.sparkSession
    bd = bed_demand.groupBy("year").agg(F.sum("bed_days").alias("bed_days"))
    pbd = intensity.where(F.col("feed") == "pharmacy").agg(F.max("p75")).scalar()
    mv = rooms.groupBy("year").agg(F.sum("visits").alias("medical_visits"))
    bands = allocation.groupBy("year").agg(
        F.sum(F.when(F.col("category").isin(list(p.high_acuity)), F.col("visits"))).alias("c1_c3"),
        F.sum(F.when(F.col("category").isin(list(p.low_acuity)), F.col("visits"))).alias("c4_c5"),
    )
    j = (_year_frame(spark, p).join(bd, "year", "left").join(mv, "year", "left").join(bands, "year", "left")
         .withColumn("per_bed_day", pbd))
    j = j.withColumn("c1_c3", F.coalesce("c1_c3", F.lit(0.0))).withColumn("c4_c5", F.coalesce("c4_c5", F.lit(0.0)))
    rx = (F.col("bed_days") * F.col("per_bed_day") + F.lit(p.pharmacy_visit_factor) * F.col("medical_visits")
          + F.lit(p.pharmacy_high_acuity_factor) * F.col("c1_c3") + F.lit(p.pharmacy_low_acuity_factor) * F.col("c4_c5"))
    return j.select("year", "bed_days", "per_bed_day", "medical_visits", "c1_c3", "c4_c5", rx.alias("prescriptions"))


def projected_volumes(lab: DataFrame, pharmacy: DataFrame, projected: DataFrame) -> DataFrame:
    """Projected yearly volume per feed: lab and pharmacy models, item sums for the rest."""
    others = projected.where(~F.col("feed").isin(list(PAIRED_FEEDS))).groupBy("feed", "year").agg(
        F.sum("exams").alias("projected")
    )
    return (
        lab.select(F.lit("lab").alias("feed"), "year", F.col("exams").alias("projected"))
        .unionByName(pharmacy.select(F.lit("pharmacy").alias("feed"), "year", F.col("prescriptions").alias("projected")))
        .unionByName(others)
    )


def growth_factor(volumes: DataFrame, production: DataFrame, p: PlanningParams) -> DataFrame:
    """Target-year projection divided by mean yearly current production, per feed."""
    prod = production.where(
        F.col("produced").isNotNull()
        & ~((F.col("feed") == "lab") & F.col("year").isin(list(p.lab_production_excluded_years)))
    ).groupBy("feed").agg(F.avg("produced").alias("mean_production"))
    feeds = production.select("feed").union(volumes.select("feed")).distinct()
    target = volumes.where(F.col("year") == p.target_year).groupBy("feed").agg(F.sum("projected").alias("projected_2040"))
    j = feeds.join(target, "feed", "left").join(prod, "feed", "left")
    return j.select(
        "feed", "projected_2040", "mean_production",
        F.try_divide(F.col("projected_2040"), F.nullif(F.col("mean_production"), F.lit(0.0))).alias("factor"),
    )


def driver_summary(bed_demand: DataFrame, rooms: DataFrame, setting_patients: DataFrame,
                   p: PlanningParams) -> DataFrame:
    """The projected drivers of the support services, labelled with their users."""
    yrs = list(p.planning_years)
    bd = bed_demand.where(F.col("year").isin(yrs)).groupBy("year").agg(F.sum("bed_days").alias("value")).select(
        F.lit("bed_days").alias("driver"), "year", "value", F.lit("lab, pharmacy").alias("used_by")
    )
    mv = rooms.where(F.col("year").isin(yrs)).groupBy("year").agg(F.sum("visits").alias("value")).select(
        F.lit("medical_visits").alias("driver"), "year", "value", F.lit("lab, pharmacy").alias("used_by")
    )
    sp = setting_patients.select(
        F.concat(F.col("setting"), F.lit("_patients")).alias("driver"), "year", F.col("patients").alias("value"),
        F.lit("imaging, pathology, transfusion").alias("used_by"),
    )
    return bd.unionByName(mv).unionByName(sp)


def plan_exam_unit(projected: DataFrame, setting_patients: DataFrame, feed: str) -> DataFrame:
    """Projected exams of one feed with a total row per setting and year."""
    rows = projected.where(F.col("feed") == feed)
    total = (
        rows.groupBy("setting", "year").agg(F.sum("exams").alias("exams"))
        .join(setting_patients, ["setting", "year"], "left")
        .select(F.lit(feed).alias("feed"), F.lit("Total").alias("item"), "setting", "year", "patients", "exams")
    )
    return rows.select("feed", "item", "setting", "year", "patients", "exams").unionByName(total)


def patient_year_totals(stays: DataFrame, visits: DataFrame, er: DataFrame, exams: DataFrame) -> DataFrame:
    """Per patient and year: bed-days, medical visits, emergency visits and exam rows.

    The four sources are stacked and summed in one aggregate, which combines
    map-side first, so a frequent patient does not concentrate raw rows.
    """
    z = F.lit(0).cast("bigint")
    parts = [
        stays.select("patient_id", "year", F.col("stay_days").cast("bigint").alias("bed_days"),
                     z.alias("visits"), z.alias("er_visits"), z.alias("exam_rows")),
        visits.where(F.col("kind") == "medical").select("patient_id", F.col("visit_year").alias("year"), z.alias("bed_days"),
                                                        F.lit(1).cast("bigint").alias("visits"), z.alias("er_visits"), z.alias("exam_rows")),
        er.select("patient_id", F.col("visit_year").alias("year"), z.alias("bed_days"), z.alias("visits"),
                  F.lit(1).cast("bigint").alias("er_visits"), z.alias("exam_rows")),
        exams.select("patient_id", F.col("exam_year").alias("year"), z.alias("bed_days"), z.alias("visits"),
                     z.alias("er_visits"), F.lit(1).cast("bigint").alias("exam_rows")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.where(F.col("patient_id").isNotNull()).groupBy("patient_id", "year").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("bed_days", "visits", "er_visits", "exam_rows")]
    )
