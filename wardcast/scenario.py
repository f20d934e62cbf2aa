"""One planning run over a folder of source tables.

A :class:`Scenario` reads the source tables lazily, builds each derived table
once and reuses it: the stages form one DAG (population -> cases -> beds,
theatres, rooms, emergency -> support).  Stage outputs that many later steps
read, and whose size is bounded by the planning assumptions rather than by the
patient history (population by cohort, cases by pathway, code groups), are
checkpointed to the session's checkpoint folder so later plans stay short and
do not recompute them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.params import PlanningParams
from wardcast.session import keep_table
from wardcast.sources.sinks import write_table
from wardcast.sources.tables import read_table


# Stage outputs written to the checkpoint folder: reused by many later steps
# and bounded by the planning assumptions, not by the patient history.
STAGED = frozenset({
    "project_insured", "insured_by_cohort", "expected_cases", "pathway_cases", "tracer_groups",
    "specialty_patients", "stratum_pathway_cases", "rooms_by_modality", "exam_history", "override_metrics", "setting_patients", "projected_volumes",
})
# What the case job saves; later jobs can start from it.
CASE_STAGES = ("expected_cases", "catchment_cases", "supply_capped_cases", "case_funnel", "pathway_cases")


class Scenario:
    def __init__(self, spark: SparkSession, root: str, params: PlanningParams | None = None,
                 materialize: bool = True, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.p = params or PlanningParams()
        self.fmt = fmt
        self.materialize = materialize
        self._tables: dict[str, DataFrame] = {}

    def start_from(self, stages: Mapping[str, DataFrame]) -> Scenario:
        """Use these stage results, by name, instead of computing them."""
        self.__dict__.update(stages)
        return self

    # -- sources -------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._tables[name]

    def stage(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Write a bounded stage output to the shared checkpoint folder and read it back.

        This cuts the lineage (later plans start from the written table, and a
        lost executor recomputes nothing before it) and gives the optimizer the
        real file size, so joins against it can be broadcast when it is small.
        """
        return keep_table(df, name) if self.materialize and name in STAGED else df

    def save(self, name: str, path: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write stage ``name`` to ``path`` and use the written table from then on.

        Jobs that save several outputs built on the same stages call this in
        dependency order, so each stage is computed once and later outputs
        read it back instead of recomputing its lineage.
        """
        df = getattr(self, name)
        write_table(df, path, partition_by=partition_by)
        saved = self.spark.read.schema(df.schema).parquet(path).select(df.columns)
        self.__dict__[name] = saved
        return saved

    # -- population ----------------------------------------------------------
    @cached_property
    def strata(self) -> DataFrame:
        from wardcast.plans import population as pop

        return self.stage(pop.assign_strata(self.table("census"), self.p), "strata")

    @cached_property
    def census_by_cohort(self) -> DataFrame:
        from wardcast.plans import population as pop

        return self.stage(pop.census_by_cohort(self.table("census"), self.strata, self.p), "census_by_cohort")

    @cached_property
    def insured_by_cohort(self) -> DataFrame:
        from wardcast.plans import population as pop

        return self.stage(pop.insured_by_cohort(self.table("insured_rolls"), self.table("census"), self.strata, self.p), "insured_by_cohort")

    @cached_property
    def insured_share(self) -> DataFrame:
        from wardcast.plans import population as pop

        return self.stage(pop.insured_share(self.census_by_cohort, self.insured_by_cohort, self.p), "insured_share")

    @cached_property
    def project_insured(self) -> DataFrame:
        from wardcast.plans import population as pop

        return self.stage(pop.project_insured(self.census_by_cohort, self.insured_share), "project_insured")

    @cached_property
    def census_editions(self) -> DataFrame:
        from wardcast.plans import population as pop

        return pop.compare_census_editions(self.table("census_previous_edition"), self.census_by_cohort, self.insured_by_cohort,
                                           pop.census_communes(self.table("census")), self.strata, self.p)

    # -- cases ---------------------------------------------------------------
    @cached_property
    def rates(self) -> DataFrame:
        from wardcast.plans import cases

        return self.stage(cases.annual_rates(self.table("tracers"), self.p), "rates")

    @cached_property
    def code_set(self) -> DataFrame:
        from wardcast.plans import cases

        return self.stage(cases.tracer_code_set(self.table("tracers")), "code_set")

    @cached_property
    def expected_cases(self) -> DataFrame:
        from wardcast.plans import cases

        return self.stage(cases.expected_cases(self.rates, self.project_insured), "expected_cases")

    @cached_property
    def catchment_cases(self) -> DataFrame:
        from wardcast.plans import cases

        return self.stage(cases.catchment_cases(self.rates, self.expected_cases, self.p), "catchment_cases")

    @cached_property
    def supply_capped_cases(self) -> DataFrame:
        from wardcast.plans import cases

        return cases.supply_capped_cases(self.rates, self.p)

    @cached_property
    def pathway_cases(self) -> DataFrame:
        from wardcast.plans import cases

        return self.stage(
            cases.pathway_cases(self.rates, self.catchment_cases, self.supply_capped_cases, self.p)
        , "pathway_cases")

    @cached_property
    def case_funnel(self) -> DataFrame:
        from wardcast.plans import cases

        return cases.case_funnel(
            self.rates, self.census_by_cohort, self.expected_cases, self.insured_share, self.catchment_cases, self.p
        )

    # -- beds ----------------------------------------------------------------
    @cached_property
    def tracer_groups(self) -> DataFrame:
        from wardcast.plans import beds

        return self.stage(beds.tracer_groups(self.code_set), "tracer_groups")

    @cached_property
    def clean_stays(self) -> DataFrame:
        from wardcast.plans import beds

        return beds.clean_stays(self.table("discharges"))

    @cached_property
    def tracer_discharges(self) -> DataFrame:
        from wardcast.plans import beds

        return beds.tracer_discharges(self.table("discharges"), self.tracer_groups)

    @cached_property
    def discharge_period_summary(self) -> DataFrame:
        from wardcast.plans import beds

        return self.stage(beds.discharge_period_summary(self.tracer_discharges, self.p), "discharge_period_summary")

    @cached_property
    def bed_demand(self) -> DataFrame:
        from wardcast.plans import beds

        return beds.bed_demand(self.pathway_cases, self.discharge_period_summary, self.p)

    # -- calendar ------------------------------------------------------------
    @cached_property
    def working_days(self) -> DataFrame:
        from wardcast.plans import calendar

        return calendar.working_days(self.table("holidays"), self.p)

    @cached_property
    def working_hours(self) -> DataFrame:
        from wardcast.plans import calendar

        return calendar.working_hours(self.working_days, self.p)

    # -- theatres ------------------------------------------------------------
    @cached_property
    def operations_per_patient(self) -> DataFrame:
        from wardcast.plans import theatres

        return theatres.operations_per_patient(self.table("surgeries"), self.tracer_groups)

    @cached_property
    def duration_percentile(self) -> DataFrame:
        from wardcast.plans import theatres

        return theatres.duration_percentile(self.table("surgeries"), self.tracer_groups)

    @cached_property
    def plan_theatres(self) -> DataFrame:
        from wardcast.plans import theatres

        return theatres.plan_theatres(
            self.pathway_cases, self.operations_per_patient, self.duration_percentile, self.working_hours, self.p
        )

    # -- outpatient ----------------------------------------------------------
    @cached_property
    def portfolio_items(self) -> DataFrame:
        from wardcast.plans import outpatient

        return outpatient.portfolio_items(self.table("portfolio"))

    @cached_property
    def clean_medical_visits(self) -> DataFrame:
        from wardcast.plans import outpatient

        return outpatient.clean_medical_visits(self.table("visits"), self.table("portfolio"))

    @cached_property
    def clean_nonmedical_visits(self) -> DataFrame:
        from wardcast.plans import outpatient

        return outpatient.clean_nonmedical_visits(self.table("visits"))

    @cached_property
    def visit_distribution(self) -> DataFrame:
        from wardcast.plans import outpatient

        return outpatient.visit_distribution(self.clean_medical_visits)

    @cached_property
    def nonmedical_distribution(self) -> DataFrame:
        from wardcast.plans import outpatient

        return outpatient.visit_distribution(self.clean_nonmedical_visits)

    @cached_property
    def specialty_patients(self) -> DataFrame:
        from wardcast.plans import outpatient

        return self.stage(outpatient.specialty_patients(self.portfolio_items, self.pathway_cases), "specialty_patients")

    @cached_property
    def consultation_rooms(self) -> DataFrame:
        from wardcast.plans import outpatient

        return outpatient.consultation_rooms(
            self.specialty_patients, self.visit_distribution, self.working_hours, self.p,
            kind="medical", groups=self.p.medical_groups, default_hours=self.p.default_hours_per_visit,
        )

    @cached_property
    def outpatient_demand(self) -> dict[str, DataFrame]:
        from wardcast.plans import outpatient

        return outpatient.specialty_demand(self.portfolio_items, self.pathway_cases, self.stratum_pathway_cases, self.p)

    def planned_rooms(self, kind: str) -> DataFrame:
        """Rooms from the patients that remain after overlap is removed."""
        from wardcast.plans import outpatient

        medical = kind == "medical"
        return outpatient.consultation_rooms(
            self.outpatient_demand["patients"], self.visit_distribution if medical else self.nonmedical_distribution, self.working_hours, self.p,
            kind=kind, groups=self.p.medical_groups if medical else self.p.nonmedical_groups,
            default_hours=self.p.default_hours_per_visit if medical else self.p.nonmedical_hours_per_visit,
        )

    @cached_property
    def rooms_by_modality(self) -> DataFrame:
        from wardcast.plans import outpatient

        return self.stage(outpatient.rooms_by_modality(
            self.outpatient_demand["by_modality"], self.visit_distribution, self.nonmedical_distribution, self.table("hours_per_visit"), self.working_hours, self.p
        ), "rooms_by_modality")

    @cached_property
    def stratum_pathway_cases(self) -> DataFrame:
        from wardcast.plans import cases

        return self.stage(cases.pathway_cases_by_stratum(
            self.rates, self.expected_cases, self.supply_capped_cases, self.p
        ), "stratum_pathway_cases")

    # -- emergency -----------------------------------------------------------
    @cached_property
    def triage_history(self) -> DataFrame:
        from wardcast.plans import emergency

        return emergency.triage_history(self.table("emergency_visits"), self.p)

    @cached_property
    def triage_shares(self) -> DataFrame:
        from wardcast.plans import emergency

        return emergency.triage_shares(self.triage_history)

    @cached_property
    def peak_year(self) -> DataFrame:
        from wardcast.plans import emergency

        return self.stage(emergency.peak_year(self.table("emergency_visits"), self.insured_by_cohort, self.p), "peak_year")

    @cached_property
    def emergency_demand(self) -> DataFrame:
        from wardcast.plans import emergency

        return self.stage(emergency.emergency_demand(self.project_insured, self.peak_year, self.p), "emergency_demand")

    @cached_property
    def triage_allocation(self) -> DataFrame:
        from wardcast.plans import emergency

        return emergency.triage_allocation(self.emergency_demand, self.triage_shares, self.peak_year)

    # -- support services ----------------------------------------------------
    @cached_property
    def clean_exams(self) -> DataFrame:
        from wardcast.plans import support

        return support.clean_exams(self.table("exams"))

    @cached_property
    def setting_rows(self) -> DataFrame:
        from wardcast.plans import support

        return support.setting_rows(self.clean_stays, self.clean_medical_visits, self.table("emergency_visits"))

    @cached_property
    def setting_base_patients(self) -> DataFrame:
        from wardcast.plans import support

        return support.setting_base_patients(self.setting_rows)

    @cached_property
    def exam_history(self) -> DataFrame:
        from wardcast.plans import support

        return self.stage(support.exam_history(
            self.clean_exams, support.setting_base_pairs(self.setting_rows), self.setting_base_patients
        ), "exam_history")

    @cached_property
    def exam_uptake(self) -> DataFrame:
        from wardcast.plans import support

        return support.exam_uptake(
            self.clean_exams, support.setting_base_pairs(self.setting_rows), self.setting_base_patients
        )

    @cached_property
    def exams_per_patient(self) -> DataFrame:
        from wardcast.plans import support

        return support.exams_per_patient(self.clean_exams)

    @cached_property
    def intensity_ratio(self) -> DataFrame:
        from wardcast.plans import support

        return self.stage(support.intensity_ratio(self.clean_exams, self.clean_stays), "intensity_ratio")

    @cached_property
    def select_metrics(self) -> DataFrame:
        from wardcast.plans import support

        return support.select_metrics(self.exam_history, self.p.exam_statistic)

    @cached_property
    def override_metrics(self) -> DataFrame:
        from wardcast.plans import support

        return self.stage(support.override_metrics(self.select_metrics, self.table("metric_overrides")), "override_metrics")

    @cached_property
    def current_production(self) -> DataFrame:
        from wardcast.plans import support

        return support.current_production(self.clean_exams)

    @cached_property
    def setting_patients(self) -> DataFrame:
        from wardcast.plans import support

        return self.stage(support.projected_setting_patients(
            self.pathway_cases, self.specialty_patients, self.emergency_demand, self.p
        ), "setting_patients")

    @cached_property
    def project_exams(self) -> DataFrame:
        from wardcast.plans import support

        return support.project_exams(self.override_metrics, self.setting_patients)

    @cached_property
    def lab_demand(self) -> DataFrame:
        from wardcast.plans import support

        return support.lab_demand(self.bed_demand, self.intensity_ratio, self.consultation_rooms,
                                  self.emergency_demand, self.p)

    @cached_property
    def pharmacy_demand(self) -> DataFrame:
        from wardcast.plans import support

        return support.pharmacy_demand(self.bed_demand, self.intensity_ratio, self.consultation_rooms,
                                       self.triage_allocation, self.p)

    def keep_feed(self, feed: str) -> None:
        """Leave all exams of other support services out of this run."""
        self.clean_exams = self.clean_exams.where(F.col("feed") == feed)

    @cached_property
    def projected_volumes(self) -> DataFrame:
        from wardcast.plans import support

        return self.stage(support.projected_volumes(self.lab_demand, self.pharmacy_demand, self.project_exams), "projected_volumes")

    @cached_property
    def growth_factor(self) -> DataFrame:
        from wardcast.plans import support

        return support.growth_factor(self.projected_volumes, self.current_production, self.p)
