"""Planning assumptions that the jobs take as parameters.

The defaults reproduce the standard model: three planning years, a 2017-2040
projection horizon, thirteen overlapping age and sex cohorts, care-level splits,
occupancy and working-hour constants.  Every value can be replaced by building a
:class:`PlanningParams` with other arguments.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Cohort:
    """An age and sex group, as a SQL predicate over census and insurer rows.

    ``census`` is evaluated over columns ``age`` and ``sex`` (1 male, 2 female);
    ``insured`` over ``band`` (lower bound of the insurer's age band) and
    ``sex`` ('M' or 'F').  ``borrows`` marks cohorts whose insured share is
    taken from the donor cohort, because the insurer's bands cannot isolate
    them.
    """

    name: str
    census: str
    insured: str
    borrows: bool = False


# The thirteen cohorts with their census predicate and the insurer's
# approximation on age-band floors.
DEFAULT_COHORTS: tuple[Cohort, ...] = (
    Cohort("todos", "true", "true"),
    Cohort("hombres", "sex = 1", "sex = 'M'"),
    Cohort("mujeres", "sex = 2", "sex = 'F'"),
    Cohort("recien_nacidos_vivos", "age = 0", "band = 0", True),
    Cohort("recien_nacidos_vivos_hombres", "age = 0 AND sex = 1", "band = 0 AND sex = 'M'", True),
    Cohort("hasta_3", "age <= 3", "band = 0"),
    Cohort("hasta_10", "age <= 10", "band = 0", True),
    Cohort("entre_1_y_14", "age BETWEEN 1 AND 14", "band < 15", True),
    Cohort("entre_0_y_15", "age BETWEEN 0 AND 15", "band < 15", True),
    Cohort("entre_10_y_18", "age BETWEEN 10 AND 18", "band = 0", True),
    Cohort("entre_15_y_18", "age BETWEEN 15 AND 18", "band = 15", True),
    Cohort("entre_0_y_18", "age <= 18", "band < 20", True),
    Cohort("entre_0_y_19", "age <= 19", "band < 20"),
)

# Districts of the capital region, assigned by (commune_code - base) mod 7.
DEFAULT_DISTRICTS: tuple[str, ...] = (
    "Distrito Norte",
    "Distrito Oriente",
    "Distrito Sur",
    "Distrito Poniente",
    "Distrito Centro",
    "Distrito Sur Oriente",
    "Distrito Occidente",
)

# Care-level split of inpatient cases and beds: intensive, intermediate, general.
DEFAULT_CARE_LEVELS: tuple[tuple[str, float], ...] = (
    ("UCI", 0.21),
    ("UTI", 0.42),
    ("medias", 0.37),
)


@dataclass(frozen=True)
class PlanningParams:
    """All tunable assumptions of one planning run."""

    first_year: int = 2017
    last_year: int = 2040
    planning_years: tuple[int, ...] = (2025, 2030, 2040)
    base_year: int = 2025
    target_year: int = 2040

    cohorts: tuple[Cohort, ...] = DEFAULT_COHORTS
    share_donor: str = "entre_0_y_19"
    share_years: tuple[int, ...] = (2018, 2019, 2020, 2021, 2022)

    # Exported census sheets: labels of code, name and age, and the word for each sex before a year.
    sheet_labels: tuple[str, str, str] = ("CODIGO COMUNA", "NOMBRE COMUNA", "EDAD")
    sheet_sexes: tuple[tuple[str, int], ...] = (("HOMBRES", 1), ("MUJERES", 2))

    country_stratum: str = "Pais"
    capital_region: str = "Región Central"
    district_base_code: int = 4001
    districts: tuple[str, ...] = DEFAULT_DISTRICTS
    commune_strata_district: str = "Distrito Norte"

    supply_capped_label: str = "Acotado por oferta"
    care_levels: tuple[tuple[str, float], ...] = DEFAULT_CARE_LEVELS
    surgical_subpathways: tuple[str, ...] = ("CV", "CT")

    # Beds: metrics pooled over these discharge years; 80% occupancy.
    history_years: tuple[int, ...] = (2019, 2020, 2021, 2022, 2023)
    days_per_year: float = 365.25
    occupancy_gross_up: float = 1.25

    # Theatres and rooms.
    theatre_hours_weekday: float = 12.0
    theatre_hours_saturday: float = 6.0
    room_hours_weekday: float = 12.0
    operations_reference_year: int = 2024
    theatre_coverage: float = 0.75
    # Operations per patient that experts state, and tracers that take another's metrics.
    expert_operations: tuple[tuple[str, float], ...] = (("A13", 4.0),)
    metric_donors: tuple[tuple[str, str], ...] = (("M122", "N28"),)
    backtest_years: tuple[int, ...] = tuple(range(2017, 2025))

    # Outpatient rooms.
    default_visits_per_patient: float = 1.0
    default_hours_per_visit: float | None = 0.5
    hours_per_visit: tuple[tuple[str, float], ...] = ()
    medical_groups: tuple[int, ...] = (1, 2)
    nonmedical_groups: tuple[int, ...] = (1, 2, 3)
    nonmedical_hours_per_visit: float | None = 0.75
    in_person_strata: tuple[str, ...] = (
        ("Región Central",) + DEFAULT_DISTRICTS + ("Acotado por oferta",)
    )
    strict_orphans: bool = True

    # Emergency.
    emergency_stratum: str = "Distrito Norte"
    emergency_history_cohort: str = "entre_0_y_18"
    emergency_excluded_years: tuple[int, ...] = (2023,)
    # cohort -> (use the peak-year rate as user share?, fixed share, visits each)
    emergency_cohorts: tuple[tuple[str, bool, float, float], ...] = (
        ("recien_nacidos_vivos", True, 1.0, 1.0),
        ("entre_1_y_14", True, 1.0, 1.0),
        ("entre_15_y_18", False, 1.0, 1.3),
    )
    triage_categories: tuple[str, ...] = ("C1", "C2", "C3", "C4", "C5")
    uncategorised: str = "SIN CATEGORIZACION"
    high_acuity: tuple[str, ...] = ("C1", "C2", "C3")
    low_acuity: tuple[str, ...] = ("C4", "C5")

    # Support services.
    exam_statistic: str = "p75"
    lab_visit_factor: float = 3.0
    lab_er_factor: float = 2.5
    pharmacy_visit_factor: float = 3.0
    pharmacy_high_acuity_factor: float = 3.0
    pharmacy_low_acuity_factor: float = 1.0
    lab_production_excluded_years: tuple[int, ...] = (2025,)

    # Text search in theatre logs.
    occurrence_pattern: str = "complicaci"
    complication_patterns: tuple[tuple[str, str], ...] = (
        ("complicacion", "complicaci"),
        ("revision", "REVISI"),
    )

    # Streaming.
    arrival_lateness: str = "60 days"

    extra: dict = field(default_factory=dict, compare=False)

    @property
    def years(self) -> list[int]:
        return list(range(self.first_year, self.last_year + 1))

    def cohort_names(self) -> list[str]:
        return [c.name for c in self.cohorts]
