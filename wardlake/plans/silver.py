"""Build the seven curated (silver) ICU tables from raw (bronze) tables.

Order: stays -> creatinine -> urine output -> baselines -> KDIGO labels -> vitals ->
comorbidities. With a lakehouse each table is stored (replacing the old one) and later
steps read the stored table back, so every step starts from materialised input instead of
re-running the whole lineage; without one the steps are composed lazily into one plan.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.sql import DataFrame

from ..functions import codes as C
from ..operators import cohort, kidney
from ..operators.flatten import conditions_flatten, encounters_flatten, patients_flatten
from ..sources.lakehouse import Lakehouse

# Silver table -> the silver tables it is built from.
DEPENDS = {
    "silver_stays": (),
    "silver_creatinine": ("silver_stays",),
    "silver_urine_output": (),
    "silver_aki_baselines": ("silver_creatinine", "silver_stays"),
    "silver_kdigo_labels": (
        "silver_creatinine", "silver_aki_baselines", "silver_urine_output", "silver_stays",
    ),
    "silver_vitals": ("silver_stays",),
    "silver_comorbidities": (),
}

# Silver table -> the bronze tables it reads.
READS = {
    "silver_stays": ("bronze_patients", "bronze_encounters", "bronze_chartevents"),
    "silver_creatinine": ("bronze_labevents",),
    "silver_urine_output": ("bronze_outputevents",),
    "silver_aki_baselines": (),
    "silver_kdigo_labels": (),
    "silver_vitals": ("bronze_chartevents", "bronze_labevents"),
    "silver_comorbidities": ("bronze_conditions",),
}


class MissingBronzeTables(RuntimeError):
    """Raised before any silver table is written when required bronze tables are absent."""

    def __init__(self, missing):
        self.missing = sorted(missing)
        super().__init__("missing required bronze tables: " + ", ".join(self.missing))


def closure(targets) -> list[str]:
    """The targets and everything they depend on, in build order."""
    need: set[str] = set()

    def visit(t):
        if t in need:
            return
        for d in DEPENDS[t]:
            visit(d)
        need.add(t)

    for t in targets:
        visit(t)
    return [t for t in C.SILVER_TABLES if t in need]


class SilverBuilder:
    """Builds silver tables on demand from a mapping of bronze DataFrames.

    With ``reuse``, silver tables that the lakehouse already holds are read, not rebuilt.
    """

    def __init__(self, bronze: Mapping[str, DataFrame], lake: Lakehouse | None = None, reuse: bool = False):
        self.reuse = reuse
        self.bronze = bronze
        self.lake = lake
        self.built: dict[str, DataFrame] = {}

    def check(self, targets=C.SILVER_TABLES) -> None:
        needed = {b for t in closure(targets) for b in READS[t]}
        missing = [b for b in needed if self.bronze.get(b) is None]
        if missing:
            raise MissingBronzeTables(missing)

    def _compute(self, name: str) -> DataFrame:
        b = self.bronze
        g = self.get
        if name == "silver_stays":
            weights = cohort.admission_weights(b["bronze_chartevents"])
            return cohort.silver_stays(
                encounters_flatten(b["bronze_encounters"]), patients_flatten(b["bronze_patients"]), weights
            )
        if name == "silver_creatinine":
            return cohort.silver_creatinine(b["bronze_labevents"], g("silver_stays"))
        if name == "silver_urine_output":
            return cohort.silver_urine_output(b["bronze_outputevents"])
        if name == "silver_aki_baselines":
            return kidney.silver_aki_baselines(g("silver_creatinine"), g("silver_stays"))
        if name == "silver_kdigo_labels":
            return kidney.silver_kdigo_labels(
                g("silver_creatinine"), g("silver_aki_baselines"), g("silver_urine_output"), g("silver_stays")
            )
        if name == "silver_vitals":
            classified = cohort.vitals_classify(b["bronze_chartevents"], b["bronze_labevents"])
            return cohort.silver_vitals(classified, g("silver_stays"))
        if name == "silver_comorbidities":
            return cohort.silver_comorbidities(conditions_flatten(b["bronze_conditions"]))
        raise KeyError(name)

    def get(self, name: str) -> DataFrame:
        if name not in self.built:
            if self.reuse and self.lake is not None and self.lake.exists(name):
                self.built[name] = self.lake.table(name)
                return self.built[name]
            df = self._compute(name)
            if self.lake is not None:
                df = self.lake.replace(name, df)
            self.built[name] = df
        return self.built[name]

    def build_order(self, targets=C.SILVER_TABLES) -> list[str]:
        """The tables to build for ``targets``, dependencies first."""
        return closure(targets)

    def build_waves(self, targets=C.SILVER_TABLES) -> list[list[str]]:
        """``build_order`` grouped into waves whose tables depend only on earlier waves."""
        level: dict[str, int] = {}
        for t in closure(targets):
            level[t] = 1 + max((level[d] for d in DEPENDS[t]), default=-1)
        waves: list[list[str]] = [[] for _ in range(max(level.values(), default=-1) + 1)]
        for t, lv in level.items():
            waves[lv].append(t)
        return waves

    def build_stored(self, targets=C.SILVER_TABLES, parallel: int = 4, on_stored=None) -> dict[str, DataFrame]:
        """Build the targets wave by wave, the tables of a wave as concurrent Spark jobs.

        ``on_stored`` is called with each table name as soon as it is stored.
        """
        self.check(targets)
        if self.lake is None:
            return self.build(targets)
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            for wave in self.build_waves(targets):
                futures = {pool.submit(self.get, name): name for name in wave}
                for fut in as_completed(futures):
                    fut.result()
                    if on_stored is not None:
                        on_stored(futures[fut])
        return {t: self.built[t] for t in targets}

    def build(self, targets=C.SILVER_TABLES) -> dict[str, DataFrame]:
        """Build (and store) the targets with their dependencies, in dependency order."""
        self.check(targets)
        for t in closure(targets):
            self.get(t)
        return {t: self.built[t] for t in targets}


def bronze_from_raw(raw) -> dict[str, DataFrame | None]:
    """Map bronze names to the raw tables of a :class:`RawTables` folder (None if missing)."""
    return {bronze: raw.get(stem) for bronze, stem in C.BRONZE_MANIFEST.items()}


def bronze_from_lake(lake: Lakehouse) -> dict[str, DataFrame | None]:
    """Map bronze names to the stored bronze tables of a lakehouse (None if absent)."""
    return {b: (lake.table(b) if lake.exists(b) else None) for b in C.BRONZE_MANIFEST}


def silver_build(lake: Lakehouse, bronze: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Build and store all seven silver tables; one row per table with its row count.

    Reads the stored bronze tables unless ``bronze`` is given. Fails before writing any
    silver table when a required bronze table is missing, naming every missing one.
    """
    bronze = bronze if bronze is not None else bronze_from_lake(lake)
    builder = SilverBuilder(bronze, lake)
    builder.build_stored()
    return lake.row_counts("silver_")
