"""Resumable pipeline that runs all five jobs, from landed files to reports.

Each completed stage writes a manifest with its settings and fingerprints of its input and output
files. A stage is skipped only if its manifest still matches. It therefore reruns after an
interruption, or when an output is incomplete or corrupt, new files have landed or an upstream
stage was rerun.
"""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.jobs.evaluation import RESULTS_REPORT_NAME, evaluate_methods
from shelfrank.jobs.export import REPORT_NAMES, export_reports
from shelfrank.jobs.features import build_features
from shelfrank.jobs.findings import Reports
from shelfrank.jobs.ingest import ingest_files
from shelfrank.jobs.training import train_model
from shelfrank.operators.groups import union_all
from shelfrank.schemas import SHARD_COLUMNS
from shelfrank.settings import MIN_REVIEWS, ListSettings, ModelSettings
from shelfrank.sources.csv_files import csv_path, read_csv
from shelfrank.sources.folders import exists, list_files, read_text, write_text
from shelfrank.sources.scratch import scratch_scope
from shelfrank.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

LANDING, MODEL = "landing", "model"
CSV_REPORTS = (RESULTS_REPORT_NAME, *REPORT_NAMES)


@dataclass(frozen=True)
class Run:
    """Paths and settings for a pipeline run."""

    landing: str
    stage: str
    model_folder: str
    report_folder: str
    header: list[str] | None = field(default_factory=SHARD_COLUMNS.copy)
    may_refuse_all: bool = False
    min_reviews: int = MIN_REVIEWS
    model: ModelSettings = ModelSettings()
    lists: ListSettings = ListSettings()

    @classmethod
    def under(cls, landing: str, output: str, **settings) -> "Run":
        """Create a run that writes all of its outputs under the `output` folder."""
        return cls(
            landing,
            f"{output}/stage",
            f"{output}/model",
            f"{output}/reports",
            **settings,
        )

    def path_of(self, name: str) -> str:
        if name in CSV_REPORTS:
            return csv_path(self.report_folder, name)
        folders = {LANDING: self.landing, MODEL: self.model_folder}
        return folders.get(name) or table_path(self.stage, name)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: its job, argument builder, and input and output datasets."""

    job: Callable[..., Reports | None]
    arguments: Callable[[Run], tuple]
    reads: tuple[str, ...]
    writes: tuple[str, ...]


FEATURE_TABLES = ("interactions", "product_features", "product_skin_stats")
STAGES = {
    "ingest_files": Stage(
        ingest_files,
        lambda run: (run.landing, run.stage, run.header, run.may_refuse_all),
        reads=(LANDING,),
        writes=("reviews", "products"),
    ),
    "build_features": Stage(
        build_features,
        lambda run: (run.stage, run.stage),
        reads=("reviews", "products"),
        writes=FEATURE_TABLES,
    ),
    "train_model": Stage(
        train_model,
        lambda run: (run.stage, run.model_folder, run.model, run.min_reviews),
        reads=("interactions",),
        writes=("train", "test", MODEL),
    ),
    "evaluate_methods": Stage(
        evaluate_methods,
        lambda run: (run.stage, run.model_folder, run.report_folder, run.lists),
        reads=("train", "test", MODEL),
        writes=(RESULTS_REPORT_NAME,),
    ),
    "export_reports": Stage(
        export_reports,
        lambda run: (run.stage, run.report_folder),
        reads=FEATURE_TABLES,
        writes=REPORT_NAMES,
    ),
}


def run_stages(
    spark: SparkSession, run: Run, only: str | None = None
) -> dict[str, Reports]:
    """Run every out-of-date stage and return the reports of those that ran.

    If `only` is set, run just that stage, even if it is up to date. Its direct upstream stages
    must be up to date.
    """
    if only is None:
        # Use a generator so each stage is checked only after the preceding stages have run.
        stale_stages = (name for name in STAGES if not is_up_to_date(spark, run, name))
        return {name: _run_stage(spark, run, name) for name in stale_stages}
    for name, stage in STAGES.items():
        if set(stage.writes) & set(STAGES[only].reads) and not is_up_to_date(
            spark, run, name
        ):
            raise RuntimeError(
                f"{only} needs {name} to be finished with the same settings"
            )
    return {only: _run_stage(spark, run, only)}


def is_up_to_date(spark: SparkSession, run: Run, name: str) -> bool:
    """Return whether the stage's manifest matches its current arguments, inputs and outputs."""
    manifest_path = _manifest_path(run, name)
    if not exists(spark, manifest_path):
        return False
    return read_text(spark, manifest_path) == _fingerprint_inputs(
        spark, run, name
    ) + _fingerprint_outputs(spark, run, name)


def count_output_rows(spark: SparkSession, run: Run) -> DataFrame:
    """Read each stage's outputs and return their row counts."""

    def read_output(output: str) -> DataFrame:
        if output in CSV_REPORTS:
            return read_csv(spark, run.report_folder, output)
        tables = (
            ("customer_factors", "product_factors") if output == MODEL else (output,)
        )
        folder = run.model_folder if output == MODEL else run.stage
        return union_all(read_table(spark, folder, table) for table in tables)

    return union_all(
        read_output(output).agg(
            F.lit(name).alias("stage"),
            F.lit(output).alias("output"),
            F.count("*").alias("n_rows"),
        )
        for name, stage in STAGES.items()
        for output in stage.writes
    )


def _run_stage(spark: SparkSession, run: Run, name: str) -> Reports:
    log.info("running %s", name)
    input_fingerprint = _fingerprint_inputs(spark, run, name)
    with scratch_scope(spark):
        stage_reports = STAGES[name].job(spark, *STAGES[name].arguments(run))
    write_text(
        spark,
        _manifest_path(run, name),
        input_fingerprint + _fingerprint_outputs(spark, run, name),
    )
    return stage_reports or {}


def _fingerprint_inputs(spark: SparkSession, run: Run, name: str) -> str:
    stage = STAGES[name]
    return f"arguments {stage.arguments(run)}\n" + _format_fingerprints(
        spark, run, "read", stage.reads
    )


def _fingerprint_outputs(spark: SparkSession, run: Run, name: str) -> str:
    return _format_fingerprints(spark, run, "wrote", STAGES[name].writes)


def _format_fingerprints(
    spark: SparkSession, run: Run, prefix: str, names: tuple[str, ...]
) -> str:
    lines = []
    for name in names:
        files = list_files(spark, run.path_of(name), recursive=name != LANDING)
        listing = repr([(file.path, file.size, file.mtime_ns) for file in files])
        lines.append(
            f"{prefix} {name} {hashlib.sha256(listing.encode()).hexdigest()}\n"
        )
    return "".join(lines)


def _manifest_path(run: Run, name: str) -> str:
    return f"{run.stage}/receipts/{name}.txt"
