"""Full reload and nightly refresh pipelines from raw files to the five reports, resumable by stage."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.analytics_zone import refresh_analytics
from starloom.plans.curated_zone import curate_new_files, raw_to_curated
from starloom.plans.star_staging import sync_star, curated_to_star
from starloom.plans.warehouse import create_star_tables, load_star_schema
from starloom.quality.validation import validate_curated
from starloom.reports.standard import STANDARD_REPORTS
from starloom.schemas import STAR_TABLE_SCHEMAS
from starloom.session import run_concurrently
from starloom.sources.raw_files import RawFiles
from starloom.sources.tables import (
    Star,
    publish_tables,
    read_curated,
    read_parquet,
    require_complete_star,
)
from starloom.storage.folders import Folder, Logbook, child_path

log = logging.getLogger(__name__)

DEFAULT_SLICES = 8


@dataclass(frozen=True)
class Lake:
    """Data lake zones under one root directory, and the pipeline stages that operate on them."""

    spark: SparkSession
    root: str
    schema: str
    slices: int = DEFAULT_SLICES
    lenient: bool = False

    def zone(self, name: str) -> str:
        return child_path(self.root, name)

    def register(self, with_raw: bool = True) -> None:
        """Register the lake's existing tables as temporary views in this session.

        Registers `raw`, `curated`, the analytics tables and the star schema tables, which are also available
        by schema-qualified name. Registering `raw` reads the header of every raw file.
        """
        zones = Folder(self.spark, self.root).names()
        if with_raw and "raw" in zones:
            RawFiles(
                self.spark, self.zone("raw")
            ).landed_records().createOrReplaceTempView("raw")
        if "curated" in zones:
            read_curated(self.spark, self.zone("curated")).createOrReplaceTempView(
                "curated"
            )
        for name in Folder(self.spark, self.zone("analytics")).names():
            read_parquet(
                self.spark, child_path(self.zone("analytics"), name)
            ).createOrReplaceTempView(name)
        if "warehouse" in zones:
            require_complete_star(self.spark, self.zone("warehouse"))
            create_star_tables(self.spark, self.schema, self.zone("warehouse"))
            for name in STAR_TABLE_SCHEMAS:
                self.spark.table(f"{self.schema}.{name}").createOrReplaceTempView(name)

    def curate(self) -> None:
        raw_to_curated(
            self.spark, self.zone("raw"), self.zone("curated"), lenient=self.lenient
        )

    def curate_new(self) -> None:
        curate_new_files(
            self.spark,
            self.zone("raw"),
            self.zone("curated"),
            self.zone("bookmark"),
            self.lenient,
        )

    def validate(self) -> None:
        results = validate_curated(self.spark, self.zone("curated"))
        summary = publish_tables(
            self.spark, results._asdict(), self.zone("validation")
        )["summary"].first()
        log.log(
            logging.INFO if summary.passed else logging.WARNING,
            "curated zone: %s",
            summary.asDict(),
        )

    def aggregate(self) -> None:
        refresh_analytics(
            self.spark,
            self.zone("curated"),
            self.zone("analytics"),
            self.zone("analytics_state"),
        )

    def stage(self) -> None:
        curated_to_star(self.spark, self.zone("curated"), self.zone("staging"))

    def stage_new(self) -> None:
        sync_star(read_curated(self.spark, self.zone("curated")), self.zone("staging"))

    def load(self) -> None:
        staging_path = self.zone("staging")
        warehouse_path = self.zone("warehouse")
        load_star_schema(
            self.spark,
            staging_path,
            self.schema,
            warehouse_path,
            self.slices,
            only_new_facts=True,
        )

    def report(self) -> None:
        # Re-register the tables, since an in-memory catalog loses them on restart.
        create_star_tables(self.spark, self.schema, self.zone("warehouse"))
        star = Star.in_catalog(self.spark, self.schema)
        publish_tables(
            self.spark,
            {
                name: build_report(star)
                for name, build_report in STANDARD_REPORTS.items()
            },
            self.zone("reports"),
        )


def run_full_reload(
    spark: SparkSession,
    lake_root: str,
    schema: str,
    slices: int = DEFAULT_SLICES,
    lenient: bool = False,
) -> dict[str, DataFrame]:
    """Rebuild every zone of the lake from its `raw` directory and return the written reports.

    Each stage is checkpointed in the lake's `runs` directory once its output is complete. If the previous
    reload was interrupted, this one skips the completed stages and reruns the rest, so no stage reads partial
    input; otherwise it starts from the beginning. Validation failures are logged but do not stop the run.
    """
    lake = Lake(spark, lake_root, schema, slices, lenient)
    return _run_stages(
        lake,
        "runs",
        [
            [lake.curate],
            [lake.validate, lake.aggregate, lake.stage],
            [lake.load],
            [lake.report],
        ],
    )


def run_incremental_refresh(
    spark: SparkSession,
    lake_root: str,
    schema: str,
    slices: int = DEFAULT_SLICES,
    lenient: bool = False,
) -> dict[str, DataFrame]:
    """Load raw files not processed by an earlier refresh through every zone and return the written reports.

    Existing curated rows, facts and keys are unchanged. New reviews are appended to the curated zone, the
    star schema and the warehouse and merged into the analytics tables, and product titles are updated. An
    interrupted refresh resumes like a full reload, using checkpoints in the lake's `nightly_runs` directory.
    """
    lake = Lake(spark, lake_root, schema, slices, lenient)
    stage_groups = [
        [lake.curate_new],
        [lake.validate, lake.aggregate, lake.stage_new],
        [lake.load],
        [lake.report],
    ]
    return _run_stages(lake, "nightly_runs", stage_groups)


def _run_stages(
    lake: Lake,
    checkpoint_dir: str,
    stage_groups: Sequence[Sequence[Callable[[], None]]],
) -> dict[str, DataFrame]:
    """Run the stage groups in order. Stages in a group depend only on earlier groups and run concurrently."""
    spark = lake.spark
    progress = _RunProgress(
        Logbook(spark, lake.zone(checkpoint_dir)), final_stage=lake.report.__name__
    )
    for group in stage_groups:
        run_concurrently(spark, (partial(progress.run, stage) for stage in group))

    read_tasks = (
        partial(read_parquet, spark, child_path(lake.zone("reports"), name))
        for name in STANDARD_REPORTS
    )
    return dict(zip(STANDARD_REPORTS, run_concurrently(spark, read_tasks)))


class _RunProgress:
    """Tracks the completed stages of the current run."""

    def __init__(self, checkpoint_log: Logbook, final_stage: str):
        finished_stages = checkpoint_log.last() or []
        self._finished = [] if final_stage in finished_stages else finished_stages
        self._logbook, self._lock = checkpoint_log, Lock()

    def run(self, stage: Callable[[], None]) -> None:
        if stage.__name__ in self._finished:
            log.info("keeping the finished stage %s", stage.__name__)
            return
        stage()
        with self._lock:
            self._finished.append(stage.__name__)
            self._logbook.append(self._finished)
