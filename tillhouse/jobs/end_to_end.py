"""Restartable end-to-end pipeline from uploaded files to catalog tables and reports."""

import logging
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from tillhouse.filesystem import Folder
from tillhouse.functions.numbers import row_count
from tillhouse.jobs.curate import curate
from tillhouse.jobs.report import publish_reports
from tillhouse.jobs.stage import stage_uploads
from tillhouse.plans.parallel import map_concurrently
from tillhouse.plans.scratch import temporary_folder
from tillhouse.sources.catalog import register
from tillhouse.sources.lake import Lake
from tillhouse.sources.uploads import KindRules, Sources, read_uploads
from tillhouse.sources.zone import Zone

log = logging.getLogger(__name__)

STAGES = ("stage", "curate", "report")


def _fingerprint_sources(
    spark: SparkSession, sources: Sources, kinds: KindRules
) -> str:
    """Return a fingerprint that changes if a file is added, removed, re-uploaded or reclassified."""
    with temporary_folder(spark, "listing") as folder:
        listing = read_uploads(spark, sources, folder, kinds).drop("content")
        count, digest = listing.agg(
            row_count(), bit_xor(xxhash64(*listing.columns))
        ).first()
    return f"{count} files, digest {digest}"


def run_all(
    spark: SparkSession,
    sources: Sources,
    target: str,
    database: str = "tillhouse",
    strict: bool = False,
    stop_after: str = STAGES[-1],
    kinds: KindRules = (),
) -> dict[str, dict[str, int]]:
    """Run stage, curate and report in order, and return row counts by stage and table.

    Each stage writes a completion marker to the lake with its row counts and input version. Later
    runs skip the stage if its input is unchanged; otherwise they rerun it and all downstream stages.
    """
    lake = Lake(target)
    runs_folder = Folder(spark, lake.runs)

    def run_report_stage() -> dict[str, int]:
        report_dfs = publish_reports(spark, database, lake.reports)
        return dict(
            map_concurrently(
                spark, lambda name: (name, report_dfs[name].count()), report_dfs
            )
        )

    stage_runners = {
        "stage": lambda: stage_uploads(spark, sources, target, strict, kinds).written,
        "curate": lambda: curate(spark, lake.staging, target, strict),
        "report": run_report_stage,
    }
    version = f"{_fingerprint_sources(spark, sources, kinds)}, strict {strict}"
    counts = {}
    for stage in STAGES[: STAGES.index(stop_after) + 1]:
        if stage == "report":
            # The catalog may have been created after the lake, so register the tables on every run.
            register(Zone(spark, lake.processed), database)
        marker = runs_folder.read_note(f"{stage}.json")
        if marker and marker["input"] == version:
            log.info("Skipping %s, which has finished on this input", stage)
        else:
            if marker:
                runs_folder.write_note(f"{stage}.json", {})
            marker = {
                "input": version,
                "rows": stage_runners[stage](),
                "output": uuid.uuid4().hex,
            }
            runs_folder.write_note(f"{stage}.json", marker)
        version, counts[stage] = marker["output"], marker["rows"]
    return counts
