"""Full refresh: run collect, clean, load and analysis in order, restartable at any point."""

import logging

from pyspark.sql import SparkSession

from finpanel.plans.analysis import run_analysis
from finpanel.plans.clean import run_clean
from finpanel.plans.collect import run_collect
from finpanel.plans.load import run_load
from finpanel.sources.releases import (
    Release,
    require_latest_release,
    find_latest_release,
)

log = logging.getLogger(__name__)

STAGES = {
    "collect": run_collect,
    "clean": run_clean,
    "load": run_load,
    "analysis": run_analysis,
}


def run_refresh(
    spark: SparkSession, data_dir: str, root: str, run_id: str, stage: str | None = None
) -> dict[str, Release]:
    """Run all stages, or only ``stage``, writing to ``<root>/<stage>``, and return their releases.

    Each stage reads only its upstream release. A stage is skipped if this ``run_id`` has already
    built it from the same release, so rerunning after an interruption resumes the run.
    """
    if stage is not None and stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; choose from {', '.join(STAGES)}")
    stages = list(STAGES) if stage is None else [stage]
    return {name: _run_stage(spark, name, data_dir, root, run_id) for name in stages}


def _run_stage(
    spark: SparkSession, stage: str, data_dir: str, root: str, run_id: str
) -> Release:
    stage_names = list(STAGES)
    if stage == stage_names[0]:
        source, built_from = data_dir, data_dir
    else:
        source = f"{root}/{stage_names[stage_names.index(stage) - 1]}"
        built_from = require_latest_release(spark, source).name
    output = f"{root}/{stage}"
    tags = {"run_id": run_id, "built_from": built_from}
    latest_release = find_latest_release(spark, output)
    if latest_release and latest_release.tags == tags:
        log.info("%s is already done for run %s", stage, run_id)
        return latest_release
    log.info("running %s", stage)
    return STAGES[stage](spark, source, output, tags)
