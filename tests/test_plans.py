"""Physical-plan properties: pruned scans, pushed filters, JVM-only reports."""

from __future__ import annotations

import contextlib
import io

import pytest

from cohortlens.operators import features as feat
from cohortlens.plans import cohort
from cohortlens.plans.catalog import jobs
from tests.conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def test_feature_plan_prunes_and_pushes(spark):
    folder = data_dir("sf0.01")
    summary = feat.patient_event_summary(
        cohort.source(spark, folder, "encounters"), cohort.source(spark, folder, "conditions"),
        cohort.source(spark, folder, "medications"), cohort.source(spark, folder, "observations"))
    plan = _plan(summary)
    assert "PushedFilters: [In(ENCOUNTERCLASS" in plan or "In(ENCOUNTERCLASS" in plan
    assert "ReadSchema: struct<PATIENT:string,DESCRIPTION:string,VALUE:string>" in plan
    assert "ReadSchema: struct<PATIENT:string>" in plan
    # One exchange: all event tables are aggregated in a single shuffle.
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("name", ["cohort_kpis", "mortality_by_group", "age_box_by_outcome",
                                  "top_conditions", "note_keyword_frequency", "feature_auc",
                                  "parse_score_requests", "encounter_cost_histogram"])
def test_reports_run_in_the_jvm(spark, name):
    plan = _plan(jobs()[name](spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_group_sample_limits_before_the_shuffle(spark):
    plan = _plan(jobs()["observation_value_sample"](spark, data_dir("sf0.01")))
    assert plan.count("WindowGroupLimit") >= 2
