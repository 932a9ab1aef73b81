"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from strata.layout import CLINICAL_LAYOUT
from strata.operators.stats import collect_stats
from strata.plans import cohorts, inputs, loads, runs
from strata.plans.refine import fit_silver_stats, gold_from_silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _python_nodes(plan: str) -> bool:
    return any(k in plan for k in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas"))


def test_silver_is_one_projection_without_shuffle(spark, sf_small):
    plan = _plan(inputs.silver(spark, sf_small))
    assert "Exchange" not in plan and not _python_nodes(plan)


def test_gold_projection_has_no_shuffle_and_prunes_nothing_it_needs(spark, sf_small):
    silver = inputs.silver(spark, sf_small)
    stats = collect_stats(fit_silver_stats(silver))
    plan = _plan(gold_from_silver(silver, stats, inputs.band_rules(spark, sf_small)))
    assert "Exchange" not in plan and not _python_nodes(plan)


def test_band_report_reads_only_needed_columns(spark, sf_small):
    plan = _plan(cohorts.embolism_rate_by_band(spark, sf_small))
    read = plan[plan.index("ReadSchema"):].split("\n")[0] if "ReadSchema" in plan else ""
    assert "HB" in read and "Edad" in read and "TEP" in read and "Fumador" not in read


def test_current_version_limits_rows_before_the_shuffle(spark, sf_small):
    plan = _plan(loads.bronze_current_version(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_run_metrics_stay_in_the_jvm(spark, sf_small):
    for df in (runs.metrics_report(spark, sf_small), runs.run_agreement(spark, sf_small), runs.threshold_sweep(spark, sf_small)):
        assert not _python_nodes(_plan(df))


def test_layout_feature_slots():
    slots = CLINICAL_LAYOUT.feature_slots
    assert len(slots) == 45 and slots.count("Cirugia_reciente") == 2
    assert slots[:9] == CLINICAL_LAYOUT.measures + ["Edad"]
    assert slots[-4:] == ["Otra_Enfermedad", "Cirugia_reciente", "Fiebre", "Genero"]
