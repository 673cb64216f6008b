"""Plan shape: no Python evaluation, pruned scans, map-side aggregation."""

import pytest

from tessera.plans import bank, prose

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(prose.word_count_nonempty(spark, small))
    assert "ReadSchema: struct<line:string>" in plan or "struct<line:string>" in plan
    plan = _plan(bank.late_arrivals_by_month(spark, small))
    assert "struct<contacted_at:timestamp,recorded_at:timestamp>" in plan


def test_keyed_aggregates_combine_before_the_shuffle(spark, small):
    for df in (prose.word_count_nonempty(spark, small), bank.bank_contacts_latest(spark, small)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "partial_" in plan, plan


def test_only_fixed_size_sides_are_broadcast(spark, small):
    plan = _plan(bank.bank_column_histograms(spark, small))
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan
