"""Plan shape: no Python UDFs, no nested-loop or cartesian joins, no single-partition exchange."""

from __future__ import annotations

import re

import pytest

from stowage.plans import jobs

BAD = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
AGGREGATES = ("HashAggregate", "ObjectHashAggregate", "SortAggregate")

JOBS = ["unit_table", "tenant_table", "rental_contract_table", "rental_invoice_table", "rental_invoice_table_compat",
        "constraint_audit_report", "column_profile", "keyed_rent_roll", "file_count_reconciliation"]


def plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def serial_exchanges(text: str) -> list[str]:
    """Single-partition exchanges whose input is not a partial aggregate (one row per task)."""
    tree, _, details = text.partition("\n\n\n")
    single = set(re.findall(r"\((\d+)\) Exchange\nInput [^\n]*\nArguments: SinglePartition", details))
    lines = tree.splitlines()
    bad = []
    for i, line in enumerate(lines):
        m = re.search(r"Exchange \((\d+)\)", line)
        if m and m.group(1) in single:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if not any(a in child for a in AGGREGATES):
                bad.append(line.strip())
    return bad


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_slow_or_serial_operators(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not [b for b in BAD if b in text]
    assert not serial_exchanges(text)


def test_serial_exchange_check_catches_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert serial_exchanges(plan_text(df))


def test_staging_pushes_column_pruning_to_the_scan(spark, sf0001):
    text = plan_text(jobs.late_lines(spark, sf0001))
    assert "ReadSchema: struct<line_id:bigint,file_name:string,extracted_at:timestamp_ntz>" in text
