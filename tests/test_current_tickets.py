"""Current tickets among which a condition holds, on export rows invented for the tests."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from slaspark.plans import deadlines, report
from slaspark.plans.tickets import ingested_tickets
from slaspark.schemas import TICKET_EXPORT

MESA = "Mesa Soporte Automatizacion Nivel 1"


def row(case, day, state="Resuelto", group=MESA, opened="1/3/2022", resolved="4/3/2022"):
    return (case, state, "agente.a", group, "Alta", "ACIS - Red - corte", "RPAX - error", opened, resolved, dt.datetime(2022, 3, day))


ROWS = [
    row(1, 5), row(1, 6, "Abierto"),  # no longer resolved
    row(2, 5, "Abierto"), row(2, 6),  # resolved by now
    row(3, 5), row(3, 6, group=None),  # the condition is null for the latest version
    row(4, 5), row(4, 6, opened="31/2/2022"),  # the latest version has no usable date
    row(5, 5), row(5, 5), row(5, 4, "Abierto"),  # a copy
    row(6, 5, opened="1/9/2023"),
    row(None, 5), row(None, 6, "Abierto"),
]


@pytest.mark.parametrize("condition", [report.in_scope, lambda: F.col("state") == "Abierto", lambda: F.col("open_date") <= "2022-12-31", lambda: F.lit(None).cast("boolean")])
def test_a_condition_is_judged_on_the_latest_version(spark, condition):
    condition = condition()
    export = spark.createDataFrame(ROWS, TICKET_EXPORT).repartition(3)
    want, got = ingested_tickets(export).where(condition), ingested_tickets(export, condition)
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


@pytest.mark.parametrize(
    "job",
    [report.scoped_cases, deadlines.sla_due_dates, deadlines.open_backlog_by_robot, report.report_from_tables],
)
def test_rows_outside_the_result_are_shuffled_without_their_texts(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    before = plan[plan.index("RepartitionByExpression [nro_caso"):]
    assert re.search(r"CASE WHEN __kept#\d+ THEN resumen#\d+ END AS resumen", before)
