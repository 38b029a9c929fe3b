"""Reasons why tickets are missing from the report, against the rules applied one by one in Python."""

from __future__ import annotations

import pytest

from slaspark.plans.checks import report_drop_reasons
from slaspark.plans.report import report_from_tables
from slaspark.plans.tickets import ingested_tickets
from slaspark.settings import DEFAULT_REPORT
from slaspark.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_ticket_is_reported_or_has_its_first_reason(spark, data_root, folder):
    tables_dir = str(data_root / folder)
    tables = Tables(spark, tables_dir)
    robots = tables.robots.collect()
    machines = {r["role_id"] for r in tables.role_machines.where("machine is not null").collect()}
    hosted = {r["assistant_id"] for r in tables.robot_roles.collect() if r["role_id"] in machines}
    paid = {r["id_componente"] for r in tables.robot_ftes.where("anio = 2022 and mes in (10, 11, 12)").collect()}

    def reason(t):
        if t["group"] not in DEFAULT_REPORT.scope_groups:
            return None, "group"
        if t["state"] not in ("Resuelto", "Cerrado"):
            return None, "state"
        if not (t["summary"] or "").startswith("RPA"):
            return None, "summary_prefix"
        name = t["summary"].split(" - ")[0].upper()
        if not (t["symptom"] or "").startswith("ACIS"):
            return name, "symptom_prefix"
        named = [r for r in robots if r["assistant_nickname"].upper() == name]
        active = {r["assistant_id"] for r in named if r["assistant_type"] == "RPA" and r["assistant_state"] == "Activo"}
        steps = ((named, "unknown_robot"), (active, "not_active_rpa"), (active & hosted, "no_machine"), (active & hosted & paid, "no_fte"), (t["resolved_date"], "no_resolved_date"))
        return name, next((why for found, why in steps if not found), None)

    tickets = ingested_tickets(tables.ticket_export).collect()
    want = {t["case_id"]: reason(t) for t in tickets}
    got = {r["case_id"]: (r["assistant_nickname"], r["reason"]) for r in report_drop_reasons(spark, tables_dir).collect()}
    assert got == {case: why for case, why in want.items() if why[1]}
    assert {r[0] for r in report_from_tables(spark, tables_dir).select("case_id").collect()} == set(want) - set(got)
