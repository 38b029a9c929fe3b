"""Each job against an independent DuckDB statement of its result, on the sf0.01 tables."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from slaspark.plans import calendar, checks, report, summaries, tickets

TABLES = ("ticket_export", "robots", "robot_roles", "role_machines", "robot_ftes", "holiday_calendar")

CASES = {
    "current_ticket_state": (tickets.current_ticket_state, tickets.CURRENT_TICKET_STATE_SQL),
    "ticket_export_ingest": (tickets.ticket_export_ingest, tickets.TICKET_EXPORT_INGEST_SQL),
    "holiday_calendar_load": (calendar.holiday_calendar_load, calendar.HOLIDAY_CALENDAR_LOAD_SQL),
    "case_business_days": (calendar.case_business_days, calendar.CASE_BUSINESS_DAYS_SQL),
    "business_day_calendar": (calendar.business_day_calendar, calendar.BUSINESS_DAY_CALENDAR_SQL),
    "scoped_cases": (report.scoped_cases, report.SCOPED_CASES_SQL),
    "machines_per_robot": (report.machines_per_robot, report.MACHINES_PER_ROBOT_SQL),
    "period_mean_ftes": (report.period_mean_ftes, report.PERIOD_MEAN_FTES_SQL),
    "robot_profile": (report.robot_profile, report.ROBOT_PROFILE_SQL),
    "enriched_cases": (report.enriched_cases, report.ENRICHED_CASES_SQL),
    "sla_case_report": (report.sla_case_report, report.SLA_CASE_REPORT_SQL),
    "case_sla_compliance": (report.case_sla_compliance, report.CASE_SLA_COMPLIANCE_SQL),
    "robot_urgency_shares": (report.robot_urgency_shares, report.ROBOT_URGENCY_SHARES_SQL),
    "robot_compliance_summary": (summaries.robot_compliance_summary, summaries.ROBOT_COMPLIANCE_SUMMARY_SQL),
    "group_month_compliance": (summaries.group_month_compliance, summaries.GROUP_MONTH_COMPLIANCE_SQL),
    "urgency_compliance_summary": (summaries.urgency_compliance_summary, summaries.URGENCY_COMPLIANCE_SUMMARY_SQL),
    "symptom_category_counts": (summaries.symptom_category_counts, summaries.SYMPTOM_CATEGORY_COUNTS_SQL),
    "top_robots_by_tickets": (summaries.top_robots_by_tickets, summaries.TOP_ROBOTS_BY_TICKETS_SQL),
    "assignee_workload": (summaries.assignee_workload, summaries.ASSIGNEE_WORKLOAD_SQL),
    "tickets_per_fte": (summaries.tickets_per_fte, summaries.TICKETS_PER_FTE_SQL),
    "rolling_robot_compliance": (summaries.rolling_robot_compliance, summaries.ROLLING_ROBOT_COMPLIANCE_SQL),
    "sla_policy_what_if": (summaries.sla_policy_what_if, summaries.SLA_POLICY_WHAT_IF_SQL),
    "fte_period_coverage": (checks.fte_period_coverage, checks.FTE_PERIOD_COVERAGE_SQL),
    "machine_host_variants": (checks.machine_host_variants, checks.MACHINE_HOST_VARIANTS_SQL),
    "shared_machines": (checks.shared_machines, checks.SHARED_MACHINES_SQL),
    "ticket_export_duplicates": (checks.ticket_export_duplicates, checks.TICKET_EXPORT_DUPLICATES_SQL),
    "late_export_rows": (checks.late_export_rows, checks.LATE_EXPORT_ROWS_SQL),
    "urgency_recode": (checks.urgency_recode, checks.URGENCY_RECODE_SQL),
    "summary_robot_parse": (checks.summary_robot_parse, checks.SUMMARY_ROBOT_PARSE_SQL),
    "unmatched_summary_nicknames": (checks.unmatched_summary_nicknames, checks.UNMATCHED_SUMMARY_NICKNAMES_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf01}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, duck, sf01, name):
    job, sql = CASES[name]
    df = job(spark, sf01)
    cur = duck.execute(sql)
    expected_cols = [d[0] for d in cur.description]
    expected = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)
    assert df.columns == expected_cols
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    assert len(got) == len(expected)
    mismatches = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not mismatches, mismatches[:5]
