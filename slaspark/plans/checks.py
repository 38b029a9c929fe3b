"""Integrity checks and explanations: what the raw tables hold that the report must survive.

These jobs count or list the rows that the report silently drops or that
would distort it (repeated rows, unknown ids, unparseable dates, nicknames
matching no robot), so that a data team can see the problems before trusting
the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slaspark.functions.dates import is_blank, parse_day_first, utc_day
from slaspark.functions.text import robot_nickname, symptom_category, without_question_marks
from slaspark.operators.joins import dimension_join
from slaspark.operators.shuffles import dealt_by
from slaspark.plans.report import (
    REPORT_SQL_CTES,
    count_machines,
    mean_period_ftes,
    profile_rows_bound,
    recoded_urgency,
    scoped_tickets,
)
from slaspark.plans.tickets import DAY_FIRST_SQL, TICKETS_SQL_CTES, ingested_tickets, latest_export_rows
from slaspark.settings import DEFAULT_REPORT, ReportSettings
from slaspark.sources.tables import Tables, read_table


def _count(cond: Column) -> Column:
    return F.count_if(cond)


# ---- robot inventory -------------------------------------------------------------------


def robot_inventory_checks(spark: SparkSession, tables_dir: str, settings: ReportSettings = DEFAULT_REPORT) -> DataFrame:
    """Counts of integrity problems in the robot, role, machine and FTE tables; 0 when clean."""
    t = Tables(spark, tables_dir)
    robots, roles, machines, ftes = t.robots, t.robot_roles, t.role_machines, t.robot_ftes
    robot_ids = robots.select("assistant_id").distinct()
    role_ids = roles.select("role_id").distinct()

    id_counts = robots.groupBy("assistant_id").agg(F.count(F.lit(1)).alias("n"))
    nick_counts = robots.groupBy(F.upper("assistant_nickname").alias("nick")).agg(F.count(F.lit(1)).alias("n"))
    machine_dups = machines.groupBy("role_id", "machine").agg(F.count(F.lit(1)).alias("n"))
    month_dups = ftes.groupBy("id_componente", "anio", "mes").agg(F.count(F.lit(1)).alias("n"))

    active = robots.where(
        (F.col("assistant_type") == settings.robot_type) & (F.col("assistant_state") == settings.robot_state)
    ).select("assistant_id")
    with_machine = count_machines(roles, machines).select("assistant_id")

    figures = [
        ("robots_duplicate_id", "robots", id_counts.agg(F.sum(F.when(F.col("n") > 1, F.col("n")))).first()[0]),
        ("nickname_collision", "robots", nick_counts.agg(F.sum(F.when(F.col("n") > 1, F.col("n")))).first()[0]),
        ("roles_unknown_robot", "robot_roles", roles.join(robot_ids, "assistant_id", "left_anti").count()),
        ("machines_unknown_role", "role_machines", machines.join(role_ids, "role_id", "left_anti").count()),
        ("machines_null", "role_machines", machines.where(F.col("machine").isNull()).count()),
        ("machines_repeated", "role_machines", machine_dups.agg(F.sum(F.col("n") - 1)).first()[0]),
        (
            "ftes_unknown_robot",
            "robot_ftes",
            ftes.join(robot_ids.withColumnRenamed("assistant_id", "id_componente"), "id_componente", "left_anti").count(),
        ),
        ("ftes_null", "robot_ftes", ftes.where(F.col("ftes").isNull()).count()),
        ("ftes_repeated_month", "robot_ftes", month_dups.agg(F.sum(F.col("n") - 1)).first()[0]),
        ("active_without_machine", "robots", active.join(with_machine, "assistant_id", "left_anti").count()),
    ]
    rows = [(name, table, int(value or 0)) for name, table, value in figures]
    return spark.createDataFrame(rows, "check string, checked_table string, rows bigint")


def fte_period_coverage(spark: SparkSession, tables_dir: str, settings: ReportSettings = DEFAULT_REPORT) -> DataFrame:
    """For each active RPA robot: its FTE rows in the period, months, nulls and repeated months; zeros without rows."""
    t = Tables(spark, tables_dir)
    active = t.robots.where(
        (F.col("assistant_type") == settings.robot_type) & (F.col("assistant_state") == settings.robot_state)
    ).select("assistant_id")
    period = t.robot_ftes.where(
        (F.col("anio") == settings.fte_year) & F.col("mes").isin(list(settings.fte_months))
    )
    per_month = period.groupBy(F.col("id_componente").alias("assistant_id"), "mes").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("ftes").isNull()).alias("nulls")
    )
    per_robot = per_month.groupBy("assistant_id").agg(
        F.sum("n").cast("long").alias("rows_in_period"),
        F.count(F.lit(1)).alias("months_present"),
        F.sum("nulls").cast("long").alias("null_rows"),
        F.count_if(F.col("n") > 1).alias("repeated_months"),
    )
    figures = ("rows_in_period", "months_present", "null_rows", "repeated_months")
    return active.join(per_robot, "assistant_id", "left").select("assistant_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in figures])


def host_spellings(machines: DataFrame) -> DataFrame:
    hosts = machines.where(F.col("machine").isNotNull()).withColumn("host", F.upper("machine"))
    agg = hosts.groupBy("host").agg(
        F.array_sort(F.collect_set("machine")).alias("spellings"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("role_id").alias("roles"),
    )
    return agg.where(F.size("spellings") >= 2)


def machine_host_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts written in at least two spellings that upper-case to the same name."""
    return host_spellings(read_table(spark, tables_dir, "role_machines"))


def robots_per_host(roles: DataFrame, machines: DataFrame) -> DataFrame:
    hosts = machines.where(F.col("machine").isNotNull()).select("role_id", F.upper("machine").alias("host")).distinct()
    linked = hosts.join(roles.select("role_id", "assistant_id"), "role_id")
    agg = linked.groupBy("host").agg(
        F.count_distinct("assistant_id").alias("robots"),
        F.array_sort(F.collect_set("assistant_id")).alias("robot_ids"),
        F.count_distinct("role_id").alias("roles"),
    )
    return agg.where(F.col("robots") >= 2)


def shared_machines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts on which roles of at least two robots run, with the robots' ids."""
    t = Tables(spark, tables_dir)
    return robots_per_host(t.robot_roles, t.role_machines)


# ---- ticket export --------------------------------------------------------------------


def ticket_export_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of integrity problems in the raw export and in its current tickets."""
    export = read_table(spark, tables_dir, "ticket_export")
    # All versions of a ticket lie together, so the counts per version and per ticket need one shuffle.
    keys = dealt_by(export.select("nro_caso", "exported_at"), "nro_caso", export.count())
    per_version = keys.groupBy("nro_caso", "exported_at").agg(F.count(F.lit(1)).alias("n"))
    per_ticket = per_version.groupBy("nro_caso").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions"))
    raw = per_ticket.agg(
        F.sum("n").alias("rows_total"),
        F.sum(F.col("n") - F.col("versions")).alias("exact_repeat_rows"),
        F.sum("versions").alias("versions"),
        F.count("nro_caso").alias("tickets"),
    ).first()
    latest = latest_export_rows(export)
    typed = F.struct(
        parse_day_first("fecha_apertura").alias("o"),
        parse_day_first("fecha_resuelto").alias("r"),
    )
    cur = latest.withColumn("__d", typed)
    figures = cur.agg(
        F.count(F.lit(1)).alias("tickets"),
        _count(is_blank("fecha_apertura")).alias("open_date_missing"),
        _count(~is_blank("fecha_apertura") & F.col("__d.o").isNull()).alias("open_date_unparseable"),
        _count(~is_blank("fecha_resuelto") & F.col("__d.r").isNull()).alias("resolved_date_unparseable"),
        _count(F.col("__d.r") < F.col("__d.o")).alias("resolved_before_open"),
        _count(F.col("estado").isin("Resuelto", "Cerrado") & F.col("__d.r").isNull()).alias("resolved_state_without_date"),
        _count(~F.col("estado").isin("Resuelto", "Cerrado", "Proceso Solucion", "Abierto")).alias("state_unknown"),
        _count(F.col("resumen").isNull()).alias("summary_null"),
        _count(F.col("resumen").isNotNull() & ~F.col("resumen").contains(" - ")).alias("summary_no_separator"),
        _count(F.col("sintoma").isNull()).alias("symptom_null"),
        _count(F.col("grupo").isNull()).alias("group_null"),
        _count(F.col("urgencia").isNull()).alias("urgency_null"),
    ).first()
    rows = [
        ("rows_total", "raw", raw["rows_total"]),
        ("exact_repeat_rows", "raw", raw["exact_repeat_rows"]),
        ("superseded_versions", "raw", (raw["versions"] or 0) - (raw["tickets"] or 0)),
    ]
    rows += [(name, "current", figures[name]) for name in figures.asDict() if name != "tickets"]
    rows.insert(3, ("tickets", "current", figures["tickets"]))
    out = [(n, s, int(v or 0)) for n, s, v in rows]
    return spark.createDataFrame(out, "check string, checked_rows string, rows bigint")


def export_duplicates(export: DataFrame) -> DataFrame:
    per_version = export.groupBy("nro_caso", "exported_at").agg(F.count(F.lit(1)).alias("n"))
    per_ticket = per_version.groupBy(F.col("nro_caso").alias("case_id")).agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("exported_at").alias("first_export"),
        F.max("exported_at").alias("last_export"),
    )
    return per_ticket.where(F.col("rows") > 1).select(
        "case_id", "rows", "versions", (F.col("rows") - F.col("versions")).alias("exact_repeats"), "first_export", "last_export"
    )


def ticket_export_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets exported more than once: rows, distinct versions and exact repeats."""
    return export_duplicates(read_table(spark, tables_dir, "ticket_export"))


def late_rows(export: DataFrame, max_lag_days: int = 14) -> DataFrame:
    reference = F.coalesce(parse_day_first("fecha_resuelto"), parse_day_first("fecha_apertura"))
    versions = export.select("nro_caso", "exported_at", "fecha_apertura", "fecha_resuelto").distinct()
    judged = versions.select(
        F.col("nro_caso").alias("case_id"),
        "exported_at",
        reference.alias("reference_date"),
        F.datediff(utc_day("exported_at"), reference).cast("long").alias("lag_days"),
    )
    return judged.where(F.col("reference_date").isNotNull() & (F.col("lag_days") > max_lag_days))


def late_export_rows(spark: SparkSession, tables_dir: str, max_lag_days: int = 14) -> DataFrame:
    """Export rows whose export day is more than ``max_lag_days`` after resolution (or opening)."""
    return late_rows(read_table(spark, tables_dir, "ticket_export"), max_lag_days)


# ---- parsing and scoping views -----------------------------------------------------------


def urgency_recode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ingested ticket's urgency before and after folding into service levels."""
    tickets = ingested_tickets(read_table(spark, tables_dir, "ticket_export"))
    return tickets.select("case_id", F.col("urgency").alias("urgency_raw"), recoded_urgency("urgency").alias("urgency"))


def summary_robot_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robot nickname and symptom category parsed from every ingested ticket's text."""
    tickets = ingested_tickets(read_table(spark, tables_dir, "ticket_export"))
    return tickets.select(
        "case_id",
        robot_nickname("summary").alias("assistant_nickname"),
        without_question_marks("symptom").alias("symptom_clean"),
        symptom_category("symptom").alias("symptom_category"),
    )


def unmatched_nicknames(scoped: DataFrame, robots: DataFrame) -> DataFrame:
    """Counts per nickname that no robot has; counted before the join, so a frequent nickname is one row there."""
    named = scoped.groupBy("assistant_nickname").agg(
        F.count(F.lit(1)).alias("tickets"), F.min("open_date").alias("first_open"), F.max("open_date").alias("last_open")
    )
    return named.join(robots.select(F.upper("assistant_nickname").alias("assistant_nickname")), "assistant_nickname", "left_anti")


def unmatched_summary_nicknames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nicknames named by scoped tickets that match no robot of the inventory."""
    t = Tables(spark, tables_dir)
    return unmatched_nicknames(scoped_tickets(t.ticket_export), t.robots)


def drop_reasons(tickets: DataFrame, tables: Tables, settings: ReportSettings = DEFAULT_REPORT) -> DataFrame:
    """The first reason each ticket has no row in the SLA report; tickets without a reason are in it."""
    robots = tables.robots.withColumn("__nick", F.upper("assistant_nickname"))
    active = (F.col("assistant_type") == settings.robot_type) & (F.col("assistant_state") == settings.robot_state)
    has_machine = count_machines(tables.robot_roles, tables.role_machines).select("assistant_id", F.lit(True).alias("__m"))
    has_fte = mean_period_ftes(tables.robot_ftes, settings).select("assistant_id", F.lit(True).alias("__f"))
    flagged = robots.join(has_machine, "assistant_id", "left").join(has_fte, "assistant_id", "left")
    m = F.coalesce(F.col("__m"), F.lit(False))
    f = F.coalesce(F.col("__f"), F.lit(False))
    per_nick = flagged.groupBy(F.col("__nick").alias("assistant_nickname")).agg(
        F.max(active).alias("__active"),
        F.max(active & m).alias("__machine"),
        F.max(active & m & f).alias("__fte"),
    )
    parsed = tickets.withColumn("assistant_nickname", robot_nickname("summary", settings.separator))
    joined = dimension_join(parsed, per_nick, "assistant_nickname", "left", small_rows_bound=profile_rows_bound(tables))
    in_groups = F.col("group").isin(list(settings.scope_groups))
    resolved = F.col("state").isin(list(settings.resolved_states))
    reason = (
        F.when(~F.coalesce(in_groups, F.lit(False)), "group")
        .when(~F.coalesce(resolved, F.lit(False)), "state")
        .when(~F.coalesce(F.col("summary").startswith(settings.summary_prefix), F.lit(False)), "summary_prefix")
        .when(~F.coalesce(F.col("symptom").startswith(settings.symptom_prefix), F.lit(False)), "symptom_prefix")
        .when(F.col("__active").isNull(), "unknown_robot")
        .when(~F.col("__active"), "not_active_rpa")
        .when(~F.col("__machine"), "no_machine")
        .when(~F.col("__fte"), "no_fte")
        .when(F.col("resolved_date").isNull(), "no_resolved_date")
    )
    early = F.col("reason").isin("group", "state", "summary_prefix")
    out = joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return out.select(
        "case_id",
        F.when(early, F.lit(None).cast("string")).otherwise(F.col("assistant_nickname")).alias("assistant_nickname"),
        "reason",
    )


def report_drop_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each current ticket is missing from the SLA report (first failing rule)."""
    t = Tables(spark, tables_dir)
    return drop_reasons(ingested_tickets(t.ticket_export), t)


# ---- DuckDB statements of the same results, used to test the jobs ---------------------

FTE_PERIOD_COVERAGE_SQL = """WITH per_month AS (
    SELECT id_componente AS assistant_id, mes, count(*) AS n, count(*) FILTER (WHERE ftes IS NULL) AS nulls
    FROM robot_ftes WHERE anio = 2022 AND mes IN (10, 11, 12) GROUP BY ALL
)
SELECT r.assistant_id, coalesce(m.rows_in_period, 0) AS rows_in_period, coalesce(m.months_present, 0) AS months_present,
       coalesce(m.null_rows, 0) AS null_rows, coalesce(m.repeated_months, 0) AS repeated_months
FROM robots r LEFT JOIN (
    SELECT assistant_id, CAST(sum(n) AS BIGINT) AS rows_in_period, count(*) AS months_present,
           CAST(sum(nulls) AS BIGINT) AS null_rows, count(*) FILTER (WHERE n > 1) AS repeated_months
    FROM per_month GROUP BY assistant_id
) m ON m.assistant_id = r.assistant_id
WHERE r.assistant_type = 'RPA' AND r.assistant_state = 'Activo'"""

MACHINE_HOST_VARIANTS_SQL = """SELECT upper(machine) AS host, list_sort(list(DISTINCT machine)) AS spellings,
       count(*) AS rows, count(DISTINCT role_id) AS roles
FROM role_machines WHERE machine IS NOT NULL
GROUP BY upper(machine) HAVING count(DISTINCT machine) >= 2"""

SHARED_MACHINES_SQL = """SELECT upper(m.machine) AS host, count(DISTINCT r.assistant_id) AS robots,
       list_sort(list(DISTINCT r.assistant_id)) AS robot_ids, count(DISTINCT m.role_id) AS roles
FROM role_machines m JOIN robot_roles r ON r.role_id = m.role_id
WHERE m.machine IS NOT NULL
GROUP BY upper(m.machine) HAVING count(DISTINCT r.assistant_id) >= 2"""

TICKET_EXPORT_DUPLICATES_SQL = """SELECT nro_caso AS case_id, count(*) AS rows, count(DISTINCT exported_at) AS versions,
       count(*) - count(DISTINCT exported_at) AS exact_repeats, min(exported_at) AS first_export,
       max(exported_at) AS last_export
FROM ticket_export GROUP BY nro_caso HAVING count(*) > 1"""

LATE_EXPORT_ROWS_SQL = f"""WITH versions AS (
    SELECT DISTINCT nro_caso, exported_at, fecha_apertura, fecha_resuelto FROM ticket_export
),
dated AS (
    SELECT nro_caso AS case_id, exported_at,
           coalesce({DAY_FIRST_SQL.format('fecha_resuelto')}, {DAY_FIRST_SQL.format('fecha_apertura')}) AS reference_date
    FROM versions
)
SELECT case_id, exported_at, reference_date,
       CAST(CAST(timezone('UTC', exported_at) AS DATE) - reference_date AS BIGINT) AS lag_days
FROM dated
WHERE reference_date IS NOT NULL AND CAST(timezone('UTC', exported_at) AS DATE) - reference_date > 14"""

URGENCY_RECODE_SQL = f"""WITH {TICKETS_SQL_CTES}
SELECT case_id, urgency AS urgency_raw,
       CASE urgency WHEN 'Alta' THEN 'Inmediata' WHEN 'No es urgente' THEN 'Puede Esperar' ELSE urgency END AS urgency
FROM ingested"""

SUMMARY_ROBOT_PARSE_SQL = f"""WITH {TICKETS_SQL_CTES}
SELECT case_id,
       upper(CASE WHEN strpos(summary, ' - ') > 0 THEN substr(summary, 1, strpos(summary, ' - ') - 1)
                  ELSE summary END) AS assistant_nickname,
       replace(symptom, '?', '') AS symptom_clean,
       string_split(replace(symptom, '?', ''), ' - ')[2] AS symptom_category
FROM ingested"""

UNMATCHED_SUMMARY_NICKNAMES_SQL = f"""WITH {REPORT_SQL_CTES}
SELECT assistant_nickname, count(*) AS tickets, min(open_date) AS first_open, max(open_date) AS last_open
FROM scoped
WHERE assistant_nickname NOT IN (SELECT upper(assistant_nickname) FROM robots)
GROUP BY assistant_nickname"""
