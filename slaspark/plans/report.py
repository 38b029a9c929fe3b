"""The SLA report: scope tickets, profile robots, enrich and flag compliance.

Data flow::

    ingested tickets ─ recode urgency, scope, parse text ─┐
    roles ⋈ machines ─ distinct hosts per robot ──┐       │
    active RPA robots ────────────────────────────⋈──────⋈─ SLA flags ─► report
    FTEs ─ mean over the period ──────────────────┘   (nickname)

Dimensions are reduced to one row per robot before they meet the tickets,
which fixes the grain and keeps the ticket-side join a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slaspark.functions.business_days import BusinessCalendar
from slaspark.functions.text import robot_nickname, symptom_category, without_question_marks
from slaspark.operators.joins import dimension_join
from slaspark.operators.shares import category_shares_long, category_shares_wide, levels_of, pair_counts, share_columns
from slaspark.plans.calendar import CALENDAR_SQL_CTES, load_calendar
from slaspark.plans.tickets import TICKETS_SQL_CTES, ingested_tickets
from slaspark.settings import DEFAULT_REPORT, ReportSettings
from slaspark.sources.storage import dataset_dir, publish, stored
from slaspark.sources.tables import Tables, read_table

SCOPED_COLUMNS = (
    "case_id",
    "state",
    "assignee",
    "group",
    "urgency",
    "symptom",
    "summary",
    "open_date",
    "resolved_date",
    "assistant_nickname",
    "symptom_category",
)
PROFILE_TAIL = (
    "assistant_id",
    "assistant_bia",
    "assistant_state",
    "assistant_type",
    "assistant_advantage",
    "machine",
    "ftes",
)
ENRICHED_COLUMNS = SCOPED_COLUMNS + PROFILE_TAIL
REPORT_COLUMNS = ENRICHED_COLUMNS + ("sla_days", "business_days", "compliance")


def _map_lookup(c: Column, mapping: dict) -> Column:
    """Value of ``c`` in ``mapping``, null when unmapped or null."""
    out = F.lit(None)
    for k, v in mapping.items():
        out = F.when(c == F.lit(k), F.lit(v)).otherwise(out)
    return out


def recoded_urgency(c: Column | str = "urgency", settings: ReportSettings = DEFAULT_REPORT) -> Column:
    """Fold urgency spellings into service levels; any other value, null included, passes through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(_map_lookup(c, settings.recode_map), c)


def sla_days_for(c: Column | str = "urgency", settings: ReportSettings = DEFAULT_REPORT) -> Column:
    """Allowed business days of a service level, null for any other value."""
    c = F.col(c) if isinstance(c, str) else c
    return _map_lookup(c, settings.sla_map).cast("long")


def in_scope(settings: ReportSettings = DEFAULT_REPORT) -> Column:
    """Resolved tickets of the scope groups whose texts carry the robot and symptom prefixes.

    Exact, case-sensitive tests on untrimmed text; a null fails every test.
    """
    return (
        F.col("group").isin(list(settings.scope_groups))
        & F.col("state").isin(list(settings.resolved_states))
        & F.col("summary").startswith(settings.summary_prefix)
        & F.col("symptom").startswith(settings.symptom_prefix)
    )


def scope_cases(tickets: DataFrame, settings: ReportSettings = DEFAULT_REPORT, also: Sequence[str] = ()) -> DataFrame:
    """Recode urgency, keep in-scope tickets and parse nickname and symptom category; columns in ``also`` are kept too."""
    recoded = tickets.withColumn("urgency", recoded_urgency("urgency", settings))
    kept = recoded.where(in_scope(settings))
    return kept.select(
        "case_id",
        "state",
        "assignee",
        "group",
        "urgency",
        without_question_marks("symptom").alias("symptom"),
        "summary",
        "open_date",
        "resolved_date",
        robot_nickname("summary", settings.separator).alias("assistant_nickname"),
        symptom_category("symptom", settings.separator).alias("symptom_category"),
        *also,
    )


def scoped_tickets(export: DataFrame, settings: ReportSettings = DEFAULT_REPORT) -> DataFrame:
    """The in-scope tickets of an export, as ``scope_cases`` gives them."""
    return scope_cases(ingested_tickets(export, in_scope(settings)), settings)


def count_machines(roles: DataFrame, machines: DataFrame) -> DataFrame:
    """Distinct upper-cased hosts per robot over its roles' non-null machines."""
    hosts = machines.where(F.col("machine").isNotNull()).select("role_id", F.upper("machine").alias("host"))
    # Deduplicate (role, host) before the join so repeated rows never cross the shuffle.
    hosts = hosts.distinct()
    linked = hosts.join(roles.select("role_id", "assistant_id"), "role_id")
    return linked.groupBy("assistant_id").agg(F.count_distinct("host").alias("machines"))


def mean_period_ftes(ftes: DataFrame, settings: ReportSettings = DEFAULT_REPORT) -> DataFrame:
    """Mean of the non-null FTEs per robot over the period's rows; repeated months count twice."""
    period = ftes.where((F.col("anio") == settings.fte_year) & F.col("mes").isin(list(settings.fte_months)))
    return period.groupBy(F.col("id_componente").alias("assistant_id")).agg(F.avg("ftes").alias("ftes"))


def build_profile(
    robots: DataFrame, machine_counts: DataFrame, period_ftes: DataFrame, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Active robots of the profiled type with upper-cased nickname, host count and mean FTEs."""
    active = robots.where(
        (F.col("assistant_type") == settings.robot_type) & (F.col("assistant_state") == settings.robot_state)
    ).withColumn("assistant_nickname", F.upper("assistant_nickname"))
    profile = active.join(machine_counts.withColumnRenamed("machines", "machine"), "assistant_id").join(
        period_ftes, "assistant_id"
    )
    return profile.select(
        "assistant_id",
        "assistant_nickname",
        "assistant_bia",
        "assistant_state",
        "assistant_type",
        "assistant_advantage",
        "machine",
        "ftes",
    )


def profile_rows_bound(tables: Tables) -> int:
    """Upper bound on the profile's rows: the robots' rows, counted from file metadata."""
    return tables.robots.count()


def profile_from_tables(tables: Tables, settings: ReportSettings = DEFAULT_REPORT) -> DataFrame:
    return build_profile(
        tables.robots,
        count_machines(tables.robot_roles, tables.role_machines),
        mean_period_ftes(tables.robot_ftes, settings),
        settings,
    )


def enrich_cases(scoped: DataFrame, profile: DataFrame, profile_rows_bound: int | None = None, also: Sequence[str] = ()) -> DataFrame:
    """Join each scoped ticket to every profile row with its nickname; unmatched tickets drop.

    ``profile_rows_bound``, when known, is an upper bound on the profile's rows
    that spares counting the profile before choosing the join.
    """
    joined = dimension_join(scoped, profile, "assistant_nickname", "inner", small_rows_bound=profile_rows_bound)
    return joined.select(*ENRICHED_COLUMNS, *also)


def add_sla(df: DataFrame, calendar: BusinessCalendar, settings: ReportSettings = DEFAULT_REPORT) -> DataFrame:
    """Add allowed days, elapsed business days and the 0/1 compliance flag.

    The limit is inclusive, a negative duration complies, and a level without a
    service level never complies.
    """
    flagged = calendar.with_business_days(df.withColumn("sla_days", sla_days_for("urgency", settings)), "open_date", "resolved_date")
    compliant = F.when(F.col("business_days") <= F.col("sla_days"), F.lit(1)).otherwise(F.lit(0))
    return flagged.withColumn("compliance", compliant.cast("int"))


def build_report(
    tickets: DataFrame,
    tables: Tables,
    calendar: BusinessCalendar,
    settings: ReportSettings = DEFAULT_REPORT,
    also: Sequence[str] = (),
) -> DataFrame:
    """Report rows for ``tickets`` (typed tickets): one per ticket and matching robot, with the tickets' columns in ``also``."""
    enriched = enrich_cases(
        scope_cases(tickets, settings, also), profile_from_tables(tables, settings), profile_rows_bound(tables), also
    )
    resolved = enriched.where(F.col("resolved_date").isNotNull())
    return add_sla(resolved, calendar, settings).select(*REPORT_COLUMNS, *also)


def report_from_tables(spark: SparkSession, tables_dir: str, settings: ReportSettings = DEFAULT_REPORT) -> DataFrame:
    tables = Tables(spark, tables_dir)
    return build_report(ingested_tickets(tables.ticket_export, in_scope(settings)), tables, load_calendar(spark, tables_dir), settings)


# ---- jobs over a dataset folder -------------------------------------------------


def scoped_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved in-scope tickets with recoded urgency, nickname and symptom category."""
    return scoped_tickets(read_table(spark, tables_dir, "ticket_export"))


def machines_per_robot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct case-insensitive hosts per robot across its roles."""
    tables = Tables(spark, tables_dir)
    return count_machines(tables.robot_roles, tables.role_machines)


def period_mean_ftes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean FTEs per robot over the report period."""
    return mean_period_ftes(read_table(spark, tables_dir, "robot_ftes"))


def robot_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active RPA robots with host count and period mean FTEs."""
    return profile_from_tables(Tables(spark, tables_dir))


def enriched_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoped tickets joined to the profile of the robot their summary names."""
    tables = Tables(spark, tables_dir)
    return enrich_cases(
        scoped_tickets(tables.ticket_export), profile_from_tables(tables), profile_rows_bound(tables)
    )


def sla_case_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SLA report: enriched resolved tickets with their robot's share of each service level, and compliance."""
    return full_report(report_from_tables(spark, tables_dir))


def case_sla_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SLA flags of every scoped ticket with a resolved date.

    The scoped tickets are published once, split by ``quarantined``: those without a
    resolved date are set aside there, and the others are read back and flagged.
    """
    scoped = scoped_tickets(read_table(spark, tables_dir, "ticket_export"))
    split = scoped.withColumn("quarantined", F.col("resolved_date").isNull())
    published = publish(split, f"{dataset_dir(spark, tables_dir, 'sla')}/scoped", ["quarantined"])
    resolved = spark.read.schema(split.schema).parquet(published).where("not quarantined")
    return add_sla(resolved, load_calendar(spark, tables_dir)).select("case_id", "urgency", "sla_days", "business_days", "compliance")


def robot_urgency_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each robot nickname's urgency mix over its report rows, for every level seen."""
    counts = pair_counts(report_from_tables(spark, tables_dir), "assistant_nickname", "urgency")
    return category_shares_long(counts, "assistant_nickname", "urgency", levels_of(counts, "urgency"))


def urgency_share_report(report: DataFrame, levels: list[str] | None = None) -> DataFrame:
    """The report with one ``urgency_<level>`` share column per level, inserted before the SLA columns.

    Levels default to the distinct non-null urgencies of the report rows.  Names that
    differ only in case get a number.  The report's rows are written once and read twice.
    """
    report = stored(report, "report")
    counts = pair_counts(report, "assistant_nickname", "urgency")
    columns = share_columns(levels_of(counts, "urgency") if levels is None else levels, "urgency_")
    shares = category_shares_wide(counts, "assistant_nickname", "urgency", columns)
    joined = dimension_join(report, shares, "assistant_nickname", "inner")
    share_cols = [F.col("`" + name.replace("`", "``") + "`") for name in columns.values()]
    return joined.select(*ENRICHED_COLUMNS, *share_cols, "sla_days", "business_days", "compliance")


def full_report(report: DataFrame, settings: ReportSettings = DEFAULT_REPORT) -> DataFrame:
    """The report with its robots' shares of the service levels, which are the same columns whatever the tickets."""
    return urgency_share_report(report, list(settings.sla_map))


def dynamic_urgency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with one share column per urgency level observed among its rows."""
    return urgency_share_report(report_from_tables(spark, tables_dir))


# ---- DuckDB statements of the same results, used to test the jobs ---------------------

# scoped: recoded, filtered and parsed; profile: active RPA robots with host count
# and period FTEs; enriched: the join; report: resolved rows with SLA flags.
REPORT_SQL_CTES = f"""{TICKETS_SQL_CTES}, {CALENDAR_SQL_CTES},
scoped AS (
    SELECT case_id, state, assignee, "group",
           CASE urgency WHEN 'Alta' THEN 'Inmediata' WHEN 'No es urgente' THEN 'Puede Esperar' ELSE urgency END AS urgency,
           replace(symptom, '?', '') AS symptom, summary, open_date, resolved_date,
           upper(CASE WHEN strpos(summary, ' - ') > 0 THEN substr(summary, 1, strpos(summary, ' - ') - 1)
                      ELSE summary END) AS assistant_nickname,
           string_split(replace(symptom, '?', ''), ' - ')[2] AS symptom_category
    FROM ingested
    WHERE "group" IN ('Mesa Soporte Automatizacion Nivel 1',
                      'Operaciones Robots Soporte Especializado Plataformas',
                      'Soporte en Sitio Plataformas Digitales')
      AND state IN ('Resuelto', 'Cerrado')
      AND starts_with(summary, 'RPA') AND starts_with(symptom, 'ACIS')
),
machine_counts AS (
    SELECT r.assistant_id, CAST(count(DISTINCT upper(m.machine)) AS BIGINT) AS machines
    FROM role_machines m JOIN robot_roles r ON m.role_id = r.role_id
    WHERE m.machine IS NOT NULL
    GROUP BY r.assistant_id
),
period_ftes AS (
    SELECT id_componente AS assistant_id, avg(ftes) AS ftes
    FROM robot_ftes WHERE anio = 2022 AND mes IN (10, 11, 12)
    GROUP BY id_componente
),
profile AS (
    SELECT b.assistant_id, upper(b.assistant_nickname) AS assistant_nickname, b.assistant_bia,
           b.assistant_state, b.assistant_type, b.assistant_advantage, mc.machines AS machine, pf.ftes
    FROM robots b JOIN machine_counts mc ON mc.assistant_id = b.assistant_id
                  JOIN period_ftes pf ON pf.assistant_id = b.assistant_id
    WHERE b.assistant_type = 'RPA' AND b.assistant_state = 'Activo'
),
enriched AS (
    SELECT s.*, p.assistant_id, p.assistant_bia, p.assistant_state, p.assistant_type,
           p.assistant_advantage, p.machine, p.ftes
    FROM scoped s JOIN profile p ON s.assistant_nickname = p.assistant_nickname
),
flagged AS (
    SELECT e.*,
           CAST(CASE e.urgency WHEN 'Inmediata' THEN 4 WHEN 'Media' THEN 6 WHEN 'Puede Esperar' THEN 8 END AS BIGINT) AS sla_days,
           CASE WHEN e.resolved_date < e.open_date THEN 1 ELSE 0 END AS s
    FROM enriched e WHERE e.resolved_date IS NOT NULL
),
report AS (
    SELECT f.case_id, f.state, f.assignee, f."group", f.urgency, f.symptom, f.summary, f.open_date,
           f.resolved_date, f.assistant_nickname, f.symptom_category, f.assistant_id, f.assistant_bia,
           f.assistant_state, f.assistant_type, f.assistant_advantage, f.machine, f.ftes, f.sla_days,
           CAST(b.idx - a.idx AS BIGINT) AS business_days,
           CAST(CASE WHEN b.idx - a.idx <= f.sla_days THEN 1 ELSE 0 END AS INTEGER) AS compliance
    FROM flagged f JOIN bidx a ON a.d = f.open_date + f.s JOIN bidx b ON b.d = f.resolved_date + f.s
)"""

SCOPED_CASES_SQL = f"WITH {REPORT_SQL_CTES} SELECT * FROM scoped"
MACHINES_PER_ROBOT_SQL = f"WITH {REPORT_SQL_CTES} SELECT * FROM machine_counts"
PERIOD_MEAN_FTES_SQL = f"WITH {REPORT_SQL_CTES} SELECT * FROM period_ftes"
ROBOT_PROFILE_SQL = f"WITH {REPORT_SQL_CTES} SELECT * FROM profile"
ENRICHED_CASES_SQL = f"WITH {REPORT_SQL_CTES} SELECT * FROM enriched"

CASE_SLA_COMPLIANCE_SQL = f"""WITH {REPORT_SQL_CTES},
resolved AS (
    SELECT case_id, urgency,
           CAST(CASE urgency WHEN 'Inmediata' THEN 4 WHEN 'Media' THEN 6 WHEN 'Puede Esperar' THEN 8 END AS BIGINT) AS sla_days,
           open_date, resolved_date, CASE WHEN resolved_date < open_date THEN 1 ELSE 0 END AS s
    FROM scoped WHERE resolved_date IS NOT NULL
)
SELECT r.case_id, r.urgency, r.sla_days, CAST(b.idx - a.idx AS BIGINT) AS business_days,
       CAST(CASE WHEN b.idx - a.idx <= r.sla_days THEN 1 ELSE 0 END AS INTEGER) AS compliance
FROM resolved r JOIN bidx a ON a.d = r.open_date + r.s JOIN bidx b ON b.d = r.resolved_date + r.s"""

# Python's round(k / n, 3): the double k / n split into a single-precision head and
# an exact tail decides the side of the midpoint exactly; exact ties go to even.
SHARE_SQL_CTES = f"""{REPORT_SQL_CTES},
levels AS (SELECT DISTINCT urgency FROM report WHERE urgency IS NOT NULL),
sizes AS (SELECT assistant_nickname, count(*) AS tickets FROM report GROUP BY assistant_nickname),
hits AS (SELECT assistant_nickname, urgency, count(*) AS matches FROM report GROUP BY ALL),
grid AS (
    SELECT s.assistant_nickname, l.urgency, s.tickets, coalesce(h.matches, 0) AS matches
    FROM sizes s CROSS JOIN levels l
    LEFT JOIN hits h ON h.assistant_nickname = s.assistant_nickname AND h.urgency = l.urgency
),
parts AS (
    SELECT *, CAST(matches AS DOUBLE) / tickets AS x, (1000 * matches) // tickets AS q FROM grid
),
decided AS (
    SELECT *, (CAST(CAST(x AS FLOAT) AS DOUBLE) * 2000 - (2 * q + 1)) + (x - CAST(CAST(x AS FLOAT) AS DOUBLE)) * 2000 AS e
    FROM parts
),
shares AS (
    SELECT assistant_nickname, urgency, CAST(tickets AS BIGINT) AS tickets, CAST(matches AS BIGINT) AS matches,
           (q + CASE WHEN e > 0 OR (e = 0 AND q % 2 = 1) THEN 1 ELSE 0 END) / 1000.0 AS share
    FROM decided
)"""
ROBOT_URGENCY_SHARES_SQL = f"WITH {SHARE_SQL_CTES} SELECT * FROM shares"

SLA_CASE_REPORT_SQL = f"""WITH {SHARE_SQL_CTES},
levels_of_robot AS (
    SELECT assistant_nickname,
           coalesce(max(share) FILTER (WHERE urgency = 'Inmediata'), 0) AS "urgency_Inmediata",
           coalesce(max(share) FILTER (WHERE urgency = 'Media'), 0) AS "urgency_Media",
           coalesce(max(share) FILTER (WHERE urgency = 'Puede Esperar'), 0) AS "urgency_Puede Esperar"
    FROM shares GROUP BY assistant_nickname
)
SELECT r.* EXCLUDE (sla_days, business_days, compliance), l.* EXCLUDE (assistant_nickname), r.sla_days, r.business_days, r.compliance
FROM report r JOIN levels_of_robot l ON l.assistant_nickname = r.assistant_nickname"""
