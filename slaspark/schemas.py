"""Declared schemas of the input tables and the column names of the typed tickets."""

from __future__ import annotations

from pyspark.sql import types as T

LONG, STRING, DOUBLE = T.LongType(), T.StringType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TICKET_EXPORT = _struct(
    ("nro_caso", LONG),
    ("estado", STRING),
    ("asignatario", STRING),
    ("grupo", STRING),
    ("urgencia", STRING),
    ("sintoma", STRING),
    ("resumen", STRING),
    ("fecha_apertura", STRING),
    ("fecha_resuelto", STRING),
    ("exported_at", T.TimestampType()),
)

ROBOTS = _struct(
    ("assistant_id", LONG),
    ("assistant_nickname", STRING),
    ("assistant_bia", STRING),
    ("assistant_state", STRING),
    ("assistant_type", STRING),
    ("assistant_advantage", STRING),
)

ROBOT_ROLES = _struct(("role_id", LONG), ("assistant_id", LONG))

ROLE_MACHINES = _struct(("role_id", LONG), ("machine", STRING))

ROBOT_FTES = _struct(
    ("id_componente", LONG), ("anio", LONG), ("mes", LONG), ("ftes", DOUBLE)
)

HOLIDAY_CALENDAR = _struct(("date", STRING))

TABLES: dict[str, T.StructType] = {
    "ticket_export": TICKET_EXPORT,
    "robots": ROBOTS,
    "robot_roles": ROBOT_ROLES,
    "role_machines": ROLE_MACHINES,
    "robot_ftes": ROBOT_FTES,
    "holiday_calendar": HOLIDAY_CALENDAR,
}

# Export column -> typed ticket column. The two date columns are parsed, not renamed.
EXPORT_RENAMES: dict[str, str] = {
    "nro_caso": "case_id",
    "estado": "state",
    "asignatario": "assignee",
    "grupo": "group",
    "urgencia": "urgency",
    "sintoma": "symptom",
    "resumen": "summary",
}

TICKET_COLUMNS: tuple[str, ...] = (
    "case_id",
    "state",
    "assignee",
    "group",
    "urgency",
    "symptom",
    "summary",
    "open_date",
    "resolved_date",
    "exported_at",
)

PROFILE_COLUMNS: tuple[str, ...] = (
    "assistant_id",
    "assistant_nickname",
    "assistant_bia",
    "assistant_state",
    "assistant_type",
    "assistant_advantage",
    "machine",
    "ftes",
)
