"""Business settings of the SLA report and the as-of extract.

Every rule the report applies that a help-desk team may want to change lives
here as a frozen dataclass field, so that jobs take settings as arguments
instead of reading configuration files.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ReportSettings:
    """Scope, recoding and service-level rules of the SLA report."""

    # The three support groups that handle the automation robots' tickets.
    scope_groups: tuple[str, ...] = (
        "Mesa Soporte Automatizacion Nivel 1",
        "Operaciones Robots Soporte Especializado Plataformas",
        "Soporte en Sitio Plataformas Digitales",
    )
    # Ticket states that count as resolved.
    resolved_states: tuple[str, ...] = ("Resuelto", "Cerrado")
    # Urgency spellings folded into the service levels; other values pass through.
    urgency_recode: tuple[tuple[str, str], ...] = (
        ("Alta", "Inmediata"),
        ("No es urgente", "Puede Esperar"),
    )
    # Allowed business days per service level.
    sla_days: tuple[tuple[str, int], ...] = (
        ("Inmediata", 4),
        ("Media", 6),
        ("Puede Esperar", 8),
    )
    # Text rules: summaries name a robot, symptoms carry a family prefix.
    summary_prefix: str = "RPA"
    symptom_prefix: str = "ACIS"
    separator: str = " - "
    # Robots the report profiles.
    robot_type: str = "RPA"
    robot_state: str = "Activo"
    # FTE averaging period.
    fte_year: int = 2022
    fte_months: tuple[int, ...] = (10, 11, 12)

    @property
    def sla_map(self) -> dict[str, int]:
        return dict(self.sla_days)

    @property
    def recode_map(self) -> dict[str, str]:
        return dict(self.urgency_recode)


@dataclass(frozen=True)
class ExtractSettings:
    """Parameters of the as-of extract that simulates tickets still in progress."""

    as_of: dt.date = dt.date(2022, 12, 31)
    earliest_as_of: dt.date = dt.date(2022, 1, 1)
    latest_as_of: dt.date = dt.date(2022, 12, 31)
    weeks: int = 1
    # Relabel stages applied in order to the recent rows: (fraction, new state).
    stages: tuple[tuple[float, str], ...] = field(
        default=((0.10, "Proceso Solucion"), (0.01, "Abierto"))
    )
    seed: int = 42

    def checked(self) -> "ExtractSettings":
        if not (self.earliest_as_of <= self.as_of <= self.latest_as_of):
            raise ValueError(
                f"as_of {self.as_of} is outside the allowed range "
                f"{self.earliest_as_of}..{self.latest_as_of}"
            )
        return self


DEFAULT_REPORT = ReportSettings()
DEFAULT_EXTRACT = ExtractSettings()
