"""Parsing of the ticket's free text: robot nickname and symptom category."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(separator: str) -> str:
    """A Java regular expression matching ``separator`` literally."""
    return r"\Q" + separator + r"\E"


def robot_nickname(summary: Column | str, separator: str = " - ") -> Column:
    """Upper-cased summary up to its first separator, or the whole summary; nothing trimmed."""
    return F.upper(F.substring_index(_col(summary), separator, 1))


def without_question_marks(symptom: Column | str) -> Column:
    """Remove every literal ``?``, the trace of a lost accent."""
    return F.regexp_replace(_col(symptom), r"\?", "")


def nth_piece(text: Column | str, n: int, separator: str = " - ") -> Column:
    """The ``n``-th (0-based) separator-delimited piece, null when there is none."""
    return F.get(F.split(_col(text), _quoted(separator)), n)


def symptom_category(symptom: Column | str, separator: str = " - ") -> Column:
    """The second piece of the cleaned symptom: ``ACIS - <category> - <detail>``."""
    return nth_piece(without_question_marks(symptom), 1, separator)
