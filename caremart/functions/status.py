"""Appointment statuses. Matching is case-insensitive but sensitive to accents and whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, lower, try_element_at

ATTENDED = "atendida"
CANCELLED = "cancelada"
MISSED = "no_asistio"
SCHEDULED = "agendada"
COMPLETED = "completada"

# Maps the source statuses that close an appointment to their warehouse equivalents.
_CLOSED_STATUS_MAP = {ATTENDED: COMPLETED, CANCELLED: CANCELLED, MISSED: MISSED}


def status_is(*statuses: str, column: str = "estado") -> Column:
    """Return whether the source status is in `statuses`, or null if the status is null."""
    return lower(column).isin(*statuses)


def warehouse_status(status: Column | str) -> Column:
    """Map a source status to its warehouse status.

    Unmapped values default to scheduled, including null, misspellings and even
    'Completada'. `plans.quality.find_unknown_statuses` lists those appointments.
    """
    status_map = create_map(
        *(lit(name) for pair in _CLOSED_STATUS_MAP.items() for name in pair)
    )
    return coalesce(try_element_at(status_map, lower(status)), lit(SCHEDULED))
