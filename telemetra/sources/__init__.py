"""Sources and sinks: the message topic and path-addressed tables."""

from telemetra.sources.tables import Table, read_named

__all__ = [
    "Table",
    "read_named",
]
