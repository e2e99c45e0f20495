"""DuckDB SQL that states what each job returns, as an independent check.

``layers.sql`` derives bronze, silver, gold and the scored gold rows from
``event_messages`` as common table expressions; every other file is a
query over them (and over the other source tables), named for the job whose
result it computes. Parameters are those of the jobs' default runs.
"""

from __future__ import annotations

from importlib import resources

_SHARED = "layers"


def names() -> list[str]:
    """Jobs that have a statement here."""
    files = resources.files(__package__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and f.name[:-4] != _SHARED)


def statement(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    folder = resources.files(__package__)
    shared = (folder / f"{_SHARED}.sql").read_text()
    body = (folder / f"{name}.sql").read_text()
    return f"{shared}\n{body}"
