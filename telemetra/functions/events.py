"""Expressions that turn a raw message payload into a typed event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.schemas import EVENT_SCHEMA

# An ISO-8601 time that already names its offset: a trailing Z or +HH:MM / -HH:MM.
_HAS_OFFSET = r"(Z|z|[+-][0-9]{2}:[0-9]{2})$"


def decode_payload(value: Column) -> Column:
    """The message value as UTF-8 text; NULL when the bytes are not valid UTF-8.

    JSON text must be UTF-8, so a payload with invalid bytes is treated
    like any other unreadable payload rather than parsed with replacement
    characters.
    """
    return F.try_validate_utf8(value.cast("string"))


def event_schema(paths: Sequence[str] | None = None) -> T.StructType:
    """The fixed event schema, or only the fields at ``paths`` (``product.feature``...).

    Dropping fields never changes the others: each field is read on its own,
    and a payload that is not a JSON object fails as a whole either way.
    """
    if paths is None:
        return EVENT_SCHEMA
    wanted = set(paths)
    fields = []
    for field in EVENT_SCHEMA.fields:
        if isinstance(field.dataType, T.StructType):
            inner = [f for f in field.dataType.fields if f"{field.name}.{f.name}" in wanted]
            if inner:
                fields.append(T.StructField(field.name, T.StructType(inner)))
        elif field.name in wanted:
            fields.append(field)
    return T.StructType(fields)


def only_object(text: Column) -> Column:
    """``text`` as the first of two array elements, the second one an empty object.

    A JSON parser stops where its first value ends and takes a text for an object that is cut
    off or goes on. Inside an array both show: it is broken or has another size.
    """
    return F.concat(F.lit("["), text, F.lit(",{}]"))


def parse_event(text: Column, paths: Sequence[str] | None = None) -> Column:
    """Permissive parse against the fixed event schema (or the part at ``paths``).

    Unknown keys are ignored; a missing, null or mistyped field becomes NULL
    while the other fields stay intact; a payload that is not exactly one JSON object
    gives a struct whose fields are all NULL (or a NULL struct).
    """
    parsed = F.from_json(only_object(text), T.ArrayType(event_schema(paths)), {"mode": "PERMISSIVE"})
    # As the argument of a lambda the payload is parsed once, though it is used twice.
    return F.get(F.transform(F.array(parsed), lambda found: F.when(F.size(found) == 2, found[0])), 0)


def parse_event_time(text: Column) -> Column:
    """The instant named by an ISO-8601 date-time, or NULL.

    A time without an offset means UTC, whatever the session time zone is.
    Unparseable text and impossible dates give NULL instead of an error.
    """
    with_offset = F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return with_offset.try_cast("timestamp")
