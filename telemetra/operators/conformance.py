"""How well producers keep to the declared event schema, field by field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.functions.events import decode_payload, only_object
from telemetra.schemas import EVENT_SCHEMA


OBJECT = "map<string,variant>"


def _object(value: Column) -> Column:
    """The fields of a JSON object by name; NULL for any other value."""
    return F.try_variant_get(value, "$", OBJECT)


def _kind(value: Column) -> Column:
    """The type of a JSON value without what it holds, such as STRING or OBJECT; VOID for null."""
    return F.substring_index(F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1)


def _kinds(event: Column) -> Column:
    """All that the outcomes of one event's declared fields depend on: a type for each field and enclosing object."""
    kinds = []
    for field in EVENT_SCHEMA.fields:
        value = event[field.name]
        kinds.append(_kind(value).alias(field.name))
        for inner in field.dataType.fields if isinstance(field.dataType, T.StructType) else []:
            found = _kind(F.try_variant_get(value, f"$.{inner.name}", "variant"))
            if inner.dataType == T.IntegerType():
                fits = F.try_variant_get(value, f"$.{inner.name}", "int").isNotNull()
                found = F.when((found == "BIGINT") & fits, "INT").otherwise(found)
            kinds.append(found.alias(f"{field.name}.{inner.name}"))
    return F.struct(*kinds)


_RIGHT = {"string": ["STRING"], "int": ["INT"], "double": ["BIGINT", "DOUBLE", "FLOAT", "DECIMAL"]}


def _declared(kinds: Column) -> Column:
    """(field, outcome) of each declared field."""

    def outcome(kind: Column, right: list[str]) -> Column:
        return F.when(kind.isNull(), "missing").when(kind == "VOID", "null").when(~kind.isin(right), "mistyped")

    found = []
    for field in EVENT_SCHEMA.fields:
        kind = kinds.getField(field.name)
        if not isinstance(field.dataType, T.StructType):
            found.append((field.name, outcome(kind, _RIGHT[field.dataType.simpleString()])))
            continue
        for inner in field.dataType.fields:
            path = f"{field.name}.{inner.name}"
            own = outcome(kinds.getField(path), _RIGHT[inner.dataType.simpleString()])
            found.append((path, F.coalesce(outcome(kind, ["OBJECT"]), own)))
    return F.array(*[F.struct(F.lit(name).alias("field"), F.coalesce(wrong, F.lit("ok")).alias("outcome")) for name, wrong in found])


def schema_report(messages: DataFrame) -> DataFrame:
    """Messages per field and outcome: ok, null, missing, mistyped or undeclared.

    Only payloads that are one JSON object count. Fields of an object inside the event
    are named by path and share its outcome when it is missing, null or no object;
    ``undeclared`` counts top-level keys that the schema does not know.
    """
    text = decode_payload(F.col("value"))
    values = F.try_variant_get(F.try_parse_json(only_object(text)), "$", "array<variant>")
    event = F.transform(F.array(values), lambda found: F.when(F.size(found) == 2, _object(found[0])))
    # The explode keeps later steps from parsing the payload again.
    objects = messages.select(F.explode(event).alias("event")).where("event IS NOT NULL")
    known = F.array(*[F.lit(name) for name in EVENT_SCHEMA.fieldNames()])
    unknown = F.array_sort(F.array_except(F.map_keys("event"), known))
    # Few events differ in these, so outcomes are told once for all events that are alike.
    alike = objects.groupBy(_kinds(F.col("event")).alias("kinds"), unknown.alias("unknown")).agg(F.count(F.lit(1)).alias("messages"))
    undeclared = F.transform("unknown", lambda key: F.struct(key.alias("field"), F.lit("undeclared").alias("outcome")))
    return (
        alike.select(F.explode(F.concat(_declared(F.col("kinds")), undeclared)).alias("o"), "messages")
        .groupBy("o.field", "o.outcome")
        .agg(F.sum("messages").alias("messages"))
    )
