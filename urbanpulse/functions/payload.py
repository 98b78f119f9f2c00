"""Typed access to JSON payloads held as text, via Spark's VARIANT type.

The live views must tell an absent field from an explicit null and a number
from a numeric string, which ``from_json`` cannot.  ``try_parse_json`` keeps
the JSON types, so every check stays a JVM-side expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from urbanpulse.functions.timeparse import parse_iso_time

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse(payload) -> Column:
    """Payload text → VARIANT, NULL when the text is not JSON."""
    return F.try_parse_json(_c(payload))


def is_object(doc) -> Column:
    return F.coalesce(F.schema_of_variant(_c(doc)).startswith("OBJECT<"), F.lit(False))


def field(doc, name: str) -> Column:
    """The field as a VARIANT; SQL NULL when absent, a variant null when JSON null."""
    return F.variant_get(_c(doc), f"$['{name}']", "variant")


def kind(doc, name: str) -> Column:
    """'absent', 'null', 'integer', 'number', 'string', 'boolean', 'object' or 'array'."""
    t = F.schema_of_variant(field(doc, name))
    return (F.when(field(doc, name).isNull(), "absent")
            .when(t == "VOID", "null")
            .when(t.isin(*_INTEGER_TYPES), "integer")
            .when(t.isin("FLOAT", "DOUBLE") | t.startswith("DECIMAL"), "number")
            .when(t == "STRING", "string")
            .when(t == "BOOLEAN", "boolean")
            .when(t.startswith("OBJECT"), "object")
            .otherwise("array"))


def is_number(kind_col: Column) -> Column:
    return kind_col.isin("integer", "number")


def as_double(doc, name: str) -> Column:
    return F.try_variant_get(_c(doc), f"$['{name}']", "double")


def as_long(doc, name: str) -> Column:
    return F.try_variant_get(_c(doc), f"$['{name}']", "bigint")


def as_string(doc, name: str) -> Column:
    return F.try_variant_get(_c(doc), f"$['{name}']", "string")


def as_time(doc, name: str) -> Column:
    return parse_iso_time(as_string(doc, name))
