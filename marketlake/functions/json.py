"""JSON checks on landed response bodies.

A body is parsed once into Spark's VARIANT type with ``try_parse_json``; key
presence and typed extraction then navigate the binary value instead of
re-parsing text. ``try_variant_get(v, path, 'variant')`` is NULL exactly when
the path is absent, and a JSON ``null`` value stays a (non-NULL) variant null,
so a present-but-null key still counts as present.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands after the body in the list that is parsed.
_END = "end of body"


def parse_body(body: Column) -> Column:
    """The body as a VARIANT; NULL for NULL or for text that is not one JSON value.

    The parser stops after one complete value and would pass ``{"a":1} x``. The
    body is therefore parsed as the first of two elements of a list: text after
    its value breaks the list or moves the second element. An object may repeat
    a key (see ``session.use_utc``); the last value counts.
    """
    def first(pair: Column) -> Column:
        whole = (F.try_variant_get(pair, "$[1]", "string") == _END) & F.try_variant_get(pair, "$[2]", "variant").isNull()
        return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))

    return F.transform(F.array(F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]')))), first)[0]


def body_error(status: Column, body: Column, variant: Column) -> Column:
    """Read error of a landed response, NULL when it is accepted.

    'response error' for a missing or failing HTTP status, a missing body or
    invalid JSON; 'no data returned' for the JSON literal null.
    """
    return (
        F.when(status.isNull() | (status >= 400), F.lit("response error"))
        .when(body.isNull() | variant.isNull(), F.lit("response error"))
        .when(F.is_variant_null(variant), F.lit("no data returned"))
    )


def has_path(variant: Column, path: str) -> Column:
    """True when the JSON path exists in the value (a JSON null counts)."""
    return F.try_variant_get(variant, path, "variant").isNotNull()
