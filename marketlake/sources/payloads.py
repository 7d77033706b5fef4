"""Landed HTTP responses: read errors, key validation and typed extraction.

``payloads`` holds one row per landed response. A response landed twice
repeats its whole row under one ``payload_id``; every reader below counts such
copies once. Bodies are parsed once per row into a VARIANT; everything after
that navigates the parsed value. De-duplication happens after the typed
projection, so the shuffle carries the extracted arrays rather than raw text.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import body_error, has_path, is_epoch_ms, parse_body

# Required keys per endpoint, in the order they are checked. Each entry is
# (container path or None for the top level, key path, reported key name).
_CONFIG_KEYS = [
    (None, "$.assets", "assets"),
    (None, "$.markets", "markets"),
    ("$.markets", "$.quote", "quote"),
    ("$.markets", "$.base", "base"),
    ("$.assets", "$.unitinfo.conventional.conversionFactor", "conversionFactor"),
]
_ORDERBOOK_KEYS = [
    (None, "$.orders", "orders"),
    ("$.orders", "$.rate", "rate"),
    ("$.orders", "$.qty", "qty"),
    ("$.orders", "$.side", "side"),
]
_CANDLE_KEYS = [(None, f"$.{name}", name) for name in schemas.CANDLE_ARRAYS]

RAGGED = "All arrays must be of the same length"
STAMP_OUT_OF_RANGE = "candle stamp out of range"
QUANTITY_TOO_LARGE = "order quantities exceed 64 bits"


def _bind(value: Column, fn) -> Column:
    """``fn(value)`` with ``value`` computed once, however often ``fn`` uses it."""
    return F.element_at(F.transform(F.array(value), fn), 1)


def _first_missing(checks, has) -> Column:
    """The message of the first check whose key ``has`` reports missing, else NULL."""
    expr = None
    for path, key in checks:
        msg = F.lit(f"{key} key not found")
        expr = F.when(~has(path), msg) if expr is None else expr.when(~has(path), msg)
    return expr


def _container_error(v: Column, container: str, checks) -> Column:
    """First key missing from a list's elements (or from a non-list value).

    The container and its element list are extracted once and bound, so
    every key check of the container walks the same converted list.
    """

    def with_value(obj: Column) -> Column:
        def with_list(items: Column) -> Column:
            def has(path: str) -> Column:
                return F.when(
                    items.isNotNull(),
                    F.forall(items, lambda e: F.coalesce(has_path(e, path), F.lit(False))),
                ).otherwise(F.coalesce(has_path(obj, path), F.lit(False)))

            return _first_missing(checks, has)

        return _bind(F.try_variant_get(obj, "$", "array<variant>"), with_list)

    return _bind(F.try_variant_get(v, container, "variant"), with_value)


def _key_error(v: Column, checks) -> Column:
    """First missing key over ordered (container, path, key) checks.

    Consecutive checks on one container are evaluated together; ``coalesce``
    stops at the first group that reports a missing key.
    """
    groups: list[tuple[str | None, list]] = []
    for container, path, key in checks:
        if groups and groups[-1][0] == container:
            groups[-1][1].append((path, key))
        else:
            groups.append((container, [(path, key)]))
    parts = []
    for container, group in groups:
        if container is None:
            parts.append(_first_missing(group, lambda path: F.coalesce(has_path(v, path), F.lit(False))))
        else:
            parts.append(_container_error(v, container, group))
    return parts[0] if len(parts) == 1 else F.coalesce(*parts)


def _candle_lengths_differ(v: Column) -> Column:
    sizes = [
        F.coalesce(F.size(F.try_variant_get(v, f"$.{name}", "array<variant>")), F.lit(-1))
        for name in schemas.CANDLE_ARRAYS
    ]
    first = sizes[0]
    same = first >= 0
    for s in sizes[1:]:
        same = same & (s == first)
    return ~same


def _key_errors(v: Column) -> Column:
    endpoint = F.col("endpoint")
    return (
        F.when(endpoint == "config", _key_error(v, _CONFIG_KEYS))
        .when(endpoint == "orderbook", _key_error(v, _ORDERBOOK_KEYS))
        .when(
            endpoint == "candles",
            F.coalesce(
                _key_error(v, _CANDLE_KEYS),
                F.when(_candle_lengths_differ(v), F.lit(RAGGED)),
            ),
        )
    )


def _is_complete(typed: Column, names: list[str]) -> Column:
    """True if the typed values show that no required key is missing, which saves looking for each.

    A value that was extracted had its key. Candle arrays of unequal length leave NULLs.
    """
    def all_there(name: str, keys: list[str]) -> Column:
        return F.coalesce(F.forall(typed[name], lambda e: reduce(and_, [e[k].isNotNull() for k in keys])), F.lit(False))

    if "orders" in names:
        return all_there("orders", ["rate", "qty", "side"])
    return all_there("bars", schemas.CANDLE_ARRAYS) if "bars" in names else F.lit(False)


def decode(payloads: DataFrame, typed: dict | None = None) -> DataFrame:
    """Payload rows plus ``read_error``, ``error`` and any ``typed`` extractions.

    ``read_error`` covers HTTP errors, invalid JSON and a JSON null; ``error``
    adds the first missing required key of the endpoint (every list element
    is checked) and, for candles, unequal array lengths. NULL means valid.
    ``typed`` maps output names to functions of the parsed body.

    The body is parsed exactly once per row: the parsed value is bound as the
    argument of a one-element ``transform`` lambda, and the derived fields
    leave through ``inline``, a generator, so that no optimizer rule can copy
    the parse into a filter or a second projection.
    """
    typed = typed or {}

    def fields(v: Column) -> Column:
        read_err = body_error(F.col("status"), F.col("body"), v)
        if not typed:
            return F.struct(read_err.alias("read_error"), F.coalesce(read_err, _key_errors(v)).alias("error"))
        return _bind(F.struct(*[fn(v).alias(name) for name, fn in typed.items()]), lambda t: F.struct(
            read_err.alias("read_error"),
            F.coalesce(read_err, F.when(~_is_complete(t, list(typed)), _key_errors(v))).alias("error"),
            *[t[name].alias(name) for name in typed],
        ))

    parsed = F.transform(F.array(parse_body(F.col("body"))), fields)
    return payloads.select("*", F.inline(parsed))


def read_payloads(payloads: DataFrame) -> DataFrame:
    """Every landed row, repeats included, with its read ``error`` (NULL = accepted)."""
    return decode(payloads).select(*schemas.PAYLOADS.names, F.col("read_error").alias("error"))


def validate_keys(payloads: DataFrame) -> DataFrame:
    """One row per distinct payload_id with the first validation error, or NULL."""
    return (
        decode(payloads.select("payload_id", "endpoint", "status", "body"))
        .select("payload_id", "endpoint", "error")
        .dropDuplicates(["payload_id"])
    )


def _asset_list(v: Column) -> Column:
    assets = F.try_variant_get(v, "$.assets", f"array<{schemas.ASSET_ELEMENT}>")
    return F.transform(
        assets,
        lambda a: F.struct(
            a["id"].alias("id"),
            a["symbol"].alias("symbol"),
            a["unitinfo"]["conventional"]["conversionFactor"].alias("conversionFactor"),
        ),
    )


def _candle_bars(v: Column) -> Column:
    arrays = [
        F.try_variant_get(v, f"$.{name}", "array<bigint>").alias(name)
        for name in schemas.CANDLE_ARRAYS
    ]
    return F.arrays_zip(*arrays)


_CHILD = "struct<path:string,value:variant>"


def _json_type(value: Column, members: Column, elements: Column) -> Column:
    scalar = F.schema_of_variant(value)
    return (
        F.when(members.isNotNull(), "object").when(elements.isNotNull(), "array").when(F.is_variant_null(value), "null")
        .when(scalar == "STRING", "string").when(scalar == "BOOLEAN", "boolean").otherwise("number")
    )


def field_types(v: Column, body: Column) -> Column:
    """The JSON type and path of every value in a parsed body, each pair once, as ``type path``.

    The body is walked level by level, with the values of one level held at a
    time. No value lies deeper than the body has opening brackets, and levels
    below the last one cost next to nothing.
    """
    def opened(n: Column) -> Column:
        return F.struct(
            n["path"].alias("path"), n["value"].alias("value"),
            F.try_variant_get(n["value"], "$", "map<string,variant>").alias("members"), F.try_variant_get(n["value"], "$", "array<variant>").alias("elements"),
        )

    def children(n: Column) -> Column:
        members = F.transform(F.map_entries(n["members"]), lambda e: F.struct(F.concat(n["path"], F.lit("."), e["key"]).alias("path"), e["value"].alias("value")))
        elements = F.transform(n["elements"], lambda e: F.struct(F.concat(n["path"], F.lit("[]")).alias("path"), e.alias("value")))
        return F.coalesce(members, elements, F.array().cast(f"array<{_CHILD}>"))

    def descend(state: Column, _: Column) -> Column:
        def with_level(level: Column) -> Column:
            found = F.transform(level, lambda n: F.concat(_json_type(n["value"], n["members"], n["elements"]), F.lit(" "), n["path"]))
            return F.struct(F.flatten(F.transform(level, children)).alias("level"), F.array_distinct(F.concat(state["found"], found)).alias("found"))

        return F.when(F.size(state["level"]) == 0, state).otherwise(_bind(F.transform(state["level"], opened), with_level))

    brackets = F.length(body) - F.length(F.translate(body, "[{", ""))
    start = F.struct(F.array(F.struct(F.lit("$").alias("path"), v.alias("value"))).alias("level"), F.array().cast("array<string>").alias("found"))
    return F.aggregate(F.sequence(F.lit(0), brackets), start, descend, lambda state: state["found"])


# Typed extraction per endpoint: output name -> function of the parsed body.
# Config lists given as JSON objects yield NULL; candle arrays are zipped into
# one struct per index, fields named after the arrays.
TYPED = {
    "config": {
        "assets": _asset_list,
        "markets": lambda v: F.try_variant_get(v, "$.markets", f"array<{schemas.MARKET_ELEMENT}>"),
    },
    "orderbook": {
        "orders": lambda v: F.try_variant_get(v, "$.orders", f"array<{schemas.ORDER_ELEMENT}>"),
    },
    "candles": {"bars": _candle_bars},
}

_RESPONSE_COLUMNS = {
    "config": ["payload_id", "run_id", "exchange", "fetched_at", "assets", "markets"],
    "orderbook": ["payload_id", "run_id", "exchange", "base", "quote", "fetched_at", "orders"],
    "candles": ["payload_id", "run_id", "exchange", "base", "quote", "period", "fetched_at", "bars"],
}


def decode_endpoint(payloads: DataFrame, endpoint: str) -> DataFrame:
    """Rows of one endpoint with their errors and typed fields; the body is dropped.

    This is everything both the accepted responses and the rejects need, so
    a job can parse each body once and feed both from the result.
    """
    rows = payloads.where(F.col("endpoint") == endpoint)
    return decode(rows, TYPED[endpoint]).drop("body")


def refuse_unstorable(decoded: DataFrame, endpoint: str) -> DataFrame:
    """Decoded rows with an ``error`` also where the values fit no stored column.

    That is a bar stamp outside the years 1 to 9999, or a price level whose
    summed quantity exceeds 64 bits.
    """
    if endpoint == "candles":
        wrong = F.exists("bars", lambda b: ~is_epoch_ms(b["startStamps"]) | ~is_epoch_ms(b["endStamps"]))
        return decoded.withColumn("error", F.coalesce("error", F.when(wrong, F.lit(STAMP_OUT_OF_RANGE))))
    if endpoint == "orderbook":
        def total(orders: Column, kind: str) -> Column:
            return F.aggregate(orders, F.lit(0).cast(kind), lambda s, o: (s + F.coalesce(o["qty"], F.lit(0))).cast(kind))

        orders = F.col("orders")
        # Levels are summed one by one only in a book whose whole sum is that large.
        wrong = F.when(total(orders, "double") > 2.0**62, F.exists(
            orders, lambda o: total(F.filter(orders, lambda p: p["rate"] == o["rate"]), "decimal(38,0)") > 2**63 - 1
        ))
        return decoded.withColumn("error", F.coalesce("error", F.when(wrong, F.lit(QUANTITY_TOO_LARGE))))
    return decoded


def accepted(decoded: DataFrame, endpoint: str) -> DataFrame:
    """Accepted responses of one endpoint, one row per payload_id, typed."""
    return (
        decoded.where(F.col("error").isNull())
        .select(*_RESPONSE_COLUMNS[endpoint])
        .dropDuplicates(["payload_id"])
    )


def config_responses(payloads: DataFrame) -> DataFrame:
    """Accepted config responses: ``assets`` as (id, symbol, conversionFactor)
    structs and the listed ``markets``, one row per payload_id."""
    return accepted(decode_endpoint(payloads, "config"), "config")


def orderbook_responses(payloads: DataFrame) -> DataFrame:
    """Accepted order-book responses, one row per payload_id, ``orders`` typed."""
    return accepted(decode_endpoint(payloads, "orderbook"), "orderbook")


def candle_responses(payloads: DataFrame) -> DataFrame:
    """Accepted candle responses of any period, one row per payload_id, ``bars`` zipped."""
    return accepted(decode_endpoint(payloads, "candles"), "candles")


def dedupe_payloads(payloads: DataFrame) -> DataFrame:
    """One row per distinct response: the landing with the smallest payload_id.

    Landings equal in every response column (NULLs equal) are one response,
    whether landed twice under one id or re-sent under a new one.
    """
    content = ["exchange", "endpoint", "base", "quote", "period", "fetched_at", "status", "body"]
    first = F.min(F.struct("payload_id", "run_id")).alias("_first")
    return payloads.groupBy(*content).agg(first).select(
        F.col("_first.payload_id").alias("payload_id"),
        F.col("_first.run_id").alias("run_id"),
        *content,
    )


def accepted_flag(payloads: DataFrame) -> DataFrame:
    """Payload rows with a boolean ``accepted`` (read checks only), body dropped."""
    return decode(payloads).select(
        *[c for c in schemas.PAYLOADS.names if c != "body"],
        F.col("read_error").isNull().alias("accepted"),
    )
