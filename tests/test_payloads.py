"""Validation and flattening of landed responses, on small made-up payloads."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake import schemas
from marketlake.operators import parsing
from marketlake.plans import payloads
from marketlake.sources import payloads as pl

T0 = dt.datetime(2025, 11, 10, 0, 0, 0)


def _rows(spark, items):
    """Payload rows from (id, endpoint, status, body[, base, quote, period])."""
    rows = []
    for item in items:
        pid, endpoint, status, body, *rest = item
        base, quote, period = (rest + [None, None, None])[:3]
        rows.append((pid, 1, "ex.example", endpoint, base, quote, period, T0, status, body))
    return spark.createDataFrame(rows, schemas.PAYLOADS)


MALFORMED_CONFIGS = [
    ("{}", "assets key not found"),
    ('{"assets":""}', "markets key not found"),
    ('{"assets":{},"markets":{}}', "quote key not found"),
    ('{"assets":{"unitinfo.conventional.conversionFactor":""},"markets":{"quote":""}}', "base key not found"),
    ('{"assets":[{"unitinfo":{"conventional":""}}],"markets":{"quote":"","base":""}}', "conversionFactor key not found"),
]


@pytest.mark.parametrize("body,error", MALFORMED_CONFIGS)
def test_malformed_config_names_missing_key(spark, body, error):
    df = _rows(spark, [(1, "config", 200, body)])
    assert pl.validate_keys(df).collect()[0]["error"] == error
    assert pl.config_responses(df).count() == 0


def test_read_errors(spark):
    df = _rows(spark, [
        (1, "orderbook", None, None),
        (2, "orderbook", 404, '{"code":404}'),
        (3, "orderbook", 200, '{"orders":[{"rate":1'),
        (4, "orderbook", 200, " null "),
        (5, "orderbook", 200, '{"orders":[]} trailing'),
        (6, "orderbook", 200, ' {"orders":[]}\n'),
        (7, "orderbook", 200, "[1, 2]"),
    ])
    got = {r.payload_id: r.error for r in pl.read_payloads(df).collect()}
    assert got == {
        1: "response error", 2: "response error", 3: "response error",
        4: "no data returned", 5: "response error", 6: None, 7: None,
    }


def test_every_list_element_is_checked(spark):
    # The second order lacks qty: the whole response is refused.
    body = '{"orders":[{"rate":1,"qty":2,"side":1},{"rate":3,"side":2}]}'
    df = _rows(spark, [(1, "orderbook", 200, body)])
    assert pl.validate_keys(df).collect()[0]["error"] == "qty key not found"


def test_keys_are_case_sensitive(spark):
    df = _rows(spark, [(1, "orderbook", 200, '{"Orders":[]}')])
    assert pl.validate_keys(df).collect()[0]["error"] == "orders key not found"


def _candles_body(starts, ends):
    arrays = {name: [1] * len(starts) for name in schemas.CANDLE_ARRAYS}
    arrays["startStamps"], arrays["endStamps"] = starts, ends
    import json
    return json.dumps(arrays)


def test_ragged_candles_rejected(spark):
    df = _rows(spark, [(1, "candles", 200, _candles_body([1, 2], [3]), "a", "b", "24h")])
    assert pl.validate_keys(df).collect()[0]["error"] == pl.RAGGED
    assert pl.candle_responses(df).count() == 0


def test_candles_transpose_and_epoch(spark):
    body = _candles_body([1762732800000, 1762819200000], [1762819200000, 1762905600000])
    df = _rows(spark, [(1, "candles", 200, body, "a", "b", "1h")])
    bars = parsing.parse_candles(pl.candle_responses(df)).orderBy("pos").collect()
    assert [b.pos for b in bars] == [0, 1]
    assert bars[1].startStamps == 1762819200000 and bars[0].period == "1h"


def test_book_levels_merge_rates_and_take_first_side(spark):
    orders = [(100, 5, 1), (100, 7, 1), (105, 2, 2), (105, 4, 1), (120, 1, 0)]
    import json
    body = json.dumps({"orders": [{"id": str(i), "rate": r, "qty": q, "side": s} for i, (r, q, s) in enumerate(orders)]})
    # the same response landed twice under one id counts once
    df = _rows(spark, [(1, "orderbook", 200, body, "a", "b"), (1, "orderbook", 200, body, "a", "b")])
    levels = parsing.book_levels(pl.orderbook_responses(df)).orderBy("rate").collect()
    assert [(r.rate, r.qty, r.side) for r in levels] == [(100, 12, "buy"), (105, 6, "sell"), (120, 1, "sell")]


def test_empty_book_is_valid_and_gives_no_rows(spark):
    df = _rows(spark, [(1, "orderbook", 200, '{"orders":[]}', "a", "b")])
    assert pl.validate_keys(df).collect()[0]["error"] is None
    assert parsing.book_levels(pl.orderbook_responses(df)).count() == 0


def test_resolve_assets_within_response(spark):
    body = (
        '{"assets":[{"id":1,"symbol":"dcr","unitinfo":{"conventional":{"conversionFactor":100000000}}},'
        '{"id":2,"symbol":"usdc.eth","unitinfo":{"conventional":{"conversionFactor":1000000}}}],'
        '"markets":[{"name":"dcr_usdc.eth","base":1,"quote":2,"lotsize":5},{"name":"x_y","base":1,"quote":9}]}'
    )
    df = _rows(spark, [(1, "config", 200, body)])
    rows = parsing.resolve_assets(pl.config_responses(df)).orderBy("pos").collect()
    assert (rows[0].base, rows[0].quote, rows[0].quoteConversionFactor, rows[0].resolved) == (
        "dcr", "usdc.eth", 1000000, True)
    assert rows[1].quote is None and rows[1].resolved is False


def test_map_columns_missing_column_fails(spark):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    assert parsing.map_columns(df, {"a": "x"}).columns == ["x"]
    with pytest.raises(KeyError):
        parsing.map_columns(df, {"c": "x"})


def test_dedupe_payloads_collapses_resends(spark):
    body = '{"orders":[]}'
    df = _rows(spark, [(3, "orderbook", 200, body, "a", "b"), (2, "orderbook", 200, body, "a", "b"),
                       (2, "orderbook", 200, body, "a", "b"), (4, "orderbook", 500, None, "a", "b")])
    got = sorted(r.payload_id for r in pl.dedupe_payloads(df).collect())
    assert got == [2, 4]
    again = sorted(r.payload_id for r in pl.dedupe_payloads(pl.dedupe_payloads(df).select(*schemas.PAYLOADS.names)).collect())
    assert again == got


def test_fields_of_bodies_at_any_depth(spark, tmp_path):
    deep = '{"a":' * 60 + "1" + "}" * 60
    # Made-up bodies: a field with two types, odd keys, a repeated response and refused ones.
    _rows(spark, [
        (1, "config", 200, '{"m":[{"n":"x"},{"n":1.5},{"n":null}],"A b":{},"a.b":[[true]]}'),
        (1, "config", 200, '{"m":[{"n":"x"},{"n":1.5},{"n":null}],"A b":{},"a.b":[[true]]}'),
        (2, "config", 200, '{"m":[]}'), (3, "config", 200, "null"), (4, "config", 500, '{"z":1}'), (5, "config", 200, '{"z":'),
        (6, "orderbook", 200, "7"), (7, "candles", 200, deep),
    ]).write.parquet(str(tmp_path / "payloads.parquet"))
    got = {(r.endpoint, r.path, r.type): r.responses for r in payloads.payload_fields(spark, str(tmp_path)).collect()}
    assert {k[1:]: n for k, n in got.items() if k[0] == "config"} == {
        ("$", "object"): 2, ("$.m", "array"): 2, ("$.m[]", "object"): 1, ("$.m[].n", "string"): 1, ("$.m[].n", "number"): 1, ("$.m[].n", "null"): 1,
        ("$.A b", "object"): 1, ("$.a.b", "array"): 1, ("$.a.b[]", "array"): 1, ("$.a.b[][]", "boolean"): 1,
    }
    assert got["orderbook", "$", "number"] == 1
    assert got["candles", "$" + ".a" * 60, "number"] == 1 and sum(k[0] == "candles" for k in got) == 61
