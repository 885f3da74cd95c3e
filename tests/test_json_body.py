"""Reading record fields that are valid JSON but hard to store."""

import pyarrow as pa

from starlayer.functions import json_body


def test_half_surrogate_pairs_and_deep_nesting():
    record = json_body._loads('{"a": "x\\ud83d", "b": ' + "[" * 1500 + "1.50" + "]" * 1500 + ', "c": {"k": [true, null, "é", 1e0]}}')
    assert json_body._field_text(record["a"]) == "x\ufffd"
    assert json_body._field_text(record["b"]) == "[" * 1500 + "1.50" + "]" * 1500
    assert json_body._field_text(record["c"]) == '{"k":[true,null,"é",1e0]}'


def test_parsed_bodies_are_handed_back_piece_by_piece():
    record = '{"noNcmpt": "' + "x" * 1000 + '", "other": 1.50}'
    body = '{"data": {"list": [' + ", ".join([record] * 100) + "]}}"
    bodies = [body, None, "<html>"] * 40
    pieces = list(json_body._in_pieces(iter([pa.array(bodies)]), lambda text: json_body._parsed_of(text, json_body.RECORDS_PATH), json_body._PARSED[1]))
    assert max(len(p) for p in pieces) < len(bodies) / 3
    rows = [row for p in pieces for row in p.to_pylist()]
    assert [(r["reason"], r["record_count"]) for r in rows] == [("ok", 100), ("not_json", None), ("not_json", None)] * 40
    assert rows[0]["records"][99]["extras_json"] == '{"other": "1.50"}' and rows[1]["records"] is None
