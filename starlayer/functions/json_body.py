"""Parsing of statistics-service response bodies.

A body is ``{"data": {"list": [record, ...]}}``. Bronze must keep each field *as delivered*: a JSON
string as its decoded text and a JSON number as the literal text written in the body (``9294.0``
stays ``9294.0``, ``1.50`` stays ``1.50``). Spark's JSON readers re-render numbers (``1.50`` becomes
``1.5``) and accept trailing text after a document, so the per-body work is a small Python helper
run inside Arrow UDFs: Spark partitions the bodies and explodes the records, the
helper only turns one body into its records.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eleven fields of an export record, in delivery order.
RECORD_FIELDS = [
    "coAno", "coMes", "coNcm", "noNcmpt", "noUf", "noPaispt",
    "noBlocopt", "noVia", "noUrf", "vlFob", "kgLiquido",
]

# Outcome of reading one body, in the order the checks apply.
NOT_JSON = "not_json"
NO_DATA_LIST = "no_data_list"
EMPTY_LIST = "empty_list"
OK = "ok"


_HALF_PAIRS = re.compile("[\ud800-\udfff]")


class _NumberText(str):
    """A JSON number kept as the exact text written in the document."""


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def _loads(text: str):
    return json.loads(text, parse_int=_NumberText, parse_float=_NumberText, parse_constant=_reject_constant)


def _compact(value) -> str:
    """Compact JSON text of a parsed value, numbers written as they were delivered, at any depth of nesting."""
    out, todo = [], [value]
    while todo:
        v = todo.pop()
        if isinstance(v, _NumberText):
            out.append(str(v))
        elif v is None or isinstance(v, (bool, str)):
            out.append(json.dumps(v, ensure_ascii=False))
        else:
            parts = [_NumberText("{" if isinstance(v, dict) else "[")]
            for i, item in enumerate(v.items() if isinstance(v, dict) else v):
                parts += [_NumberText(",")] * (i > 0)
                parts += [item[0], _NumberText(":"), item[1]] if isinstance(v, dict) else [item]
            todo += reversed([*parts, _NumberText("}" if isinstance(v, dict) else "]")])
    return "".join(out)


def _characters(text: str) -> str:
    """Half of an escaped surrogate pair is no character and cannot be stored."""
    return _HALF_PAIRS.sub("\ufffd", text)


def _field_text(value):
    if value is None:
        return None
    return _characters(str(value) if isinstance(value, str) else _compact(value))


def _leaf_paths(fields: dict) -> dict:
    """Leaf paths of nested objects joined with '.', at any depth; lists are kept whole as JSON text."""
    out, todo = {}, list(reversed(fields.items()))
    while todo:
        path, value = todo.pop()
        if isinstance(value, dict) and value:
            todo += reversed([(f"{path}.{k}", v) for k, v in value.items()])
        else:
            out[_characters(path)] = None if isinstance(value, dict) else _field_text(value)
    return out


RECORDS_PATH = ("data", "list")


def read_body(text, path=RECORDS_PATH):
    """Classify one body and return ``(reason, records)``; ``records`` is None unless ``path`` holds an array.

    ``path`` is the chain of object keys leading to the record array (``data.list`` by default).
    """
    if text is None:
        return NOT_JSON, None
    try:
        node = _loads(text)
    except (ValueError, RecursionError):
        return NOT_JSON, None
    for key in path:
        node = node.get(key) if isinstance(node, dict) else None
    if not isinstance(node, list):
        return NO_DATA_LIST, None
    return (OK if node else EMPTY_LIST), node


def record_row(index: int, element) -> dict:
    """One flat record: the eleven fields as text plus bookkeeping about other fields."""
    row = {"record_index": index, "is_object": isinstance(element, dict)}
    if not isinstance(element, dict):
        row.update({f: None for f in RECORD_FIELDS})
        row.update(n_extra_fields=0, extra_fields=[], missing_fields=[], extras_json=None)
        return row
    for f in RECORD_FIELDS:
        row[f] = _field_text(element.get(f))
    extra = {k: v for k, v in element.items() if k not in RECORD_FIELDS}
    paths = _leaf_paths(extra)
    row["n_extra_fields"] = len(extra)
    row["extra_fields"] = [_characters(k) for k in extra]
    row["missing_fields"] = [f for f in RECORD_FIELDS if f not in element]
    row["extras_json"] = json.dumps(paths, ensure_ascii=False) if paths else None
    return row


# The types of what the parse returns, for Spark and for the Arrow arrays that carry it.
_TEXTS = (T.ArrayType(T.StringType()), pa.list_(pa.string()))
_TEXT, _INT, _FLAG = (T.StringType(), pa.string()), (T.IntegerType(), pa.int32()), (T.BooleanType(), pa.bool_())


def _struct(fields: dict) -> tuple[T.StructType, pa.StructType]:
    return T.StructType([T.StructField(n, t) for n, (t, _) in fields.items()]), pa.struct([(n, t) for n, (_, t) in fields.items()])


_RECORD = _struct(
    {"record_index": _INT, "is_object": _FLAG, **{f: _TEXT for f in RECORD_FIELDS}}
    | {"n_extra_fields": _INT, "extra_fields": _TEXTS, "missing_fields": _TEXTS, "extras_json": _TEXT}
)
_OUTCOME = _struct({"reason": _TEXT, "record_count": _INT})
_PARSED = _struct({"reason": _TEXT, "record_count": _INT, "records": (T.ArrayType(_RECORD[0]), pa.list_(_RECORD[1]))})

# Parsed bodies are handed back to Spark whenever they reach this many characters.
PIECE_CHARACTERS = 1_000_000


def _outcome_of(text, path) -> dict:
    reason, items = read_body(text, path)
    return {"reason": reason, "record_count": None if items is None else len(items)}


def _parsed_of(text, path) -> dict:
    reason, items = read_body(text, path)
    records = None if items is None else [record_row(i, e) for i, e in enumerate(items)]
    return {"reason": reason, "record_count": None if items is None else len(items), "records": records}


def _in_pieces(batches: Iterator[pa.Array], read, arrow_type: pa.DataType) -> Iterator[pa.Array]:
    """``read`` applied to every body. A task holds few parsed bodies at a time, however many a batch brings."""
    for bodies in batches:
        rows, characters = [], 0
        for body in bodies:
            text = body.as_py()
            rows.append(read(text))
            characters += len(text or "")
            if characters >= PIECE_CHARACTERS:
                yield pa.array(rows, arrow_type)
                rows, characters = [], 0
        if rows:
            yield pa.array(rows, arrow_type)


_UDFS: dict = {}


def _udf(kind: str, path: tuple[str, ...]):
    key = (kind, path)
    if key not in _UDFS:
        read, (spark_type, arrow_type) = (_outcome_of, _OUTCOME) if kind == "outcome" else (_parsed_of, _PARSED)

        def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _in_pieces(batches, lambda text: read(text, path), arrow_type)

        # Spark copies a deterministic function into every filter it derives from the result, and parses again there.
        _UDFS[key] = F.arrow_udf(parse, spark_type).asNondeterministic()
    return _UDFS[key]


def body_outcome(body: Column | str, path: tuple[str, ...] = RECORDS_PATH) -> Column:
    """struct<reason, record_count>: how far a body gets towards a usable record array at ``path``."""
    return _udf("outcome", tuple(path))(F.col(body) if isinstance(body, str) else body)


def parse_body(body: Column | str, path: tuple[str, ...] = RECORDS_PATH) -> Column:
    """struct<reason, record_count, records>: the outcome plus every element as a flat record."""
    return _udf("parsed", tuple(path))(F.col(body) if isinstance(body, str) else body)
