"""Scoring requests: parsing JSON bodies, checking them against the field contract, normalising values.

The field contract (one row per field: name, position, type, required flag,
bounds, output name, lookup name, SQL formula) is a small configuration table;
it is read once and turned into Column expressions, so every check below is
one projection over the requests, with no shuffle, usable in batch and in a
stream alike.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardguard.functions.text import is_empty_value, parse_decimal

NUMERIC_TYPES = ("number", "decimal")
PARSED_AT_ONCE = 500    # parsed bodies that a worker holds


@dataclass(frozen=True)
class Field:
    name: str
    position: int
    type: str
    required: bool
    min_value: float | None
    max_value: float | None
    encoded_name: str | None
    encoded_list: str | None
    encoded_func: str | None

    @property
    def output_name(self) -> str:
        return self.encoded_name or self.name


def load_contract(fields: DataFrame) -> list[Field]:
    """The contract's fields in position order (a configuration table: one row per field)."""
    rows = fields.collect()
    out = [Field(r["name"], int(r["position"]), r["type"], r["required"] == "true",
                 r["min_value"], r["max_value"], r["encoded_name"], r["encoded_list"], r["encoded_func"])
           for r in rows]
    return sorted(out, key=lambda f: f.position)


# ---------------------------------------------------------------- parsing

_DECODER = json.JSONDecoder()
_WS = " \t\n\r"


def parse_object(body: str | None) -> dict[str, str | None] | None:
    """Top-level keys of a JSON object with each value's text, in body order.

    Strings are decoded; numbers, true/false, arrays and objects keep their
    JSON text exactly as written; JSON null gives None. A repeated key keeps
    its first position and its last value. Anything but an object gives None.
    """
    if body is None:
        return None
    s = body
    i = len(s) - len(s.lstrip(_WS))
    if i >= len(s) or s[i] != "{":
        return None
    i += 1
    out: dict[str, str | None] = {}
    try:
        while True:
            while i < len(s) and s[i] in _WS:
                i += 1
            if i < len(s) and s[i] == "}" and not out:
                i += 1
                break
            key, i = _DECODER.raw_decode(s, i)
            if not isinstance(key, str):
                return None
            while s[i] in _WS:
                i += 1
            if s[i] != ":":
                return None
            i += 1
            while s[i] in _WS:
                i += 1
            start = i
            value, i = _DECODER.raw_decode(s, i)
            if value is None:
                text = None
            elif isinstance(value, str):
                text = value
            else:
                text = s[start:i]
            out[key] = text
            while s[i] in _WS:
                i += 1
            if s[i] == ",":
                i += 1
                continue
            if s[i] == "}":
                i += 1
                break
            return None
    except (ValueError, IndexError):
        return None
    if s[i:].strip(_WS):
        return None
    return out


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def parse_body(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Arrow-batched JSON object parsing into a map of field name to value text.

    Hundreds of fields make a parsed body many times its text, so a worker holds few of them at once.
    """
    for bodies in batches:
        for start in range(0, len(bodies), PARSED_AT_ONCE):
            yield bodies.iloc[start:start + PARSED_AT_ONCE].map(parse_object)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``fields``: the body as a map of key to value text (null for a body that is no JSON object)."""
    return requests.withColumn("fields", parse_body(F.col("body")))


# ---------------------------------------------------------------- checks
#
# ``with_values`` adds one column per contract field holding its present text,
# and one per numeric field holding its number; the checks then refer to those
# columns, so each value is extracted and parsed once per request.

def value_col(f: Field) -> str:
    return f"__v{f.position}"


def number_col(f: Field) -> str:
    return f"__n{f.position}"


def field_value(name: str, fields: str = "fields") -> Column:
    return F.try_element_at(F.col(fields), F.lit(name))


def present_value(name: str, fields: str = "fields") -> Column:
    """The field's text, null when absent or empty (blank, '[]' or '{}')."""
    v = field_value(name, fields)
    return F.when(~is_empty_value(v), v)


def with_values(reqs: DataFrame, contract: list[Field], fields: str = "fields") -> DataFrame:
    """Add each field's present text and, for every field, its value read as a finite number."""
    step = reqs.select("*", *[field_value(f.name, fields).alias(f"__raw{f.position}") for f in contract])
    step = step.select(*reqs.columns, *[
        F.when(~is_empty_value(F.col(f"__raw{f.position}")), F.col(f"__raw{f.position}")).alias(value_col(f))
        for f in contract])
    return step.select("*", *[parse_decimal(F.col(value_col(f))).alias(number_col(f)) for f in contract])


def drop_values(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("__v") or c.startswith("__n")])


def _names(names: list[Column]) -> Column:
    """Names of the non-null entries joined by ', ' (empty text when none)."""
    return F.array_join(F.array_compact(F.array(*names)), ", ") if names else F.lit("")


def unknown_fields(contract: list[Field], fields: str = "fields") -> Column:
    known = F.array(*[F.lit(f.name) for f in contract])
    return F.filter(F.map_keys(F.col(fields)), lambda k: ~F.array_contains(known, k))


def missing_required(contract: list[Field]) -> Column:
    return _names([F.when(F.col(value_col(f)).isNull(), F.lit(f.name)) for f in contract if f.required])


def invalid_numbers(contract: list[Field]) -> Column:
    return _names([F.when(F.col(value_col(f)).isNotNull() & F.col(number_col(f)).isNull(), F.lit(f.name))
                   for f in contract if f.type in NUMERIC_TYPES])


def out_of_range(contract: list[Field]) -> Column:
    out = []
    for f in contract:
        if f.type in NUMERIC_TYPES and (f.min_value is not None or f.max_value is not None):
            x = F.col(number_col(f))
            bad = F.lit(False)
            if f.min_value is not None:
                bad = bad | (x < F.lit(f.min_value))
            if f.max_value is not None:
                bad = bad | (x > F.lit(f.max_value))
            out.append(F.when(x.isNotNull() & bad, F.lit(f.name)))
    return _names(out)


def validation_error(contract: list[Field], fields: str = "fields") -> Column:
    """The first failing check's message, or null when the request passes (needs ``with_values``)."""
    unknown = unknown_fields(contract, fields)
    required = missing_required(contract)
    numbers = invalid_numbers(contract)
    ranges = out_of_range(contract)
    return (F.when(F.col(fields).isNull(), F.lit("Invalid Body"))
            .when(F.size(unknown) > 0, F.concat(F.lit("Unknown Parameters: "), F.array_join(unknown, ", ")))
            .when(required != "", F.concat(F.lit("Required Parameters: "), required))
            .when(numbers != "", F.concat(F.lit("Invalid Number Parameters: "), numbers))
            .when(ranges != "", F.concat(F.lit("Out of Range Parameters: "), ranges)))


def integer_format_violations(contract: list[Field]) -> Column:
    """Integer-typed fields whose non-empty value holds '.' or ',', in position order (needs ``with_values``)."""
    out = [F.when(F.col(value_col(f)).rlike("[.,]"), F.lit(f.name)) for f in contract if f.type == "number"]
    return F.array_compact(F.array(*out)) if out else F.array().cast("array<string>")


def log_line(contract: list[Field]) -> Column:
    """Every field's raw text in position order, '-' when empty, ',' made ';', joined by ', ' (needs ``with_values``)."""
    items = [F.coalesce(F.replace(F.col(value_col(f)), F.lit(","), F.lit(";")), F.lit("-")) for f in contract]
    return F.concat_ws(", ", *items)


def normalized_fields(contract: list[Field]) -> Column:
    """One struct per contract field: field, encoded_name, raw text, number (needs ``with_values``)."""
    entries = []
    for f in contract:
        number = F.col(number_col(f)) if not f.encoded_list else F.lit(None).cast("double")
        entries.append(F.struct(F.lit(f.name).alias("field"), F.lit(f.output_name).alias("encoded_name"),
                                F.col(value_col(f)).alias("raw"), number.alias("number")))
    return F.array(*entries)
