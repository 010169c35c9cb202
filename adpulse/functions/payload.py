"""Strict parsing of JSON payloads against a record schema.

The payload is parsed once into a Spark VARIANT, cast to a map of top-level
fields; the JSON type of every field is then checked with
``schema_of_variant``. This keeps decoding JVM-side and lets one parse serve
both lenient decoding (wrong-typed fields become null) and validation
(wrong-typed fields make the record malformed).

Nearly all payloads hold just the schema's fields, in its order and of its
types. ``plain_fields`` tells them by their form and reads them several times
faster; decoding parses only the others strictly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.timefmt import iso_to_ts, millis_to_ts
from adpulse.schemas import (MALFORMED, MISSING_REQUIRED, NULL_PAYLOAD, OK,
                             RecordSchema)

FIELDS_COL = "_fields"


def _marked(value: Column, mark: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), value.cast("string"), F.lit(',"'), mark, F.lit('"]')))


def _payload(value: Column, mark: Column, parsed: Column, kind: str) -> Column:
    return F.when(F.is_valid_utf8(value.cast("string")) & (F.try_variant_get(parsed, "$[1]", "string") == mark),
                  F.try_variant_get(parsed, "$[0]", kind))


def payload_fields(value: Column, kind: str = "map<string,variant>") -> Column:
    """Top-level fields of a UTF-8 JSON object as map<string, variant>; with
    another ``kind``, a payload of that type.

    Null for a null value, bytes that are not UTF-8, empty or invalid JSON,
    duplicate keys, JSON that is not an object, and anything after the object.
    Spark's parser ignores what follows a complete value, so the payload is
    parsed as the first element of an array whose second marks the end. The
    mark is the payload's own digest, which no payload can hold.
    """
    mark = F.md5(value)
    return _payload(value, mark, _marked(value, mark), kind)


PLAIN_COL = "_plain"

# JSON values that need no check beyond their form: strings without escapes,
# integers that fit a long, and instants as text.
_PLAIN_VALUES = {"string": r'"[^"\\\x00-\x1F]*+"', "millis": r"(?:0|-?[1-9]\d{0,17}+)"}
_PLAIN_VALUES["instant"] = _PLAIN_VALUES["string"]


def plain_fields(value: Column, schema: RecordSchema) -> Column:
    """The payload cut at its quotes, if it is a JSON object of the schema's
    fields, all of them, in order and with values of their types. Null for any
    other payload, which may still be valid."""
    fields = " *+, *+".join(f'"{n}" *+: *+{_PLAIN_VALUES[k]}' for n, k in schema.fields)
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text) & text.rlike(rf"\A\{{ *+{fields} *+\}}\z"), F.split(text, '"'))


def _plain_values(schema: RecordSchema) -> list[Column]:
    """Typed values of the fields. A quoted value stands alone between two
    quotes, a number with the signs around it."""
    values, name_at = [], 1
    for _, kind in schema.fields:
        if kind == "millis":
            values.append(millis_to_ts(F.btrim(F.col(PLAIN_COL)[name_at + 1], F.lit(" :,}")).cast("bigint")))
        else:
            text = F.col(PLAIN_COL)[name_at + 2]
            values.append(iso_to_ts(text) if kind == "instant" else text)
        name_at += 2 if kind == "millis" else 4
    return values


TYPE_PREFIX = "_jt_"


def _json_type(fields: Column, name: str, typed: bool = False) -> Column:
    """JSON type of a field: from its column added by ``with_field_types``
    when ``typed``, else computed here."""
    return F.col(TYPE_PREFIX + name) if typed else F.schema_of_variant(fields[name])


def _string_value(fields: Column, name: str, typed: bool = False) -> Column:
    return F.when(_json_type(fields, name, typed) == "STRING",
                  F.variant_get(fields[name], "$", "string"))


def _millis_value(fields: Column, name: str, typed: bool = False) -> Column:
    return F.when(_json_type(fields, name, typed) == "BIGINT",
                  F.variant_get(fields[name], "$", "bigint"))


def field_value(fields: Column, name: str, kind: str, typed: bool = False) -> Column:
    """Typed value of one field; null when absent, JSON null or wrongly typed."""
    if kind == "string":
        return _string_value(fields, name, typed)
    if kind == "millis":
        return millis_to_ts(_millis_value(fields, name, typed))
    if kind == "instant":
        return F.coalesce(millis_to_ts(_millis_value(fields, name, typed)),
                          iso_to_ts(_string_value(fields, name, typed)))
    raise ValueError(f"unknown field kind {kind!r}")


def _well_typed(fields: Column, name: str, kind: str, typed: bool = False) -> Column:
    """True when the field is absent, JSON null or of the schema's type."""
    jtype = _json_type(fields, name, typed)
    if kind == "string":
        ok = jtype == "STRING"
    elif kind == "millis":
        ok = jtype == "BIGINT"
    else:
        ok = (jtype == "BIGINT") | ((jtype == "STRING") & iso_to_ts(_string_value(fields, name, typed)).isNotNull())
    return fields[name].isNull() | (jtype == "VOID") | ok


def validation_status(value: Column, fields: Column, schema: RecordSchema, typed: bool = False) -> Column:
    """null_payload, malformed, missing_required or ok, in that precedence."""
    known = F.array(*[F.lit(n) for n in schema.names])
    extra = F.size(F.array_except(F.map_keys(fields), known)) > 0
    badly_typed = ~_all([_well_typed(fields, n, k, typed) for n, k in schema.fields])
    missing = _any([fields[n].isNull() | (_json_type(fields, n, typed) == "VOID") for n in schema.required])
    return (F.when(value.isNull(), F.lit(NULL_PAYLOAD))
            .when(fields.isNull() | extra | badly_typed, F.lit(MALFORMED))
            .when(missing, F.lit(MISSING_REQUIRED))
            .otherwise(F.lit(OK)))


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def with_payload_fields(messages: DataFrame, value_col: str = "value", schema: RecordSchema | None = None) -> DataFrame:
    """Adds the parsed fields as a separate projection, so that the JSON is
    parsed once per record however many fields are read from it.

    They are a map of all fields, or with a ``schema`` a struct of just its own,
    which are found faster. The digest and the parsed array are columns of their
    own too: as parts of one expression they would be computed at each use.
    """
    kind = "map<string,variant>" if schema is None else f"struct<{','.join(f'{n}:variant' for n in schema.names)}>"
    value, mark = F.col(value_col), F.col("_mark")
    parsed = messages.withColumn("_mark", F.md5(value)).withColumn("_parsed", _marked(value, mark))
    return parsed.select(*messages.columns, _payload(value, mark, F.col("_parsed"), kind).alias(FIELDS_COL))


def with_field_types(parsed: DataFrame, schema: RecordSchema) -> DataFrame:
    """Adds the JSON type of each schema field as its own column, so that
    the typed values and the validation status share one type test."""
    fields = F.col(FIELDS_COL)
    return parsed.select("*", *[F.schema_of_variant(fields[n]).alias(TYPE_PREFIX + n) for n in schema.names])


def typed_fields(schema: RecordSchema, typed: bool = False) -> list[Column]:
    fields = F.col(FIELDS_COL)
    return [field_value(fields, n, k, typed).alias(n) for n, k in schema.fields]


def decoded_fields(schema: RecordSchema) -> list[Column]:
    """Typed values of the fields, from ``plain_fields`` where there are any."""
    plain = F.col(PLAIN_COL).isNotNull()
    return [F.when(plain, value).otherwise(strict).alias(n)
            for value, strict, n in zip(_plain_values(schema), typed_fields(schema), schema.names, strict=True)]


def parse_once(parsed: DataFrame, keep: list[str], columns: list[Column]) -> DataFrame:
    """Selects ``keep`` and the derived ``columns`` of a frame holding the
    parsed field map.

    The derived columns are produced by a generator over a one-row array, so
    a later filter on them cannot be pushed below it and inline the JSON
    parse once per reference: every payload is parsed exactly once.
    """
    return parsed.select(*keep, F.inline(F.array(F.struct(*columns))))
