"""Strict, type-preserving parsing of a JSON object's top-level fields.

``from_json`` alone is too permissive for validation: it cannot distinguish ``"7"`` from ``7`` in a string field,
accepts ``"NaN"`` as a number and ignores trailing content. To work around this, every JSON string, including field
names, is prefixed with a space before parsing, and all fields are read as strings. The resulting *token* starts with
a space if and only if the field was a string; any other token is the JSON text of a number, boolean, array or object.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_MARKED_STRING_PATTERN = r'" ((?:[^"\\]++|\\.)*+")'


def extract_json_tokens(payload: Column, field_names: Iterable[str]) -> Column:
    """Return a struct of tokens for the given fields, or null if the payload is not a single valid UTF-8 JSON object.

    Missing fields and JSON nulls produce null tokens. For duplicate keys, the last value is used.
    """
    field_names = list(field_names)
    marked_json = _mark_strings(payload.cast("string"))

    # Append a sentinel whose unmarked key cannot occur in a payload. It is at index 1 only after exactly one value.
    fields_ddl = ", ".join(f"` {name}`: string" for name in field_names)
    schema = f"elements array<struct<{fields_ddl}, end: boolean>>, corrupt string"
    wrapped_json = F.concat(
        F.lit('{"elements":['), marked_json, F.lit(',{"end":true}]}')
    )

    def extract_if_valid(parsed: Column) -> Column:
        record, sentinel = (F.get(parsed["elements"], index) for index in (0, 1))
        is_valid = parsed["corrupt"].isNull() & record.isNotNull() & sentinel["end"]
        return F.when(
            is_valid,
            F.struct(*[record[f" {name}"].alias(name) for name in field_names]),
        )

    return F.transform(
        F.array(F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)),
        extract_if_valid,
    )[0]


def cast_token(token: Column, data_type: str) -> Column:
    """Cast a token to ``string``, ``bigint``, ``double`` or ``boolean``, returning null on a JSON type mismatch.

    Only ``string`` accepts every JSON type: non-string values are returned as JSON text.
    """
    is_string = token.startswith(" ")
    if data_type == "string":
        return F.when(is_string, F.substr(token, F.lit(2))).otherwise(
            F.regexp_replace(token, _MARKED_STRING_PATTERN, '"$1')
        )
    if data_type == "bigint":
        return F.when(~is_string, token.try_cast("bigint"))
    if data_type == "double":
        # The parser returns a number that overflows a double as a quoted, unmarked "Infinity".
        return F.when(~is_string, F.btrim(token, F.lit('"')).try_cast("double"))
    if data_type == "boolean":
        return F.when(token.isin("true", "false"), token == "true")
    raise ValueError(f"no JSON type stands for {data_type!r}")


def has_wrong_type(token: Column, data_type: str) -> Column:
    """Return true if the token is non-null and its JSON type does not match ``data_type``."""
    matches_type = (
        token.startswith(" ")
        if data_type == "string"
        else cast_token(token, data_type).isNotNull()
    )
    return token.isNotNull() & ~matches_type


def _mark_strings(text: Column) -> Column:
    """Insert a space after each opening and closing quote. The parser ignores the space after a closing quote."""
    # First rewrite escaped quotes as Unicode escapes, along with escaped backslashes, which could be misread as
    # the start of an escaped quote.
    unicode_escaped = F.replace(
        F.replace(text, F.lit(r"\\"), F.lit(r"\u005c")), F.lit(r"\""), F.lit(r"\u0022")
    )
    normalized = F.when(text.contains(r"\""), unicode_escaped).otherwise(text)
    return F.when(F.is_valid_utf8(text), F.replace(normalized, F.lit('"'), F.lit('" ')))
