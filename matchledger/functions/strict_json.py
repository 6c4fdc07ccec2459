"""Strict parsing of strings that must consist of exactly one JSON object."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column | str, schema: str) -> Column:
    """Parse ``text`` with the DDL ``schema``, returning null unless it is one strict JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array whose second element is a sentinel containing the text's hash. The parser only
    finds the sentinel at that position if the text was exactly one complete value.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]'))
    parsed = F.from_json(
        wrapped, f"array<struct<{schema}, _seal: string>>", _STRICT_JSON_OPTIONS
    )

    def unwrap(values: Column) -> Column:
        is_valid = (F.array_size(values) == 2) & (F.get(values, 1)["_seal"] == sentinel)
        return F.when(is_valid, F.get(values, 0).dropFields("_seal"))

    # Binding to a lambda variable parses the text once, however often ``unwrap`` uses the result.
    return F.get(F.transform(F.array(parsed), unwrap), 0)
