"""Strict JSON parsing, and type conversion for metric values that mix numbers with text such as ``N/A``."""

import json
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tagscope.functions.text import matches_fully

DECIMAL_PATTERN = r"[-+]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?"


def parse_json_strict(text: str) -> Column:
    """Parse a text column as a variant. Returns null unless the entire text is a single JSON value.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash appended as a sentinel, and is accepted only if that hash parses as
    the second element. The input cannot forge its own hash. Valid JSON that exceeds the parser's size
    limits also returns null, so retry rejected values with ``parse_json_fields``.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def unwrap(parsed: Column) -> Column:
        is_fully_parsed = F.try_variant_get(parsed, "$[1]", "long") == sentinel
        return F.when(is_fully_parsed, F.try_variant_get(parsed, "$[0]", "variant"))

    # Transform a single-element array so the text is parsed once even though the result is used twice.
    return F.transform(F.array(wrapped), unwrap)[0]


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def load_json_object(json_bytes: bytes, **hooks) -> dict | None:
    """Parse JSON of any size into a dict. Returns None unless the input is a single valid UTF-8 JSON object."""
    try:
        value = json.loads(
            json_bytes.decode(), parse_constant=_reject_constant, **hooks
        )
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def parse_json_fields(text: Column, field_names: Collection[str]) -> Column:
    """Parse a JSON object of any size as a variant, keeping only ``field_names`` at every depth. Null if invalid."""

    def prune_fields(body: bytes) -> str | None:
        pruned = load_json_object(
            body,
            object_pairs_hook=lambda pairs: dict(
                pair for pair in pairs if pair[0] in field_names
            ),
        )
        return None if pruned is None else json.dumps(pruned)

    @F.arrow_udf("string")
    def prune_fields_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [prune_fields(body) if body else None for body in bodies.to_pylist()],
            pa.string(),
        )

    return F.try_parse_json(prune_fields_udf(text.cast("binary")))


def number_value(value: Column) -> Column:
    """Cast a decimal string to double. Anything else, including ``NaN`` and ``1f``, becomes null."""
    return F.when(matches_fully(value, DECIMAL_PATTERN), value.try_cast("double"))


def text_value(value: Column) -> Column:
    """Return the value if it is non-empty and non-numeric, otherwise null."""
    return F.when((value != "") & ~matches_fully(value, DECIMAL_PATTERN), value)
