"""Strict parsing of raw JSON.

On its own, ``from_json`` is too permissive for audited accounting data: it ignores trailing content
after the first value and accepts a single object as an array. To reject both, the text is parsed as
the only element of an array inside an envelope object whose final field must also be parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybarn.functions import ColumnOrName, evaluate_once

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}


def _wrap_in_envelope(text: ColumnOrName) -> Column:
    return F.concat(F.lit('{"content":['), text, F.lit('],"closed":true}'))


def _has_single_value(envelope: Column) -> Column:
    return envelope["closed"].isNotNull() & F.array_size(
        envelope["content"]
    ).eqNullSafe(1)


def is_valid_json(text: ColumnOrName) -> Column:
    """Return whether the entire text is a single valid JSON value."""
    return evaluate_once(
        F.from_json(
            _wrap_in_envelope(text),
            "content array<string>, closed boolean",
            _PARSER_OPTIONS,
        ),
        _has_single_value,
    )


def parse_json(text: ColumnOrName, data_type: str) -> Column:
    """Parse the text as ``data_type``, or return null unless it is valid JSON with that structure.

    A field with a type mismatch becomes null and the rest of the value is preserved. Only records that
    fail to parse cleanly are parsed again, to distinguish type mismatches from syntax errors.
    """
    parsed = F.from_json(
        _wrap_in_envelope(text),
        f"content array<{data_type}>, closed boolean, flaw string",
        _PARSER_OPTIONS,
    )

    def extract_content(envelope: Column) -> Column:
        parsed_cleanly = envelope["flaw"].isNull() & _has_single_value(envelope)
        return F.when(
            parsed_cleanly | is_valid_json(text), F.get(envelope["content"], 0)
        )

    return evaluate_once(parsed, extract_content)
