"""Strict JSON validation on top of ``from_json``. Functions take and return SQL expression strings.

By itself ``from_json`` ignores trailing content after the first value, and does not distinguish the number 7 from the
string "7". Prefixing every string, keys included, with a marker before parsing solves both problems. A parsed value
that has the marker was a string. An unmarked sentinel appended to the input cannot be forged, so the parser only
reaches it if the input is exactly one value.
"""

from collections.abc import Iterable

_STRING_MARKER = "s"
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_PARSER_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'maxStringLen', '2147483647')"
_WHITE_SPACE = r"[ \t\r\n]*+"


def starts_with_array(text: str) -> str:
    return rf"{text} RLIKE r'\A{_WHITE_SPACE}\['"


def parse(text: str) -> str:
    """Parse JSON text. Assign the result to a named column before passing it to ``elements``."""
    marked = f"""regexp_replace({text}, r'{_STRING_PATTERN}', '"{_STRING_MARKER}$1')"""
    as_array = f"if({starts_with_array(text)}, {marked}, '[' || {marked} || ']')"
    return f"""from_json('[' || {as_array} || ',["end"]]', 'array<array<string>>', {_PARSER_OPTIONS})"""


def elements(parsed: str, is_array: str) -> str:
    """Return the marked array elements, or the single value; null unless the input was exactly one RFC 8259 value."""
    return f"""
        CASE WHEN size({parsed}) = 2 AND get({parsed}, 1) = array('end')
              AND ({is_array} OR size(get({parsed}, 0)) = 1) THEN get({parsed}, 0) END"""


def extract_members(element: str, keys: Iterable[str]) -> str:
    """Extract the marked values of ``keys`` as a struct; null for non-objects. Duplicate keys use the last value."""
    marked_fields = ",".join(f"{_STRING_MARKER}{key}:string" for key in keys)
    output_fields = ",".join(f"{key}:string" for key in keys)
    parsed = f"from_json({element}, 'struct<{marked_fields}>', {_PARSER_OPTIONS})"
    return f"CASE WHEN startswith({element}, '{{') THEN CAST({parsed} AS struct<{output_fields}>) END"


def has_keys(element: str, keys: Iterable[str]) -> str:
    """Check that an object contains all ``keys``, distinguishing an explicit null from a missing key."""
    required_keys = ", ".join(f"'{_STRING_MARKER}{key}'" for key in keys)
    return (
        f"size(array_except(array({required_keys}), json_object_keys({element}))) = 0"
    )


def string_value(member: str) -> str:
    """Return the member's value if it is a JSON string, otherwise null."""
    return f"CASE WHEN startswith({member}, '{_STRING_MARKER}') THEN substr({member}, 2) END"


def integer_digits(member: str) -> str:
    """Return the member's digits if it is a JSON integer, otherwise null."""
    return rf"CASE WHEN {member} RLIKE r'\A-?\d++\z' THEN {member} END"
