"""Strict parsing of strings into dates and numbers.

Each function takes a SQL expression of type string and returns SQL text, so that it can also be used inside
an array lambda. The result is null if parsing fails. Spark's built-in casts are too lenient for input
validation: they accept ``2026`` as a date and allow non-ASCII digits in numbers.
"""

_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_PLAIN_INTEGER = r"\A-?\d{1,9}\z"
_PLAIN_AMOUNT = r"\A-?\d{1,12}(?:\.\d{1,6})?\z"
_NUMBER_PATTERN = r"\A *+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))? *\z"

# Digits beyond the twentieth cannot affect a value below 10^12 that is truncated or rounded to six decimal places.
_SIGNIFICANT_DIGITS = 20


def iso_date(text: str) -> str:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return f"CASE WHEN {text} RLIKE r'{_ISO_DATE}' THEN try_cast({text} AS date) END"


def truncated_int(text: str) -> str:
    """Parse a number as an int, truncating toward zero (2.9 becomes 2); null on overflow."""
    return f"""
        CASE WHEN {text} RLIKE r'{_PLAIN_INTEGER}' THEN CAST({text} AS int)
             ELSE try_cast({_parse_number(text)} div 1 AS int) END"""


def amount(text: str) -> str:
    """A number rounded to six places, halves away from zero; null if that does not fit decimal(18,6)."""
    return f"""
        CASE WHEN {text} RLIKE r'{_PLAIN_AMOUNT}' THEN CAST({text} AS decimal(18,6))
             ELSE try_cast({_parse_number(text)} AS decimal(18,6)) END"""


def _parse_number(text: str) -> str:
    """Parse an ASCII number below 10^12 in magnitude, with optional sign, point, exponent and surrounding spaces.

    The text is first normalised to ``0.<digits>e<magnitude>`` with a bounded number of digits, because the cast
    would otherwise round a long fraction or fail on an extreme exponent.
    """
    sign, integer, fraction, exponent = (
        f"regexp_extract({text}, r'{_NUMBER_PATTERN}', {n})" for n in range(1, 5)
    )
    parts = f"""struct(
        {sign} AS sign,
        trim(LEADING '0' FROM {integer} || {fraction}) AS digits,
        coalesce(try_cast(nullif({exponent}, '') AS double), 0) - length({fraction}) AS shift)"""
    magnitude = "length(number.digits) + number.shift"
    normalised = f"number.sign || '0.' || left(number.digits, {_SIGNIFICANT_DIGITS}) || 'e' || int({magnitude})"
    value = f"""
        CASE WHEN number.digits = '' OR {magnitude} < -6 THEN 0
             WHEN {magnitude} <= 12 THEN CAST({normalised} AS decimal(38,26)) END"""
    # Bind the parts once in a lambda. Inlining them makes the generated method too large for the JVM to compile.
    return f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN transform(array({parts}), number -> {value})[0] END"
