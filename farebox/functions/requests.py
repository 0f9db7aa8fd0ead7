"""Column builders that parse and check the fields of a prediction request body.

A body is parsed with ``from_json`` into one text value per required field (numbers keep their
text as sent, strings their content), so every check below is a plain Column expression that runs
inside the scan stage.

Acceptance rules per field:

* absent or JSON null                          -> ``missing``
* NaN or ±Infinity, as a JSON token or a string -> ``non_finite``
* a JSON number, or a string holding a decimal number (surrounding white space ignored),
  that fits the field's type; whole-number fields need an integral value in range
  (``2.0`` gives 2; ``1.5``, ``'abc'`` and ``''`` are rejected)  -> accepted
* anything else (booleans, objects, junk text)  -> ``invalid``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.sources.layouts import REQUEST_FIELDS

#: Name of the column that tells whether a body is anything but one JSON object.
CORRUPT = "_corrupt_body"

# One text value per required field.
BODY_TEXT_SCHEMA = T.StructType([T.StructField(f.name, T.StringType()) for f in REQUEST_FIELDS.fields])

WHITE_SPACE = " \t\n\r\f\v"

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number without an exponent: digits and at most a point followed by zeros.
WHOLE_TEXT = r"^[+-]?([0-9]+\.?0*|\.0+)$"
# The parts of a number: digits before and after the point, and the exponent.
NUMBER_PARTS = r"^[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"
# NaN and infinities as the JSON parser renders them (possibly quoted) or as strings.
NON_FINITE_TEXT = r'(?i)^"?[+-]?(nan|inf|infinity)"?$'

# Exact decimal that whole numbers pass through before they are narrowed.
_EXACT = T.DecimalType(38, 18)


def trimmed(text: Column) -> Column:
    """The text without white space at its ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


# A JSON string or number, each in a group of its own.
TOKEN = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)'

# Numbers that a double may not hold exactly: with an exponent or with many digits.
INEXACT = r"[0-9][eE][+-]?[0-9]|[0-9.]{16}"


def quoted_numbers(body: Column) -> Column:
    """The body with every number as a string, because the parser would round it to a double.

    A control character, which no JSON text may hold, marks the ends of both kinds of tokens.  A
    string has two marks side by side behind it, which go; those around a number become quotes.
    """
    marked = F.regexp_replace(body, TOKEN, "$1\u0001$2\u0001")
    return F.replace(F.replace(marked, F.lit("\u0001\u0001"), F.lit("")), F.lit("\u0001"), F.lit('"'))


def parse_body(body: str | Column) -> Column:
    """The body parsed into a struct of field texts and ``_corrupt_body``, which is true when
    the body is not a single JSON object (null, arrays, scalars, truncated or further text).

    The body is read as the only element of an array, so that text after the object counts.  A body
    that could close the array itself, or whose numbers were quoted, is read once more as sent, as
    the only value of an object.
    """
    b = F.col(body) if isinstance(body, str) else body
    strict = {"allowSingleQuotes": "false"}
    inexact = b.rlike(INEXACT)
    exact = F.when(inexact, quoted_numbers(b)).otherwise(b)
    elements = F.from_json(F.concat(F.lit("["), exact, F.lit("]")), T.ArrayType(BODY_TEXT_SCHEMA), strict)
    value = F.from_json(F.concat(F.lit('{"body":'), b, F.lit("}")), f"body struct<{REQUEST_FIELDS.names[0]}:string>", strict)
    as_value = F.when(inexact | F.contains(b, F.lit("]")), value.body.isNotNull()).otherwise(True)

    def only(found: Column) -> Column:
        first = F.get(found, F.lit(0))
        single = (F.size(found) == 1) & first.isNotNull() & as_value & F.endswith(trimmed(b), F.lit("}"))
        return F.struct(*(first[f.name].alias(f.name) for f in BODY_TEXT_SCHEMA), (~F.coalesce(single, F.lit(False))).alias(CORRUPT))

    # The lambda binds the parsed array, so the body is parsed once however often it is used.
    return F.get(F.transform(F.array(elements), only), F.lit(0))


def field_value(text: Column, data_type: T.DataType) -> Column:
    """The accepted typed value of a field's text, or null when it is not accepted."""
    t = trimmed(text)
    numeric = t.rlike(DECIMAL_TEXT)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        d = t.try_cast(T.DoubleType())
        return F.when(numeric & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)
    exact = t.try_cast(_EXACT)
    before, after, exponent = (F.regexp_extract(t, NUMBER_PARTS, i) for i in (1, 2, 3))
    digits = F.concat(before, after)
    significant = F.rtrim(digits, F.lit("0"))
    # With an exponent, a number is whole if that shifts its last digit but zero before the point.
    shifted = F.length(after) - (F.length(digits) - F.length(significant)) <= exponent.try_cast(T.IntegerType())
    scaled = F.when(significant == "", F.lit(0).cast(_EXACT)).when(shifted, exact)
    whole = F.when(t.rlike(WHOLE_TEXT), exact).when(t.rlike("[eE]"), scaled)
    return F.when(numeric, whole.try_cast(data_type))


def field_problem(text: Column, value: Column) -> Column:
    """``missing``, ``non_finite`` or ``invalid`` for a rejected field; null when accepted."""
    t = trimmed(text)
    overflow = t.rlike(DECIMAL_TEXT) & F.abs(t.try_cast(T.DoubleType())).eqNullSafe(F.lit(float("inf")))
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(t.rlike(NON_FINITE_TEXT) | overflow, F.lit("non_finite"))
        .when(value.isNull(), F.lit("invalid"))
    )
