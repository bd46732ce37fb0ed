"""Column functions for reading JSON text the way the game server does.

All parsing happens in the JVM through Spark's VARIANT type, so each text is
parsed once per row and no Python worker is involved.

Spark's JSON parser stops after the first complete value and ignores
whatever follows (``{"a":1} x`` parses).  To accept only texts that hold
exactly one JSON value, the text is parsed as the first element of a
two-element array whose second element is the text's own SHA-256: the parse is
kept only if that comes back as element 1 and nothing follows it.  No text can
hold its own hash, so none can fake the end.

Parsing is the costly step, so the parsed document is computed in its own
projection behind an always-true test on the (non-deterministic) partition
id.  That stops Catalyst from copying the parse into filters pushed below it
or into merged projections: every text is parsed exactly once however many
fields and checks read the document.  (A test on ``rand()`` would not do:
the optimizer knows its range and folds the test away.)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON's own white space characters (RFC 8259): space, tab, line feed, return.
JSON_WHITESPACE = " \t\n\r"

# Characters str.strip() removes around an integer text: Unicode white space
# plus the ASCII file, group, record and unit separators.
_INT_TEXT = r"^[\p{IsWhite_Space}\x{1c}-\x{1f}]*([+-]?[0-9]+)[\p{IsWhite_Space}\x{1c}-\x{1f}]*$"


def staged(value: Column) -> Column:
    """``value`` behind an always-true test on the partition id.

    A projection holding such a column is non-deterministic, so Catalyst
    neither copies its expressions into filters pushed below it nor merges
    it into the projection above: whatever reads the column reads a computed
    value instead of re-evaluating the expression.
    """
    return F.when(F.spark_partition_id() >= 0, value)


def parse_document(text: Column) -> Column:
    """VARIANT array ``[value, hash of the text]``; NULL unless ``text`` is one JSON value.

    Paths into the value start with ``$[0]``.  Use :func:`is_document` to test
    that the parse covered the whole text.
    """
    return staged(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.sha2(text, 256), F.lit('"]'))))


def is_document(wrapped: Column, text: Column) -> Column:
    """True when ``wrapped`` (:func:`parse_document` of ``text``) holds exactly one value."""
    return (F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == F.sha2(text, 256), F.lit(False))
            & F.try_variant_get(wrapped, "$[2]", "variant").isNull())


def starts_object(text: Column) -> Column:
    """True when the first non-white-space character of ``text`` is ``{``.

    For a text already known to hold one JSON value this means the value is
    an object, without walking the whole value.
    """
    return F.coalesce(F.ltrim(text, F.lit(JSON_WHITESPACE)).startswith("{"), F.lit(False))


def field(wrapped: Column, name: str) -> Column:
    """The top-level field ``name`` of the document as VARIANT.

    SQL NULL when the key is absent or the document is not an object; a
    JSON ``null`` comes back as a VARIANT null (not SQL NULL).
    """
    return F.try_variant_get(wrapped, _path(name), "variant")


def json_type(value: Column) -> Column:
    """Spark's type name of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), ARRAY<..> or OBJECT<..>; NULL for SQL NULL."""
    return F.schema_of_variant(value)


def string_value(value: Column) -> Column:
    """The string held by a VARIANT value, NULL unless it is a JSON string."""
    return F.when(json_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def coerce_amount(value: Column) -> Column:
    """The server's integer conversion of a JSON ``amount`` as BIGINT.

    * integer: as is; number with fraction or exponent: truncated toward zero;
    * ``true`` 1, ``false`` 0;
    * string of an optional sign and ASCII digits, white space around allowed;
    * anything else (null, list, object, other strings) or a result outside
      the signed 64-bit range: NULL.
    """
    kind = json_type(value)
    # Read the text only for JSON strings: a conversion of another type would
    # build a cast for every row.
    digits = F.regexp_extract(F.when(kind == "STRING", F.try_variant_get(value, "$", "string")), _INT_TEXT, 1)
    # A cast would take a double of 2^63 for the largest integer.
    double = F.when(kind == "DOUBLE", F.try_variant_get(value, "$", "double"))
    return (F.when((kind == "BIGINT") | kind.startswith("DECIMAL") | (double >= -2.0 ** 63) & (double < 2.0 ** 63),
                   F.try_variant_get(value, "$", "bigint"))
            .when(kind == "BOOLEAN",
                  F.when(F.try_variant_get(value, "$", "boolean"), F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
            .when(kind == "STRING",
                  F.when(digits != "", digits.try_cast("bigint"))))


def strict_int32(value: Column) -> Column:
    """A JSON integer written without fraction or exponent and inside the
    32-bit range, as INT; NULL for anything else."""
    as_long = F.when(json_type(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))
    return F.when(as_long.between(-2147483648, 2147483647), as_long.cast("int"))


def _path(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$[0]['{escaped}']"
