"""Render parsed feed values as the text a Python producer writes with str().

Spark reads a JSON number as text through Jackson, which writes integers unchanged and
floats the way Java's Double.toString does. Python's float repr differs only in where
it switches to exponent notation, so the Java text is rewritten into the Python form:
plain for 1e-4 <= |x| < 1e16, otherwise `d.ddde-05` / `de+16`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_JAVA_EXP = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def python_number_text(text: Column) -> Column:
    """Java/Jackson number text -> Python str() text; JSON null gives 'None'."""
    sign = F.regexp_extract(text, _JAVA_EXP, 1)
    lead = F.regexp_extract(text, _JAVA_EXP, 2)
    frac_raw = F.regexp_extract(text, _JAVA_EXP, 3)
    exp = F.regexp_extract(text, _JAVA_EXP, 4).cast("int")
    frac = F.when(frac_raw == "0", F.lit("")).otherwise(frac_raw)
    digits = F.concat(lead, frac)
    ndig = F.length(digits)
    # Plain notation for exponents Python keeps plain but Java does not (-4, 7..15).
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), F.lit(3)), digits)
    int_len = exp + F.lit(1)
    large = F.when(
        ndig <= int_len,
        F.concat(sign, digits, F.repeat(F.lit("0"), int_len - ndig), F.lit(".0")),
    ).otherwise(
        F.concat(sign, F.substr(digits, F.lit(1), int_len), F.lit("."), F.substr(digits, int_len + F.lit(1)))
    )
    sci = F.concat(
        sign,
        lead,
        F.when(frac == "", F.lit("")).otherwise(F.concat(F.lit("."), frac)),
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp) < 10, F.lit("0")).otherwise(F.lit("")),
        F.abs(exp).cast("string"),
    )
    rewritten = (
        F.when(exp == -4, small)
        .when((exp >= 7) & (exp < 16), large)
        .otherwise(sci)
    )
    return (
        F.when(text.isNull(), F.lit("None"))
        .when(text.rlike(_JAVA_EXP), rewritten)
        .when(text == "NaN", F.lit("nan"))
        .when(text == "Infinity", F.lit("inf"))
        .when(text == "-Infinity", F.lit("-inf"))
        .otherwise(text)
    )


def python_str_text(text: Column) -> Column:
    """str() of a JSON string or null: the text itself, or 'None'."""
    return F.coalesce(text, F.lit("None"))


# A JSON list of strings without commas, quotes or characters to escape: Python writes it with other quotes and spaces.
_PLAIN_LIST = r"""^\[(?:"[ !#-&(-+\--\[\]-~]*+"(?:,"[ !#-&(-+\--\[\]-~]*+")*+)?+\]\z"""
_UNPRINTABLE = r"[\p{C}\p{Z}&&[^ ]]"


def python_string_literal(text: Column) -> Column:
    """repr() of a string: single quotes unless it holds some and no double ones; backslashes,
    line breaks and unprintable characters are escaped."""
    double = F.contains(text, F.lit("'")) & ~F.contains(text, F.lit('"'))

    def shown(c: Column) -> Column:
        code = F.lower(F.hex(F.ascii(c)))
        return (
            F.when(c == "\\", F.lit("\\\\"))
            .when((c == "'") & ~double, F.lit("\\'"))
            .when(c == "\n", F.lit("\\n")).when(c == "\r", F.lit("\\r")).when(c == "\t", F.lit("\\t"))
            .when(~c.rlike(_UNPRINTABLE), c)
            .when(F.length(code) <= 2, F.concat(F.lit("\\x"), F.lpad(code, 2, "0")))
            .when(F.length(code) <= 4, F.concat(F.lit("\\u"), F.lpad(code, 4, "0")))
            .otherwise(F.concat(F.lit("\\U"), F.lpad(code, 8, "0")))
        )

    quote = F.when(double, F.lit('"')).otherwise(F.lit("'"))
    return F.concat(quote, F.array_join(F.transform(F.split(text, ""), shown), ""), quote)


def python_conditions_text(trade: Column, conditions: Column) -> Column:
    """str() of the conditions `c` of a trade: a list literal such as ['1', '12'], or None.

    `trade` is the trade's JSON text and `conditions` its field c, already read as text. Lists
    of plain strings, nearly all there are, are rewritten as text. Others are read by type: a
    null gives None, a boolean True or False, a number its digits; a list or object inside the
    list stays JSON text.
    """
    plain = conditions.rlike(_PLAIN_LIST) & ~F.contains(trade, F.lit("\\"))
    rewritten = F.replace(F.replace(conditions, F.lit('","'), F.lit("', '")), F.lit('"'), F.lit("'"))

    def shown(v: Column) -> Column:
        kind, text = F.schema_of_variant(v), v.cast("string")
        return (
            F.when(v.isNull() | F.is_variant_null(v), F.lit("None"))
            .when(kind == "STRING", python_string_literal(text))
            .when(kind == "BOOLEAN", F.initcap(text))
            .otherwise(python_number_text(text))
        )

    value = F.try_variant_get(F.try_parse_json(trade), "$.c", "variant")
    items = F.transform(value.try_cast("array<variant>"), shown)
    listed = F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))
    return (
        F.when(conditions.isNull(), F.lit("None"))
        .when(plain, rewritten)
        .when(F.schema_of_variant(value).startswith("ARRAY"), listed)
        .when(F.schema_of_variant(value) == "BOOLEAN", F.initcap(conditions))
        .otherwise(conditions)
    )


def json_string(text: Column) -> Column:
    """JSON encoding of a string (quotes included), as json.dumps writes it; null gives 'null'."""
    return F.coalesce(F.to_json(text.cast("variant")), F.lit("null"))
