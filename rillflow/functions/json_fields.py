"""Typed access to members of JSON objects held as text.

A member is taken only when its JSON type is the expected one: a string member
for text fields and a number for numeric fields. A missing member, JSON null, a
member of another type, or a text that is not a JSON object yields null for
that field alone. Parsing goes through Spark's VARIANT type, which records the
JSON type of every value, so the checks run in the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def json_object(text, names, present=()) -> Column:
    """The members ``names`` of a JSON object text, as a struct of VARIANTs.

    Null unless the text holds exactly one JSON object; text after it makes it
    no object. Of members with the same name the last counts. Members in
    ``present`` are returned as JSON text, which is null only if they are missing or null.
    """
    text = F.col(text) if isinstance(text, str) else text
    members = ", ".join([*(f"`{name}` variant" for name in names), *(f"`{name}` string" for name in present)])
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # Inside brackets, whatever follows the object is an error or a second element.
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{members}>>", strict)
    bare = F.btrim(text, F.lit(" \t\n\r"))
    # A text could close these brackets and open others, which can't be right inside braces too.
    # Read as text, the object may repeat members at any depth, which a VARIANT refuses.
    inside = F.from_json(F.concat(F.lit('{"object":'), text, F.lit("}")), "object string", strict)["object"]
    whole = bare.startswith("{") & bare.endswith("}") & (~text.contains("]") | inside.isNotNull())
    # The lambda names the parsed values, so that they are parsed once.
    only = F.transform(F.array(values), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0))))
    return F.when(whole, F.get(only, F.lit(0)))


def string_value(member) -> Column:
    """A member (a VARIANT column) as text when it is a JSON string, else null."""
    member = F.col(member) if isinstance(member, str) else member
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))


def number_value(member) -> Column:
    """A member (a VARIANT column) as a double when it is a JSON number, else null."""
    member = F.col(member) if isinstance(member, str) else member
    return F.when(F.schema_of_variant(member).rlike(_NUMBER_TYPES),
                  F.try_variant_get(member, "$", "double"))


def typed_value(member, variant_type: str) -> Column:
    """A member (a VARIANT column) as a value of ``variant_type``, such as BIGINT or BOOLEAN, else null."""
    member = F.col(member) if isinstance(member, str) else member
    return F.when(F.schema_of_variant(member) == variant_type, F.try_variant_get(member, "$", variant_type.lower()))


def typed_members(df, parsed: str, fields, keep=()):
    """Take typed members of the ``json_object`` in column ``parsed``.

    ``fields`` lists ``(name, kind)`` pairs with kind ``"string"`` or
    ``"number"``. Each member is looked up once, in a first projection, and
    its type tested and value read in a second one.
    """
    looked_up = df.select(*keep, *[F.col(parsed)[name].alias(f"_member_{name}") for name, _ in fields])
    convert = {"string": string_value, "number": number_value}
    return looked_up.select(*keep, *[convert[kind](f"_member_{name}").alias(name)
                                     for name, kind in fields])
