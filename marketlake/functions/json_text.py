"""Reading JSON text strictly: whole values only, and only fields of the wanted kind."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_END = "~end~"
_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_INTEGER = r"^[+-]?\d+$"
#: Spark's readers also take text that is not JSON, unless told otherwise.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _stands_alone(text: Column) -> Column:
    """Whether nothing stands before or after the first JSON value.

    Spark's parsers stop after the first value.  Put in front of a marker in an array, a text
    is one whole value exactly when the marker comes second.
    """
    listed = F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))
    return F.coalesce(F.get_json_object(listed, "$[1]") == _END, F.lit(False))


def object_fields(text: Column) -> Column:
    """Keys and values of a JSON object, as an array of structs; of a repeated key, the last value."""
    fields = F.from_json(text, "map<string,variant>", _STRICT)
    return F.transform(F.array_distinct(F.map_keys(fields)), lambda key: F.struct(
        key.alias("key"), F.element_at(F.filter(F.map_entries(fields), lambda entry: entry["key"] == key), -1)["value"].alias("value")))


def kind_of(value: Column) -> Column:
    """Kind of a JSON value: text, integer, fraction (also an exponent), boolean, null, array or object."""
    schema = F.schema_of_variant(value)
    return (F.when(schema.isNull() | (schema == "VOID"), "null").when(schema == "STRING", "text")
            .when(schema == "BOOLEAN", "boolean").when(schema.startswith("ARRAY"), "array")
            .when(schema.startswith("OBJECT"), "object")
            # Integers that do not fit into a long are held as decimals of 19 digits or more.
            .when((schema == "BIGINT") | schema.rlike(r"^DECIMAL\((19|[23]\d),0\)$"), "integer").otherwise("fraction"))


def parse_whole(text: Column) -> Column:
    """The JSON value that makes up the whole text, as a variant; NULL if there is none.

    Variants cannot hold a key twice.  Where an object repeats a key, the last value counts; where an
    object inside it does, the value is NULL although the text is valid (``is_json``).
    """
    last = object_fields(text)
    return F.when(_stands_alone(text), F.coalesce(F.try_parse_json(text), F.to_variant_object(F.map_from_entries(last))))


def is_json(text: Column, parsed: Column) -> Column:
    """Whether a text is valid JSON, given what ``parse_whole`` made of it."""
    wrapped = F.concat(F.lit('{"value":'), text, F.lit("}"))
    broken = F.from_json(wrapped, "broken string", _STRICT | {"columnNameOfCorruptRecord": "broken"})["broken"]
    return F.when(parsed.isNotNull(), True).when(_stands_alone(text), broken.isNull()).otherwise(False)


def number_at(value: Column, path: str, kind: str = "double") -> Column:
    """A number, or text that is a plain number; anything else is NULL."""
    pattern = _NUMBER if kind == "double" else _INTEGER
    return F.when(F.try_variant_get(value, path, "string").rlike(pattern), F.try_variant_get(value, path, kind))


def _has_kind(value: Column, path: str, kind: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(value, path, "variant")) == kind


def text_at(value: Column, path: str) -> Column:
    """A text; anything else is NULL."""
    return F.when(_has_kind(value, path, "STRING"), F.try_variant_get(value, path, "string"))


def is_true_at(value: Column, path: str) -> Column:
    """Whether there is the JSON value ``true``."""
    return F.coalesce(_has_kind(value, path, "BOOLEAN") & F.try_variant_get(value, path, "boolean"), F.lit(False))


def is_text(value: Column, field: str) -> Column:
    """Whether a field of a JSON object is text; NULL if the field is absent."""
    return _has_kind(value, f"$.{field}", "STRING")
