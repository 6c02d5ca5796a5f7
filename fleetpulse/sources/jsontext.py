"""Strict parsing of texts that must each be one complete JSON object."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType, VariantType

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "_end"
_PARSED = "_parsed_json"


def _closed(text: str) -> Column:
    return F.concat(F.lit("["), F.col(text), F.lit(f',{{"{_END}":1}}]'))


def parse_objects(df: DataFrame, text: str, members: StructType, out: str) -> DataFrame:
    """Add ``out``: the declared ``members`` of the JSON object in column ``text``.

    ``out`` is null unless the text is exactly one complete JSON object.  The JSON
    parser stops after the first value, so the text is parsed as the first item of a
    list with a closing mark behind it: cut-off or trailing text breaks the list.
    The parse sits in a generator, which filters are not pushed through, so each text
    is parsed once however many of its members later steps filter on.
    """
    item = StructType([*members.fields, StructField(_END, IntegerType())])
    parsed = df.select("*", F.explode_outer(F.array(F.from_json(_closed(text), ArrayType(item), STRICT_JSON))).alias(_PARSED))
    items = F.col(_PARSED)
    complete = (F.size(items) == 2) & (F.get(items, F.lit(1)).getField(_END) == 1)
    return parsed.withColumn(out, F.when(complete, F.get(items, F.lit(0)))).drop(_PARSED)


def parse_any_object(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the JSON object in column ``text`` as VARIANT, whatever its members; null as in ``parse_objects``.

    An object that gives a name twice is null, too.
    """
    parsed = df.select("*", F.explode_outer(F.array(F.from_json(_closed(text), ArrayType(VariantType()), STRICT_JSON))).alias(_PARSED))
    item, end = F.get(F.col(_PARSED), F.lit(0)), F.get(F.col(_PARSED), F.lit(1))
    complete = (F.size(_PARSED) == 2) & F.schema_of_variant(item).startswith("OBJECT") & F.try_variant_get(end, f"$.{_END}", "int").isNotNull()
    return parsed.withColumn(out, F.when(complete, item)).drop(_PARSED)
