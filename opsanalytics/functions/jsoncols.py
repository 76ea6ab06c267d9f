"""Reading JSON text columns that may be empty, broken or encoded twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUTH_DETAILS = "array<struct<authenticationMethod:string,succeeded:boolean>>"
POLICIES = "array<struct<displayName:string,result:string>>"
NETWORKS = "array<struct<networkNames:array<string>>>"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unwrap_json_text(c: str | Column) -> Column:
    """The JSON text itself; a JSON string literal holding JSON is decoded once."""
    x = F.trim(_col(c))
    inner = F.get(F.from_json(F.concat(F.lit("["), x, F.lit("]")), "array<string>"), 0)
    return F.when(x.startswith('"'), F.trim(inner)).otherwise(x)


def is_json_array(text: Column) -> Column:
    """True when ``text`` is a well-formed JSON array and nothing else.

    Text after the array could pass as another member of an object, or as another element of an array,
    but not as both."""
    one_member = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1
    one_element = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(text.startswith("[") & one_member & one_element, F.lit(False))


def json_array(c: str | Column, schema: str) -> Column:
    """Parsed array, or null when the text is null, empty or not a JSON array."""
    text = unwrap_json_text(c)
    return F.when(is_json_array(text), F.from_json(text, schema))


def with_json_arrays(df: DataFrame, schemas: dict[str, str]) -> DataFrame:
    """``df`` with JSON text columns replaced by their arrays, and ``bad_<column>`` telling whether a text was
    there that is not a JSON array.

    Each step is a projection of its own, so that a text is decoded, checked and parsed once."""
    given = {f"bad_{c}": F.coalesce(F.trim(c) != "", F.lit(False)) for c in schemas}
    df = df.withColumns({c: unwrap_json_text(c) for c in schemas} | given)
    df = df.withColumns({f"_ok_{c}": is_json_array(F.col(c)) for c in schemas})
    return df.withColumns({c: F.when(F.col(f"_ok_{c}"), F.from_json(c, schema)) for c, schema in schemas.items()} | {
        f"bad_{c}": F.col(f"bad_{c}") & ~F.col(f"_ok_{c}") for c in schemas}).drop(*[f"_ok_{c}" for c in schemas])
