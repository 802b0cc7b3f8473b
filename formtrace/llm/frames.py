"""Helpers for building join keys from text and adding columns without name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utf8_bytes_expr(text: str = "text") -> str:
    """Build SQL that casts text to UTF-8 bytes, treating null as empty."""
    return f"coalesce(CAST({text} AS BINARY), X'')"


def digest(data: str) -> str:
    """Build SQL for a 16-byte join key: the first half of the SHA-256 of ``data``."""
    return f"unhex(substr(sha2({data}, 256), 1, 32))"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once even if the fields are filtered on."""
    fields = F.inline(F.array(struct))
    added_columns = df.select(fields).columns
    replaced_columns = ", ".join(
        name for name in df.columns if name.lower() in added_columns
    )
    return df.select(
        F.expr(f"* EXCEPT ({replaced_columns})" if replaced_columns else "*"), fields
    )


def nest_row(df: DataFrame, **keys: str) -> DataFrame:
    """Nest all columns in a ``row`` struct so that working columns cannot collide with them."""
    return df.selectExpr(
        "struct(*) AS row", *(f"{sql} AS {name}" for name, sql in keys.items())
    )


def unnest_row(nested: DataFrame, added_columns: Sequence[str] = ()) -> DataFrame:
    """Reverse ``nest_row``, keeping the working columns listed in ``added_columns``."""
    field_names = nested.schema["row"].dataType.names
    original_columns = (
        F.col("row")[name].alias(name)
        for name in field_names
        if name.lower() not in added_columns
    )
    return nested.select(*original_columns, *added_columns)
