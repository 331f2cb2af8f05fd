"""Column helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def nest_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to add ``temp_columns`` without name clashes."""
    aliased = (column.alias(name) for name, column in temp_columns.items())
    return df.select(struct("*").alias("row"), *aliased)


def unnest_columns(nested_df: DataFrame, **outputs: Column) -> DataFrame:
    """Undo :func:`nest_columns`; each output replaces a same-named column or is appended."""
    names = nested_df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in names}
    columns |= {name: column.alias(name) for name, column in outputs.items()}
    return nested_df.select(*columns.values())
