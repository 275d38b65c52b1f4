"""Column expressions shared by the text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text_col: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def pack_rows(input_df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with the temporary columns."""
    return input_df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items())
    )


def unpack_rows(packed_df: DataFrame, **output_cols: Column) -> DataFrame:
    """Flatten the `row` struct back into the input columns, adding or overwriting the output columns."""
    row = F.col("row")
    for name, value in output_cols.items():
        row = row.withField(name, value)
    return packed_df.select(row.alias("row")).select("row.*")
