"""CSV field splitting and null tokens as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values read as missing: empty text and the usual missing-value spellings.
NULL_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

# A comma outside double quotes: followed by an even number of quote characters.
_UNQUOTED_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def split_csv_line(line: Column) -> Column:
    """Split one CSV line on unquoted commas and unquote each field.

    Quoted fields lose their surrounding quotes and doubled quotes inside them
    become single quotes; trailing empty fields are kept.
    """
    quoted = F.split(line, _UNQUOTED_COMMA, -1)
    # Most lines carry no quote at all: a plain split is much cheaper than the look-ahead.
    plain = F.split(line, ",", -1)
    return F.when(~line.contains('"'), plain).otherwise(F.transform(quoted, lambda f: F.when(
        (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(f)))


def null_if_token(field: Column) -> Column:
    """Null for empty or missing-value tokens, the text unchanged otherwise."""
    return F.when(field.isin(list(NULL_TOKENS)), F.lit(None).cast("string")).otherwise(field)


def decode_line(raw: Column, encoding: Column) -> Column:
    """Decode raw line bytes as UTF-8 or ISO-8859-1 (Latin-1)."""
    return F.when(encoding == "utf-8", raw.cast("string")).otherwise(F.decode(raw, "ISO-8859-1"))
