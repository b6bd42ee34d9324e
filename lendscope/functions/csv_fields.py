"""Strict tokenization of CSV text whose schema varies by row.

Spark's CSV reader applies one schema to all files and silently repairs malformed quoting. Exports
have different columns and malformed lines must be reported, so lines are tokenized with a regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, regexp_extract_all

from lendscope.functions.columns import ColumnOrName

# Matches a comma followed by an RFC 4180 field, or the end of input. Matches must be contiguous (\G), so
# only valid CSV reaches the end. The possessive quantifier prevents a JVM stack overflow on long fields.
_TOKEN_PATTERN = r'\G(?:,(?:"[^"]*"(?:"[^"]*")*+|[^",]*)|\z)'


def tokenize_csv(text: ColumnOrName) -> Column:
    """Split text into raw, comma-prefixed fields, with a trailing empty token if the text is valid CSV."""
    return regexp_extract_all(concat(lit(","), text), lit(_TOKEN_PATTERN), 0)


def field_count(tokens: str) -> Column:
    """Count the fields in a column produced by :func:`tokenize_csv`; null if the quoting is malformed."""
    return expr(f"if(element_at({tokens}, -1) = '', size({tokens}) - 1, NULL)")


def field_text_sql(token: str) -> str:
    """Build SQL that extracts the unquoted, untrimmed field text from the SQL expression ``token``."""
    unquoted_sql = f"""replace(substring({token}, 3, length({token}) - 3), '""', '"')"""
    return f"""if(startswith({token}, ',"'), {unquoted_sql}, substring({token}, 2))"""


def field_value_sql(token: str) -> str:
    """Build SQL like :func:`field_text_sql`, but map empty fields to null."""
    return f"""if({token} IN (',', ',""'), NULL, {field_text_sql(token)})"""
