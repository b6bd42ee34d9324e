"""Predicates on catalog text, and normalized keys for matching spelling variants."""

import unicodedata
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    translate,
    trim,
    when,
)

from lendscope.domain import UNCATALOGED_PREFIX, UNKNOWN_TITLE
from lendscope.functions.columns import ColumnOrName, any_of, as_column

# Maps accented Latin, Greek and Cyrillic letters to their base letters using NFD decomposition.
_BASE_LETTERS = {
    letter: parts[0]
    for letter in map(chr, [*range(0xC0, 0x500), *range(0x1E00, 0x2000)])
    if letter.isalpha() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def is_placeholder(
    title: ColumnOrName = "title",
    exact_titles: Sequence[str] = (UNKNOWN_TITLE,),
    prefixes: Sequence[str] = (UNCATALOGED_PREFIX,),
) -> Column:
    """Check whether a title is a placeholder for a missing catalog record. Case- and whitespace-sensitive."""
    title = as_column(title)
    return any_of(
        [title.isin(*exact_titles), *(title.startswith(prefix) for prefix in prefixes)]
    )


def series_conditions(
    phrases: Mapping[str, str], formats: Sequence[str]
) -> dict[str, Column]:
    """Build a predicate per series: the title contains its literal phrase and the format is in ``formats``."""
    title = col("title")
    matches_format = col("material_type").isin(*formats)
    return {
        series: matches_format & title.contains(phrase)
        for series, phrase in phrases.items()
    }


def strip_accents(text: ColumnOrName) -> Column:
    """Remove accents, handling both precomposed letters and combining marks."""
    without_marks = regexp_replace(text, r"\p{InCombiningDiacriticalMarks}", "")
    unaccented = translate(
        without_marks, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return when(F.length(text) == octet_length(text), as_column(text)).otherwise(
        unaccented
    )


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase text and reduce it to Unicode alphanumeric tokens separated by single spaces."""
    return trim(regexp_replace(lower(text), r"[^\p{L}\p{N}]+", " "))


def normalize_work_title(title: ColumnOrName = "title") -> Column:
    """Normalize a title after removing its subtitle, edition note and statement of responsibility."""
    return normalize_text(regexp_extract(title, r"\A[^/:(\[]*", 0))


def creator_key(creator: ColumnOrName = "creator") -> Column:
    """Build a key from a creator's sorted name parts, so that ``Last, First, 1950-`` matches ``First Last``."""
    name_parts = regexp_extract_all(lower(creator), lit(r"\p{L}+"), 0)
    return array_join(sort_array(name_parts), " ")


def parse_list_entries(text: ColumnOrName) -> Column:
    """Split a comma-separated list into distinct, non-empty entries, trimming surrounding spaces."""
    return array_distinct(regexp_extract_all(text, lit("[^, ](?:[^,]*[^, ])?"), 0))


def parse_isbns(isbn: ColumnOrName = "isbn") -> Column:
    """Parse a comma-separated list of ISBNs, dropping all-zero placeholders."""
    return parse_list_entries(regexp_replace(isbn, r"(?<![^,]) *+0++ *+(?![^,])", ""))


def character_ngrams(text: ColumnOrName, length: int) -> Column:
    """Extract the distinct n-grams of ``length`` code points in a single pass over the text."""
    return array_distinct(regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))."), 1))
