"""Parsing of catalog titles such as ``Harbor tales : the storm (Book 2) / by Ann Lee. 2nd ed.``"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    forall,
    get,
    levenshtein,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    str_to_map,
    transform,
    try_element_at,
)

from lendscope.functions.columns import ColumnOrName, literal
from lendscope.functions.titles import normalize_text

# Subtitles that only name the genre and appear inconsistently across editions of the same work.
GENERIC_SUBTITLES = (
    "a novel",
    "a novella",
    "a memoir",
    "a biography",
    "an autobiography",
    "a mystery",
    "a thriller",
    "a romance",
    "a field guide",
    "stories",
    "poems",
    "essays",
)
# Keywords that precede a volume number, and the spelled-out numbers that can follow them.
VOLUME_WORDS = (
    "volume",
    "vol",
    "book",
    "bk",
    "part",
    "pt",
    "no",
    "number",
    "season",
    "series",
    "episode",
    "level",
)
NUMBER_WORDS = (
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
    "eleven",
    "twelve",
)

_ROMAN_UNITS = ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix")
_ROMAN = tuple(
    "x" * (number // 10) + _ROMAN_UNITS[number % 10] for number in range(1, 40)
)


def strip_title_notes(title: str) -> Column:
    """Remove the statement of responsibility, bracketed notes and edition statement from a title."""
    return regexp_replace(
        title,
        r"(?is)/.*|[(\[][^)\]/]*+[)\]]?|\b[0-9]++(?:st|nd|rd|th) ed(?:ition)?\b",
        " ",
    )


def extract_distinctive_subtitle(title: ColumnOrName) -> Column:
    """Return the normalized text after the first colon, or null if it fuzzy-matches a generic subtitle."""

    def is_distinctive(subtitle: Column) -> Column:
        return forall(
            literal(GENERIC_SUBTITLES),
            lambda generic: levenshtein(subtitle, generic, 2) < 0,
        )

    return get(
        F.filter(
            array(normalize_text(regexp_extract(title, r"(?s):(.*)", 1))),
            is_distinctive,
        ),
        0,
    )


def extract_creator(title: str) -> Column:
    """Extract the name from a statement of responsibility such as ``/ retold by Ann Lee. 2nd ed.``; empty if absent."""
    return regexp_extract(
        title, r"(?i)/\s*(?:(?:\p{L}+\s+)?by\s+)?((?:[^.;]|(?<=\b\p{L})\.)++)", 1
    )


def extract_volume_numbers(name: str, title: str) -> Column:
    """Extract, as digits, all numbers in the normalized ``name`` and any that follow a volume keyword in ``title``.

    Roman numerals are included. Without a keyword, ``I`` and spelled-out numbers are treated as ordinary words.
    """
    number_regex = rf"\p{{N}}+|\b(?:{'|'.join(_ROMAN[1:])})\b"
    keyword_regex = rf"\b(?:{'|'.join(VOLUME_WORDS)})(?!\p{{L}})\.?"
    volume_regex = (
        rf"(?:{keyword_regex}|#)\s*(\p{{N}}+|(?:{'|'.join(_ROMAN + NUMBER_WORDS)})\b)"
    )
    numbers = concat(
        regexp_extract_all(name, lit(number_regex), 0),
        regexp_extract_all(lower(title), lit(volume_regex), 1),
    )
    map_text = ",".join(
        f"{word}:{number}"
        for words in (_ROMAN, NUMBER_WORDS)
        for number, word in enumerate(words, 1)
    )
    digits_by_word = str_to_map(lit(map_text))
    digits = transform(
        numbers, lambda number: coalesce(try_element_at(digits_by_word, number), number)
    )
    return array_join(array_distinct(digits), " ")
