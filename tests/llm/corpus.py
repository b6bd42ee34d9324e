"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
from collections import Counter

import duckdb

from tests.support import make_df, collect_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "input",
    "score",
    "size",
    "copies",
    "kept",
    "node",
    "label",
    "n_tokens",
    "seed",
    "_key",
    "a.b",
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu", "pa", "ki", "ho", "wa"),
    "bb": ("sch", "ung", "eit", "zer", "prö", "gel", "dür", "bst"),
    "cc": ("да", "же", "ни", "ро", "сы", "ту", "вё", "ля"),
}


def generate_text(seed, n_words, lang="aa"):
    """Generate a text of random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(n_words)
    )


def tokenize(text):
    """Split text on ASCII whitespace, treating null as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def replace_words(text, positions):
    """Replace the words at the given positions with placeholder tokens."""
    return " ".join(
        f"new{index}" if index in positions else word
        for index, word in enumerate(text.split())
    )


def documents(spark, rows):
    """Create a documents DataFrame, padding short rows with nulls."""
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    """Add columns that collide with the operators' internal column names."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def make_edge_case_rows():
    """Return rows with nulls in every column, empty, blank and very long texts, ties, and a duplicate row and id."""
    return [
        (1, generate_text(1, 80), "aa", "web"),
        (1, generate_text(1, 80), "aa", "web"),
        (2, generate_text(2, 70), "aa", "web"),
        (2, generate_text(3, 60, "bb"), "bb", None),
        (3, None, None, None),
        (4, "", "aa", "books"),
        (5, " \t\n", "aa", "books"),
        (6, generate_text(1, 80), None, "books"),
        (None, generate_text(4, 90, "cc"), "cc", "web"),
        (None, None, None, None),
        (-(2**63), "x" * 70_000 + " 123 \x00 😀", "aa", ""),
        (2**63 - 1, generate_text(5, 150_000), "aa", "books"),
    ]


def collect_row_counts(df):
    """Collect the DataFrame and count the occurrences of each distinct row."""
    return Counter(collect_tuples(df))


def run_reference_query(sql, data_dir):
    """Run a DuckDB query against the documents in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(
            os.path.join(data_dir, "documents.parquet")
        ).create_view("documents")
        return connection.sql(sql).fetchall()
