"""Tests for fuzzy title matching, edition clustering and entity resolution."""

import itertools
import random
import string
from collections import defaultdict

from lendscope.plans import matching, resolution
from lendscope.sources.tables import read_checkouts
from tests.event_log import recorded_work
from tests.support import assert_rows, query_reference_rows, make_df, collect_tuples


def title_shingles(title):
    normalized = " ".join(
        "".join(char if char.isalnum() else " " for char in title.lower()).split()
    )
    return {normalized[i : i + 3] for i in range(len(normalized) - 2)}


def make_loan_row(title, count=1, isbn=None, creator=None):
    return "BOOK", 2020, 1, str(count), title, None, None, isbn, creator


def test_variant_pairs_approximate_brute_force_results(spark, data_dir):
    titles = query_reference_rows(
        "SELECT DISTINCT title FROM title_checkouts WHERE title IS NOT NULL ORDER BY title",
        data_dir,
    )
    shingle_sets = [
        (title, title_shingles(title)) for (title,) in titles if title_shingles(title)
    ]
    scored_pairs = (
        (left, right, len(a & b) / len(a | b))
        for (left, a), (right, b) in itertools.combinations(sorted(shingle_sets), 2)
    )
    expected = {pair for pair in scored_pairs if pair[2] >= 0.8}

    actual = collect_tuples(
        matching.title_variant_pairs(read_checkouts(spark, data_dir))
    )
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected) > 0
    assert {pair for pair in expected if pair[2] == 1} <= set(actual)


def test_variant_pairs_include_all_spellings_of_similar_titles(spark, as_if_large):
    singular_titles = ["The silent harbor", "THE SILENT HARBOR!", "the  silent harbor"]
    titles = sorted([*singular_titles, "The silent harbors", "The Silent Harbors"])
    df = make_df(
        spark, [make_loan_row(title) for title in [*titles, "a b", "ab", "AB"] * 2]
    )
    expected = [
        (a, b, 1.0 if (a in singular_titles) == (b in singular_titles) else 15 / 16)
        for a, b in itertools.combinations(titles, 2)
    ]
    assert_rows(matching.title_variant_pairs(df), expected)


def test_edition_clusters_handle_long_chains_and_skewed_isbns(spark, as_if_large):
    chain_rows = [
        make_loan_row(f"chain {i:03d}", isbn=f"c{i}, c{i + 1}") for i in range(300)
    ]
    hot_key_rows = [make_loan_row(f"crowd {i:03d}", isbn="shared") for i in range(300)]
    unlinked_rows = [
        make_loan_row("filler a", "n/a", isbn="000"),
        make_loan_row("filler b", isbn="000"),
        make_loan_row(None, isbn="c1,shared"),
    ]
    clusters = (
        matching.edition_clusters(
            make_df(spark, chain_rows + hot_key_rows + unlinked_rows)
        )
        .drop("title")
        .distinct()
    )
    assert_rows(
        clusters,
        [
            ("chain 000", 300, 300),
            ("crowd 000", 300, 300),
            ("filler a", 1, 0),
            ("filler b", 1, 1),
        ],
    )


def test_resolution_merges_style_variants_and_typos_but_not_volumes_or_creators(spark):
    # The titles, typos and creator names are synthetic.
    works = [
        [
            ("The silent café : a novel / Ann Lee.", "Lee, Ann, 1950-"),
            ("The Silent Cafe\u0301: A Novel (Unabridged)", "Ann Lee"),
            ("The slient cafe [video]", None),
            ("THE  SILENT CAF / by Ann Lee.", None),
        ],
        [("Harbor tales. Volume 1", "Ann Lee"), ("Harbor tales .Volume 1", None)],
        [("Harbor tales. Volume 11", "Ann Lee")],
        [("Harbor tales. Volume 2", "Ann Lee")],
        [("Collected poems / Ann Lee.", None), ("Collected Poems", "Ann Lee")],
        [("Collected poems / Bo Roux.", "Roux, Bo")],
        [("Collected poems [audio]", None)],
        [("Cats", "Bo Roux")],
        [("Bats", "Bo Roux")],
    ]
    rows = [
        make_loan_row(title, 10 - i, creator=creator)
        for work in works
        for i, (title, creator) in enumerate(work)
    ]
    rows += [
        make_loan_row("<Unknown Title>"),
        make_loan_row("???"),
        make_loan_row(None),
    ]
    result = resolution.work_resolution(make_df(spark, rows)).collect()

    titles_by_work = defaultdict(list)
    for row in result:
        titles_by_work[row.work_id].append(row.title)
    assert sorted(map(sorted, titles_by_work.values())) == sorted(
        sorted(title for title, _ in work) for work in works
    )
    assert {tuple(row)[2:6] for row in result if row.work_rank == 1} == {
        (*works[0][0], 4, 34)
    }
    assert {(row.work_checkouts, row.work_rank) for row in result} == {
        (34, 1),
        (19, 2),
        (10, 4),
    }


def resolve_work_groups(spark, editions):
    result = resolution.work_resolution(
        make_df(
            spark,
            [make_loan_row(title, creator=creator) for title, creator in editions],
        )
    )
    titles_by_work = defaultdict(list)
    for row in result.collect():
        titles_by_work[row.work_id].append(row.title)
    return sorted(map(sorted, titles_by_work.values()))


def test_resolution_distinguishes_volumes_subtitles_and_creators_anywhere_in_title(
    spark, as_if_large
):
    # The titles and creator names are synthetic.
    lee_works = [
        ["Moon patrol : volume 1", "Moon patrol (Book One)"],
        ["Moon patrol : volume 2"],
        ["Moon patrol (Book 3)", "Moon Patrol [video] / Ann Lee. Vol. III"],
        *([f"Harbor tales. Part {number}"] for number in ("I", "II", "III", "IV")),
        ["Star gates : a new hope"],
        ["Star gates : the empire returns"],
        [
            "Otter days : notes on the river",
            "Otter days [audio]",
            "Otter Days: A Memior",
        ],
        ["The silent house"],
        ["long " * 4000 + "title", "long " * 4000 + "titel"],
    ]
    other_editions = [("The silent horde", "Cy Dunn"), ("The silent horse", None)]
    editions = [
        (title, "Ann Lee") for work in lee_works for title in work
    ] + other_editions
    assert resolve_work_groups(spark, editions) == sorted(
        [*map(sorted, lee_works), *([title] for title, _ in other_editions)]
    )


def test_name_variants_are_shuffled_once_and_written_only_if_shared(
    spark, as_if_large, event_dir
):
    rng, name_length = random.Random(7), 2000
    # Synthetic titles of random letters, each with three creators plus a variant with a doubled letter.
    names = [
        "".join(rng.choices(string.ascii_lowercase, k=name_length)) for _ in range(20)
    ]
    works = [[(name, "Ann Lee"), (name[0] + name, "Lee, Ann")] for name in names]
    works += [
        [(f"{name} / {creator}.", creator)]
        for name in names
        for creator in ("Bo Roux", "Cy Dunn")
    ]
    with recorded_work(spark, event_dir) as metrics:
        actual = resolve_work_groups(
            spark, [edition for work in works for edition in work]
        )

    assert actual == sorted(sorted(title for title, _ in work) for work in works)
    total_chars = 2 * len(names) * name_length
    assert metrics.total("shuffle.write.recordsWritten") < 1.1 * total_chars
    assert metrics.records("Written") < 0.1 * total_chars


def test_precision_and_recall_on_labelled_pairs(spark):
    rng, work_by_title, editions = random.Random(4), {}, []
    # Synthetic works, each in four cataloging styles plus two variants with a typo at a random position.
    nouns = ["harbor", "ledger", "lantern", "orchard", "compass", "kitchen"]
    for work_id, (first, second, volume) in enumerate(
        itertools.product(nouns, nouns, ["", ". Part 2", ". Part III"])
    ):
        name, (given, family) = f"The {first} of the {second}{volume}", rng.sample(
            ["Ann", "Bo", "Cy", "Roux"], 2
        )
        variants = [
            (f"{name} : a novel / {given} {family}.", f"{family}, {given}, 1950-"),
            (f"{name} [video]", None),
        ]
        variants += [
            (f"{name.upper()} (Unabridged)", f"{given} {family}"),
            (f"{name} / by {given} {family}.", None),
        ]
        for title, creator in rng.sample(variants, 2):
            typo_index = rng.choice(
                [i for i, char in enumerate(title) if char.islower()]
            )
            variants.append((title[:typo_index] + title[typo_index + 1 :], creator))
        work_by_title.update((title, work_id) for title, _ in variants)
        editions += variants

    predicted = {
        pair
        for work in resolve_work_groups(spark, editions)
        for pair in itertools.combinations(work, 2)
    }
    labelled = {
        pair
        for pair in itertools.combinations(sorted(work_by_title), 2)
        if work_by_title[pair[0]] == work_by_title[pair[1]]
    }
    assert len(predicted & labelled) >= 0.99 * len(predicted) and len(
        predicted & labelled
    ) >= 0.9 * len(labelled)


def test_resolution_preserves_checkout_totals(spark, data_dir):
    result = resolution.work_resolution(read_checkouts(spark, data_dir))
    reference_sql = """
        SELECT title, sum(n)::BIGINT FROM counted JOIN work_names USING (title)
        WHERE n > 0 AND title <> '<Unknown Title>' AND NOT starts_with(title, 'Uncataloged') GROUP BY title
    """
    assert_rows(
        result.groupBy("title").sum("title_checkouts"),
        query_reference_rows(reference_sql, data_dir),
    )
    works = result.select("work_id", "work_checkouts").distinct()
    assert_rows(result.groupBy("work_id").sum("title_checkouts"), collect_tuples(works))
