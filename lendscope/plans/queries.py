"""Entry points that run each analysis with default settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lendscope.plans import (
    estimates,
    format_history,
    format_mix,
    format_totals,
    matching,
    overview,
    quality,
    rankings,
    resolution,
    schemas,
    search,
    seasonality,
    subjects,
    title_history,
    uncataloged,
    vintages,
    watchlist,
    works,
)
from lendscope.sources.exports import read_exports
from lendscope.sources.tables import read_checkouts, read_table, table_path


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows in the checkout table."""
    return overview.row_count(read_checkouts(spark, data_dir))


def year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum checkout year."""
    return overview.year_range(read_checkouts(spark, data_dir))


def material_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct format codes."""
    return overview.material_count(read_checkouts(spark, data_dir))


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, year range and format count as one row."""
    return overview.table_overview(read_checkouts(spark, data_dir))


def checkout_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum checkout count for books, as raw strings and as numbers."""
    return overview.checkout_range(read_checkouts(spark, data_dir))


def years_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting years that have data and the number of months present in each."""
    return overview.years_covered(read_checkouts(spark, data_dir))


def schema_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's columns with their inferred data types."""
    return schemas.schema_columns(
        *read_exports(spark, table_path(data_dir, "export_lines"))
    )


def export_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each download that also appear in an earlier one."""
    return quality.export_overlap(
        *read_exports(spark, table_path(data_dir, "download_lines"))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's missing values, cardinality and most frequent value."""
    return quality.column_profile(read_checkouts(spark, data_dir))


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (title, format, year, month) keys."""
    return quality.repeated_key_audit(read_checkouts(spark, data_dir))


def format_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranges of consecutive months in which a format has no rows."""
    return quality.format_month_gaps(read_checkouts(spark, data_dir))


def lending_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months in which a lending system's checkouts fell far below its baseline."""
    return quality.lending_outages(read_checkouts(spark, data_dir))


def uncataloged_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of checkouts that have a placeholder title."""
    return uncataloged.uncataloged_share(read_checkouts(spark, data_dir))


def uncataloged_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkouts without a cataloged title, by year and format."""
    return uncataloged.uncataloged_trend(read_checkouts(spark, data_dir))


def missing_title_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest titles for untitled rows by matching on ISBN."""
    untitled = read_table(spark, data_dir, "untitled_checkouts")
    return uncataloged.missing_title_recovery(
        read_checkouts(spark, data_dir).unionByName(untitled)
    )


def material_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total checkouts per format code."""
    return format_totals.material_totals(read_checkouts(spark, data_dir))


def material_totals_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the main formats and the long tail."""
    return format_totals.material_totals_folded(read_checkouts(spark, data_dir))


def labelled_format_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each format's total checkouts, display label and share of its format family."""
    material_types = read_table(spark, data_dir, "material_types")
    return format_totals.labelled_format_totals(
        read_checkouts(spark, data_dir), material_types
    )


def material_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total checkouts per year and format group."""
    return format_mix.material_by_year(read_checkouts(spark, data_dir))


def material_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total checkouts per calendar month and format group."""
    return format_mix.material_by_month(read_checkouts(spark, data_dir))


def monthly_mix_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total checkouts per year, month and format group using the SQL view."""
    return format_mix.monthly_mix_sql(read_checkouts(spark, data_dir))


def material_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pie chart data for each year's format mix."""
    return format_mix.material_share_by_year(read_checkouts(spark, data_dir))


def material_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pie chart data for each calendar month's format mix."""
    return format_mix.material_share_by_month(read_checkouts(spark, data_dir))


def format_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot checkout totals to one row per year, with a column per format group."""
    return format_mix.format_year_pivot(read_checkouts(spark, data_dir))


def format_mix_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association of format group with year and with calendar month."""
    return format_mix.format_mix_dependence(read_checkouts(spark, data_dir))


def publication_age_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new-release and backlist checkouts per year and format group."""
    return format_mix.publication_age_mix(read_checkouts(spark, data_dir))


def format_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each format's year-over-year growth, comparing the same months."""
    return format_history.format_year_over_year(read_checkouts(spark, data_dir))


def format_rise_and_fall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first appearance, peak, halving point and trend slope of each format's share."""
    return format_history.format_rise_and_fall(read_checkouts(spark, data_dir))


def format_rolling_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each format's share and rank over the trailing year."""
    return format_history.format_rolling_share(read_checkouts(spark, data_dir))


def format_seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each format's detrended seasonal index."""
    return format_history.format_seasonal_index(read_checkouts(spark, data_dir))


def format_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the change point in each format's monthly share."""
    return format_history.format_change_points(read_checkouts(spark, data_dir))


def format_trend_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time snapshots of the yearly format totals after each month of revisions."""
    revisions = read_table(spark, data_dir, "checkout_revisions")
    return vintages.format_trend_vintages(read_checkouts(spark, data_dir), revisions)


def title_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that match each holiday title search."""
    return seasonality.title_match_counts(read_checkouts(spark, data_dir))


def title_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkouts of the holiday titles per calendar month."""
    return seasonality.title_seasonality(read_checkouts(spark, data_dir))


def title_seasonality_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkouts of the holiday titles per calendar month using the SQL view."""
    return seasonality.title_seasonality_sql(read_checkouts(spark, data_dir))


def seasonal_title_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all titles whose checkouts are concentrated in one calendar month."""
    return seasonality.seasonal_title_discovery(read_checkouts(spark, data_dir))


def holiday_lookalike_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles whose monthly checkout pattern is similar to that of a holiday title."""
    return seasonality.holiday_lookalike_titles(read_checkouts(spark, data_dir))


def watchlist_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkouts of each watchlist series by calendar month."""
    rules = read_table(spark, data_dir, "title_watchlist")
    return watchlist.watchlist_seasonality(read_checkouts(spark, data_dir), rules)


def watchlist_format_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkouts of each watchlist series by year and format."""
    rules = read_table(spark, data_dir, "title_watchlist")
    return watchlist.watchlist_format_trends(read_checkouts(spark, data_dir), rules)


def title_word_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles containing all tokens of each watchlist phrase, including those a literal search misses."""
    return search.title_word_search(
        read_checkouts(spark, data_dir), read_table(spark, data_dir, "title_watchlist")
    )


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most borrowed books of all time."""
    return rankings.top_titles(read_checkouts(spark, data_dir))


def top_titles_by_year_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most borrowed cataloged titles per year and format."""
    return rankings.top_titles_by_year_format(read_checkouts(spark, data_dir))


def top_creators_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most borrowed creators per year."""
    return rankings.top_creators_by_year(read_checkouts(spark, data_dir))


def title_pareto_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all titles by checkouts, with Pareto tiers at 80% and 95% cumulative share."""
    return rankings.title_pareto_ranking(read_checkouts(spark, data_dir))


def title_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 100 titles with their rank in the previous year."""
    return rankings.title_rank_movers(read_checkouts(spark, data_dir))


def title_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of checkouts across titles."""
    return rankings.title_concentration(read_checkouts(spark, data_dir))


def title_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's first and last active month, streaks and gaps."""
    return title_history.title_lifetimes(read_checkouts(spark, data_dir))


def title_cohort_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly demand for each title cohort decays after its first year."""
    return title_history.title_cohort_decay(read_checkouts(spark, data_dir))


def title_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months in which demand for an established title spikes."""
    return title_history.title_demand_spikes(read_checkouts(spark, data_dir))


def subject_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly checkout trends per subject heading."""
    return subjects.subject_trends(read_checkouts(spark, data_dir))


def work_format_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's print, e-book and audiobook checkouts."""
    return works.work_format_split(read_checkouts(spark, data_dir))


def ebook_print_substitution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each work's print checkouts before and after its e-book first appears."""
    return works.ebook_print_substitution(read_checkouts(spark, data_dir))


def title_variant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of near-duplicate titles."""
    return matching.title_variant_pairs(read_checkouts(spark, data_dir))


def edition_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster titles linked by shared ISBNs."""
    return matching.edition_clusters(read_checkouts(spark, data_dir))


def work_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve titles into works and rank them by combined checkouts."""
    return resolution.work_resolution(read_checkouts(spark, data_dir))


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the per-row checkout count for each format."""
    return estimates.approx_count_quantiles(read_checkouts(spark, data_dir))


def approx_heavy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate heavy hitters: titles that account for a significant share of their format."""
    return estimates.approx_heavy_titles(read_checkouts(spark, data_dir))
