"""Model result types and persistence."""

import logging
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame

from lendscope.jobs.support import write_tables

_log = logging.getLogger(__name__)

Results = TypeVar("Results", bound=tuple)


class ScoredPredictions(NamedTuple):
    """A model's ``predictions``, and one row of ``scores`` that compares it with a baseline on held-out data."""

    predictions: DataFrame
    scores: DataFrame


def store_results(results: Results, output_dir: str) -> Results:
    """Write each field of the ``results`` named tuple as a table, log any scores, and return the stored results."""
    stored = results._replace(**write_tables(results._asdict(), output_dir))
    if isinstance(stored, ScoredPredictions) and _log.isEnabledFor(logging.INFO):
        _log.info("Scores in %s: %s", output_dir, stored.scores.first().asDict())
    return stored
