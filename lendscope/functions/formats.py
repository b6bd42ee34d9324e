"""Grouping and labelling of format codes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, try_element_at, when

from lendscope.domain import DISPLAY_LABELS, TREND_FORMATS, TREND_OTHER_LABEL
from lendscope.functions.columns import ColumnOrName, as_column, literal


def bucket_formats(
    code: ColumnOrName, formats: Sequence[str], other_label: str
) -> Column:
    """Keep codes listed in ``formats`` and map all others, including null, to ``other_label``."""
    code = as_column(code)
    return when(code.isin(*formats), code).otherwise(other_label)


def material_group(formats: Sequence[str] = TREND_FORMATS) -> Column:
    """Map ``material_type`` to the format group used in the trend analyses."""
    return bucket_formats("material_type", formats, TREND_OTHER_LABEL).alias(
        "material_group"
    )


def display_label(
    code: ColumnOrName, labels: Mapping[str, str] = DISPLAY_LABELS
) -> Column:
    """Look up the chart label for a code, falling back to the code itself."""
    return coalesce(try_element_at(literal(labels), code), code)
