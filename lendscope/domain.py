"""Domain constants for the checkout data, used as defaults by the analyses."""

from typing import NamedTuple


class YearRange(NamedTuple):
    """An inclusive range of calendar years."""

    first: int
    last: int


# Years covered by the reports, and the last (year, month) of the historical data.
REPORTING_YEARS = YearRange(2005, 2025)
HISTORY_END = (2025, 10)

CALENDAR_MONTHS = range(1, 13)

# Format codes shown individually in the totals chart, and the label for all other codes.
MAIN_FORMATS = (
    "BOOK",
    "AUDIOBOOK",
    "SOUNDDISC",
    "SONG",
    "VIDEODISC",
    "EBOOK",
    "VIDEOCASS",
    "MAGAZINE",
)
MAIN_OTHER_LABEL = "OTHER"

# Format codes tracked individually in the trend analyses, and the label for all other codes.
TREND_FORMATS = (
    "BOOK",
    "VIDEODISC",
    "EBOOK",
    "AUDIOBOOK",
    "SOUNDDISC",
    "VIDEOCASS",
    "SONG",
)
TREND_OTHER_LABEL = "Other"

# Format codes that are lent online.
DIGITAL_FORMATS = ("EBOOK", "AUDIOBOOK", "SONG")

# Chart labels by format code.
DISPLAY_LABELS = {
    "BOOK": "Book",
    "EBOOK": "E-Book",
    "AUDIOBOOK": "Audiobook",
    "VIDEODISC": "DVD",
    "SOUNDDISC": "CD",
    "VIDEOCASS": "VHS",
    "SONG": "Song",
    "MAGAZINE": "Magazine",
}

# Title phrases that identify the holiday series, and the formats included in their counts.
HOLIDAY_PHRASES = {
    "christmas": "A Charlie Brown Christmas",
    "halloween": "It's the Great Pumpkin, Charlie Brown",
}
HOLIDAY_FORMATS = ("BOOK", "VIDEODISC")

# Placeholder titles that the lending systems use for items without a catalog record.
UNKNOWN_TITLE = "<Unknown Title>"
UNCATALOGED_PREFIX = "Uncataloged"

# Business key of a checkout count. Each correction applies to one key.
CHECKOUT_KEY = ("title", "material_type", "checkout_year", "checkout_month")
