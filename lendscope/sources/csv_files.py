"""Options for a lossless round trip of the checkout table through Spark's built-in CSV source."""

# RFC 4180 escapes embedded quotes by doubling them and preserves whitespace. Spark's defaults do neither.
RFC_4180_OPTIONS = {
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # Defaults to NUL, which the reader would then drop from fields that also contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
