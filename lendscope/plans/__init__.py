"""Analyses implemented as DataFrame transformations.

Most are lazy and leave the action to the caller. Those that search, iterate or measure a lookup table's
size run their intermediate steps eagerly and materialize them in the checkpoint directory.

String comparisons are always exact, duplicate rows are always counted, and null is a regular grouping value.
"""
