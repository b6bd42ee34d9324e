"""Eighteen synthetic checkout rows whose expected results can be computed by hand."""

import csv
import io
from pathlib import Path

HEADER = "MaterialType,CheckoutYear,CheckoutMonth,Checkouts,Title"

CHRISTMAS_TITLE = "A Charlie Brown Christmas"
PUMPKIN_TITLE = "It's the Great Pumpkin, Charlie Brown"

SAMPLE_ROWS = [
    ("BOOK", 2005, 12, "1,200", CHRISTMAS_TITLE),
    ("VIDEODISC", 2006, 12, "300", f"{CHRISTMAS_TITLE} [video]"),
    ("BOOK", 2005, 11, "9", CHRISTMAS_TITLE),
    ("SOUNDDISC", 2005, 12, "50", CHRISTMAS_TITLE),
    ("BOOK", 2005, 12, "7", CHRISTMAS_TITLE.lower()),
    ("VIDEODISC", 2005, 10, "400", PUMPKIN_TITLE),
    ("BOOK", 2026, 10, "20", PUMPKIN_TITLE),
    ("BOOK", 2005, 1, "30", "<Unknown Title>"),
    ("KIT", 2006, 1, "70", "Uncataloged Folder or Bag"),
    ("BOOK", 2006, 1, "30", "Uncatalogued leaflet"),
    ("EBOOK", 2025, 6, "1,997", "River Atlas"),
    ("SONG", 2025, 6, "2", "River Song"),
    ("VIDEOCASS", 2025, 6, "1", "River Tape"),
    ("AUDIOBOOK", 2025, 6, "0", "River Atlas"),
    ("MAGAZINE", 2005, 3, "40", "Harbor Monthly"),
    (None, 2006, 3, "5", "Loose Item"),
    ("BOOK", 2004, 2, "60", None),
    ("EBOOK", 2006, 4, None, "Empty Count"),
]


def to_csv_text(rows):
    """Serialize rows to a CSV string."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    return buffer.getvalue()


def write_export(folder, rows=SAMPLE_ROWS, name="download", repeat_header=False):
    """Write rows as an export split into three part files (the second is the largest) and return their paths."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    paths = []
    for suffix, part_rows in {
        "aa": rows[:3],
        "ab": rows[3:-4],
        "ac": rows[-4:],
    }.items():
        header = f"{HEADER}\n" if repeat_header or suffix == "aa" else ""
        paths.append(f"{folder}/{name}_{suffix}")
        Path(paths[-1]).write_text(header + to_csv_text(part_rows), encoding="utf-8")
    return paths
