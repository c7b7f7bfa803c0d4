"""What each kind of finding tells its reader: why it was raised, and what to do next."""

from __future__ import annotations

EXPLANATION = {
    "quality": "Counted over every row of the table when it was profiled.",
    "trend": "All rows of the first dated day are added up and set against those of the last one.",
    "share": "One group's sum is divided by the sum over all groups.",
    "segments": "Each group's average is taken, and the top one is divided by the bottom one.",
    "outlier": "A value counts here if it lies more than one and a half quartile ranges beyond the middle half of the column.",
    "distribution": "Skew, relative spread and zeros are looked at in turn, and the first that stands out is named.",
    "correlation": "Only rows with a number in both columns enter, and neither column need be the cause of the other.",
}

RECOMMENDATION = {
    "quality": "Check where these rows come from, and correct the export before its figures are passed on.",
    "trend": "Check both days for missing or late records, then look at the weeks between them.",
    "share": "Check how the total would look without this group before planning with it.",
    "segments": "Compare the size and make-up of both groups first, as a few rows can move an average.",
    "outlier": "Check a handful of these rows by hand and decide whether they are errors or real extremes.",
    "distribution": "Use the median and quartiles for this column, since a few rows dominate its average.",
    "correlation": "Check whether the link also holds inside single regions or plans before building on it.",
}
