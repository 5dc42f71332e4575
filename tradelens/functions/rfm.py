"""Recency-frequency-monetary bins, scores, rating and segment as expressions.

Bins are right-closed ``(low, high]``. A value at or below the lowest edge
has no bin, so its label, score, rating and segment are null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BinSpec:
    """Right-closed bins: ``edges[i] < v <= edges[i+1]`` gets ``labels[i]``.

    The last edge may be ``None`` for an open upper end.
    """

    metric: str
    label_column: str
    edges: tuple[float, ...]
    labels: tuple[str, ...]
    scores: tuple[int, ...]

    def __post_init__(self):
        if not (len(self.edges) - 1 == len(self.labels) == len(self.scores)):
            raise ValueError(f"{self.metric}: edges must be one more than labels and scores")

    @property
    def score_column(self) -> str:
        return f"{self.label_column}_score"


# Customer status by days since the last purchase.
RECENCY_BINS = BinSpec(
    "recency", "cus_status",
    (-1, 60, 90, 180, None),
    ("Active", "Rarely Active", "Need to Touch", "Inactive"),
    (4, 3, 2, 1),
)
# Purchase activity by distinct orders (Indonesian: never, rarely, often, very often).
FREQUENCY_BINS = BinSpec(
    "frequency", "cus_activities",
    (-1, 0, 5, 10, None),
    ("Tidak Pernah", "Jarang", "Sering", "Sangat Sering"),
    (1, 2, 3, 4),
)
# Customer value by total payments.
MONETARY_BINS = BinSpec(
    "monetary", "cus_value",
    (-1, 100, 500, 1000, None),
    ("Low", "Middle-Low", "Middle-High", "High"),
    (1, 2, 3, 4),
)
RFM_BINS = (RECENCY_BINS, FREQUENCY_BINS, MONETARY_BINS)

# Rating weights of the recency, frequency and monetary scores, in tenths.
RATING_WEIGHTS_TENTHS = (2, 3, 5)
# Segments by rating, highest first: a rating must exceed the threshold
# (in tenths, so comparisons are exact integers); what is left is Risk.
SEGMENT_THRESHOLDS_TENTHS = ((33, "Super"), (23, "Regular"), (13, "Potential"))
LOWEST_SEGMENT = "Risk"


def _bin(value: Column, spec: BinSpec, outputs: tuple) -> Column:
    out = None
    for lo, hi, o in zip(spec.edges[:-1], spec.edges[1:], outputs):
        cond = value > F.lit(lo)
        if hi is not None:
            cond = cond & (value <= F.lit(hi))
        out = F.when(cond, F.lit(o)) if out is None else out.when(cond, F.lit(o))
    return out


def bin_label(value: Column | str, spec: BinSpec) -> Column:
    """Label of the right-closed bin holding ``value``; null outside every bin."""
    v = F.col(value) if isinstance(value, str) else value
    return _bin(v, spec, spec.labels)


def bin_score(value: Column | str, spec: BinSpec) -> Column:
    """Integer score of the bin holding ``value``; null outside every bin."""
    v = F.col(value) if isinstance(value, str) else value
    return _bin(v, spec, spec.scores).cast("int")


def weighted_tenths(r: Column, f: Column, m: Column) -> Column:
    wr, wf, wm = RATING_WEIGHTS_TENTHS
    return r * wr + f * wf + m * wm


def rating(r: Column, f: Column, m: Column) -> Column:
    """0.2 x recency score + 0.3 x frequency score + 0.5 x monetary score."""
    return (weighted_tenths(r, f, m) / F.lit(10.0)).cast("double")


def segment(r: Column, f: Column, m: Column) -> Column:
    """Segment of a score triple; a rating exactly on a threshold takes the lower one."""
    t = weighted_tenths(r, f, m)
    out = None
    for threshold, name in SEGMENT_THRESHOLDS_TENTHS:
        cond = t > F.lit(threshold)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return F.when(t.isNull(), F.lit(None).cast("string")).otherwise(out.otherwise(F.lit(LOWEST_SEGMENT)))
