"""Health vocabularies and metric-name cleaning, as Column expressions.

Three unrelated status vocabularies exist and are kept apart: the producer's own
``status`` field, the value band of :func:`health_band`, and the per-metric
maintenance flag of :func:`metric_health`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metric names the silver quality check accepts, compared exactly.
ACCEPTED_METRICS = ("TEMPERATURE", "PRESSURE", "VIBRATION", "POWER CONSUMPTION")

# Per-metric maintenance rules, checked in order against the hourly peak:
# (metric name, peak strictly above, status).
METRIC_RULES = (
    ("Temperature", 80.0, "CRITICAL"),
    ("Vibration", 5.0, "MAINTENANCE_REQUIRED"),
)
NORMAL = "NORMAL"


def clean_metric_name(name: Column) -> Column:
    """Silver metric name: drop a ``" (unit)"`` suffix, then upper-case.

    From the first space followed by ``(`` through the last ``)`` after it is
    removed; without such a ``)`` nothing is removed. Nothing is trimmed, so
    ``"Pressure(kPa)"`` keeps its unit and ``" Vibration (Hz) "`` keeps its spaces.
    """
    return F.upper(F.regexp_replace(name, r"(?s) \(.*\)", ""))


def health_band(value: Column, warning: float = 75.0, critical: float = 90.0) -> Column:
    """Value band: above ``critical`` CRITICAL, above ``warning`` WARNING, else HEALTHY.

    Bounds are strict, the metric is ignored and a NULL value is HEALTHY.
    """
    return (
        F.when(value > F.lit(critical), F.lit("CRITICAL"))
        .when(value > F.lit(warning), F.lit("WARNING"))
        .otherwise(F.lit("HEALTHY"))
    )


def metric_health(
    metric: Column,
    peak: Column,
    rules: Sequence[tuple[str, float, str]] = METRIC_RULES,
    match: str = "exact",
) -> Column:
    """Maintenance flag from an ordered rule list; the first rule that fires wins.

    ``match="exact"`` compares the metric name as written, so upper-case silver
    names never fire a rule; ``"ignore_case"`` compares case-insensitively (but
    not ignoring spaces). A NULL peak never fires.
    """
    if match not in ("exact", "ignore_case"):
        raise ValueError(f"match must be 'exact' or 'ignore_case', not {match!r}")
    expr = None
    for name, bound, status in rules:
        same = metric == F.lit(name) if match == "exact" else F.upper(metric) == F.lit(name.upper())
        cond = same & (peak > F.lit(bound))
        expr = F.when(cond, F.lit(status)) if expr is None else expr.when(cond, F.lit(status))
    return F.lit(NORMAL) if expr is None else expr.otherwise(F.lit(NORMAL))
