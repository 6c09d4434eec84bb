"""Detector parameters and their validation.

The same ordered rules check a single parameter set on the driver (before any
work is planned) and a whole table of named scenarios as a Spark job.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DetectorParams:
    """Settings of the crisis detector.

    sd_w        rows in the trailing mean/sd windows of the levels e and fx
    erpi_w      rows in the trailing window of the crisis trigger
    eta         standard deviations above the rolling mean that set the trigger
    acc_stress  quiet rows required before a new crisis
    delta       absolute floor the pressure index must exceed
    start       computation starts in the year after this one
    range_from  first display year (None: no lower limit)
    range_to    last display year (None: no upper limit)
    """

    sd_w: int = 12
    erpi_w: int = 60
    eta: float = 3.0
    acc_stress: int = 6
    delta: float = 0.1
    start: int = 1970
    range_from: int | None = 1970
    range_to: int | None = 2018

    def failing_rule(self) -> str | None:
        """Name of the first rule the settings break, or None when usable."""
        checks = [
            ("sd_w", self.sd_w is not None and self.sd_w >= 2),
            ("erpi_w", self.erpi_w is not None and self.erpi_w >= 2),
            ("eta", _finite(self.eta)),
            ("acc_stress", self.acc_stress is not None and self.acc_stress >= 1),
            ("delta", _finite(self.delta)),
            ("start", self.start is not None),
            (
                "range_from",
                self.range_from is None or self.range_to is None or self.range_from <= self.range_to,
            ),
        ]
        for name, ok in checks:
            if not ok:
                return name
        return None

    def validate(self) -> DetectorParams:
        """Raise ValueError when the settings are unusable; return self otherwise."""
        rule = self.failing_rule()
        if rule is not None:
            raise ValueError(f"invalid detector parameter {rule!r} in {asdict(self)}")
        return self

    def with_display(self, range_from: int | None, range_to: int | None) -> DetectorParams:
        return DetectorParams(
            self.sd_w, self.erpi_w, self.eta, self.acc_stress, self.delta, self.start, range_from, range_to
        )


def _finite(x: float | None) -> bool:
    return x is not None and math.isfinite(float(x))


DEFAULT_PARAMS = DetectorParams()
"""The interactive detector's defaults: 12, 60, 3, 6, 0.1, from 1971, display 1970-2018."""

BASELINE_PARAMS = DetectorParams(sd_w=12, erpi_w=60, eta=3.0, acc_stress=6, delta=0.1, start=1950,
                                 range_from=None, range_to=None)
"""The start-up detector's fixed settings (its cooldown differs, see operators.detect)."""


def _finite_col(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def scenario_checks(scenarios: DataFrame) -> DataFrame:
    """Validate every scenario row: ``scenario, valid, reason``.

    reason names the first failing rule, in the order of DetectorParams.failing_rule;
    a null parameter fails its rule and null display limits mean no limit.
    """
    rules = [
        ("sd_w", F.col("sd_w").isNotNull() & (F.col("sd_w") >= 2)),
        ("erpi_w", F.col("erpi_w").isNotNull() & (F.col("erpi_w") >= 2)),
        ("eta", _finite_col(F.col("eta"))),
        ("acc_stress", F.col("acc_stress").isNotNull() & (F.col("acc_stress") >= 1)),
        ("delta", _finite_col(F.col("delta"))),
        ("start", F.col("start").isNotNull()),
        (
            "range_from",
            F.col("range_from").isNull() | F.col("range_to").isNull() | (F.col("range_from") <= F.col("range_to")),
        ),
    ]
    reason = None
    for name, ok in rules:
        reason = F.when(~ok, F.lit(name)) if reason is None else reason.when(~ok, F.lit(name))
    return scenarios.select(
        "scenario",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def params_from_row(row) -> DetectorParams:
    return DetectorParams(
        sd_w=row["sd_w"],
        erpi_w=row["erpi_w"],
        eta=row["eta"],
        acc_stress=row["acc_stress"],
        delta=row["delta"],
        start=row["start"],
        range_from=row["range_from"],
        range_to=row["range_to"],
    )
