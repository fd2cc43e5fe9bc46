"""Study settings.

One frozen object carries every constant of a recovery study: the study years, the shock
date, the season window, spline candidates and the presets that differ between the pooled
("total") study and the per-group ("fleet") study. Operators take a ``StudyConfig`` so a
team can rerun the same code for another shock, another calendar or another grouping.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# The six permit flags of the vessel registry, in registry column order.
PERMIT_FLAGS = ("finfish", "sardine", "shark", "shrimp", "tuna", "others")

# Recoding of the reported Spanish species label to a species group (exact matches only);
# any other label, null included, is a finfish.
SPECIES_LABELS = {
    "ATUN": "tuna",
    "CAMARON": "shrimp",
    "CAZON": "shark",
    "TIBURON": "shark",
    "SARDINA": "sardine",
    "PULPO": "cephalopods",
    "CALAMAR": "cephalopods",
    "OTRAS": "others",
}
DEFAULT_SPECIES_GROUP = "finfish"

# Registry owner that is excluded from the study (government research vessels), and the
# registry fleet value the study keeps.
EXCLUDED_OWNER = "INSTITUTO NACIONAL DE PESCA"
STUDY_FLEET = "large scale"

# Level orders of the panel's categorical columns; the first arm is the regression baseline.
ARM_LEVELS = ("No", "Yes", "Difference")
SIDE_LEVELS = ("pre", "post")
GRP_LEVELS = ("TC", "Diff")


@dataclass(frozen=True)
class StudyConfig:
    """Parameters of one recovery study.

    The defaults are the pooled study of the 2020-03-23 lockdown over 2018-2022;
    ``FLEET`` holds the per-group presets.
    """

    years: tuple[int, int] = (2018, 2022)
    shock_date: dt.date = dt.date(2020, 3, 23)
    # Season kept for the panel, in one-based day-of-year numbers (inclusive).
    season: tuple[int, int] = (0, 213)
    # Day number the figures and recovery durations count from. The study counts from
    # the day before the shock (82), so duration = event + 1.
    origin_day: int = 82
    # Candidate knot counts of the restricted cubic splines.
    knot_counts: tuple[int, ...] = tuple(range(3, 10))
    # Event days removed before fitting (inclusive), or None.
    donut: tuple[int, int] | None = None
    # Value of an arm that has no row for an event when differencing: None keeps the
    # difference null, 0.0 treats the absent arm as zero effort.
    absent_arm_fill: float | None = None
    # Whether the design has an intercept (baseline arm) or one dummy per arm.
    intercept: bool = True
    # Earliest event day that may count as a return to normal (strictly greater than).
    return_after_event: int | None = 7
    # Whether the deficit region keeps only days with a non-positive difference and
    # runs to the season end when there is no return.
    deficit_negative_only: bool = False
    # "reference": kwh = day-total hours x day-total power (the published definition);
    # "weighted": kwh = sum of hours x power per vessel-day (true energy).
    kwh_mode: str = "reference"
    # A side with fewer panel rows than this gets no spline candidates.
    min_side_rows: int = 0
    # Relative tolerance under which a design column counts as a linear combination of
    # the columns before it.
    collinearity_tol: float = 1e-7
    # Lag of the covariance estimate, None for the fourth root of the number of days, or "data" for one that is
    # chosen from how long residuals stay alike.
    hac_lag: int | str | None = None
    # Whether the covariance is scaled up for small samples.
    hac_small_sample: bool = True
    # Models whose covariance is computed: "chosen" for those of lowest AIC, or "all".
    covariance: str = "chosen"
    # Half the width of the band around a fitted curve, in standard errors.
    band_width: float = 1.0
    # Of models with equal AIC, keep "all" or the one with the "fewest" knots.
    ties: str = "all"
    excluded_owner: str = EXCLUDED_OWNER
    study_fleet: str = STUDY_FLEET
    permit_flags: tuple[str, ...] = PERMIT_FLAGS
    species_labels: dict = field(default_factory=lambda: dict(SPECIES_LABELS))

    @property
    def treated_year(self) -> int:
        return self.shock_date.year

    @property
    def shock_yday(self) -> int:
        return self.shock_date.timetuple().tm_yday

    def with_(self, **changes) -> "StudyConfig":
        return replace(self, **changes)


TOTAL = StudyConfig()
FLEET = StudyConfig(
    knot_counts=tuple(range(3, 9)),
    donut=(-3, 4),
    absent_arm_fill=0.0,
    intercept=False,
    return_after_event=None,
    deficit_negative_only=True,
)
# Many small independent series (per state or per vessel) use the fleet presets and skip
# sides too short to fit.
SERIES = FLEET.with_(min_side_rows=10)
