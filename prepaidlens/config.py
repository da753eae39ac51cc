"""Study parameters and per-circle feed conventions.

Standard recharge denominations are data (the ``standard_amounts`` table);
only the choice of preset per circle lives here.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Operating regions covered by the feeds.
CIRCLES = ("KL", "MP")

# Preset of standard amounts used per circle when splitting recharges into
# standard and bonus for KPI work, and the narrower KL list used for baskets.
KPI_PRESETS = {"KL": "KL", "MP": "MP"}
BASKET_PRESETS = {"KL": "KL_BASKETS", "MP": "MP"}

# Canonical subscriber keys are 10 characters; shorter raw keys collapse into
# this sentinel.
KEY_WIDTH = 10
SENTINEL_KEY = "0" * KEY_WIDTH

# Study month (month of any year unless a year is given) and tenure cut-off.
STUDY_MONTH = 11
MIN_AON = 120

# Data volumes: KL reports MB, MP reports KB.
DATA_DIVISOR = {"KL": 1.0, "MP": 1000.0}

# Usage-date layouts of the data feed per circle.
DATA_DATE_LAYOUT = {"KL": "yyyyMMdd", "MP": "yyyy-MM-dd"}

VOICE_MEASURES = ("local_og", "std_og", "onnet_og", "isd_og", "total_og", "sms")

# The 13 numeric KPI columns, in table order.
KPI_NUMERIC = VOICE_MEASURES + (
    "data",
    "non_bonus_rchg_amt",
    "bonus_rchg_amt",
    "n_bonus_rchg_cnt",
    "bonus_rchg_cnt",
    "net_arpu",
    "aon",
)

# The seven usage features used for segmentation.
USAGE_FEATURES = VOICE_MEASURES + ("data",)

# Anchor of the relative-week buckets and how many weeks either side to keep.
WEEK_ANCHOR = dt.date(2014, 11, 1)
WEEK_RADIUS = 3

# Profile extract dates.
SNAPSHOT_DATES = {"pre": dt.date(2014, 11, 6), "post": dt.date(2014, 12, 6)}

# A row is late when it lands on or after the start of this many days after
# its event date.
LATE_AFTER_DAYS = 2

# How many of the largest combinations a profile keeps.
TOP_COMBOS = 200


@dataclass(frozen=True)
class StudyParams:
    """Parameters of one study run."""

    month: int = STUDY_MONTH
    year: int | None = None
    min_aon: int = MIN_AON
    presets: dict = field(default_factory=lambda: dict(KPI_PRESETS))

    def with_presets(self, presets: dict) -> "StudyParams":
        return StudyParams(self.month, self.year, self.min_aon, dict(presets))
