"""rebound: measure how activity falls and returns after a dated shock, on Spark.

Roll position reports up to vessel-days, classify vessels by permits and landed value,
build treated / control / difference panels around the shock, fit restricted cubic splines
to many series in parallel with AIC selection and panel Newey-West bands, and report when
each series returned to normal and how much effort was lost.
"""

from rebound.config import FLEET, SERIES, TOTAL, StudyConfig

__all__ = ["FLEET", "SERIES", "TOTAL", "StudyConfig"]
