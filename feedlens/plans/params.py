"""Standard parameters of the analyses (dates are inclusive)."""

from __future__ import annotations

import datetime as dt

# The A/A check of the splitter: one week, two arms that received the same product.
AA_START = dt.date(2023, 12, 22)
AA_END = dt.date(2023, 12, 28)
AA_ARMS = (2, 3)
AA_SAMPLE_SIZE = 500
AA_REPLICATES = 10_000
AA_ALPHA = 0.05
SEED = 42

# The campaign analysis: the daily window, the model periods and the chart windows.
DAILY_START = dt.date(2023, 12, 29)
DAILY_END = dt.date(2024, 2, 1)
PRE_PERIOD = (dt.date(2023, 12, 29), dt.date(2024, 1, 11))
POST_PERIOD = (dt.date(2024, 1, 12), dt.date(2024, 2, 1))
OVERLAY_PERIODS = (
    ("before", dt.date(2024, 1, 5), dt.date(2024, 1, 12)),
    ("during", dt.date(2024, 1, 12), dt.date(2024, 1, 18)),
)
# The parts of the post period whose effects tell a short-lived campaign from a lasting one.
CAMPAIGN_PHASES = (
    ("during", dt.date(2024, 1, 12), dt.date(2024, 1, 18)),
    ("after", dt.date(2024, 1, 19), dt.date(2024, 2, 1)),
)
# Pretended campaigns before the real one, with the real analysis' lengths of both periods.
PLACEBO_SPAN = (dt.date(2023, 11, 27), dt.date(2024, 1, 11))
PLACEBO_STARTS = tuple(dt.date(2023, 12, 11) + dt.timedelta(days=k) for k in range(12))
PLACEBO_DAYS = (14, 21)
# Metrics given a counterfactual model; likes is described but not modelled.
MODELLED_METRICS = ("views", "new_posts", "ctr", "dau", "avg_views", "avg_likes")
IMPACT_ALPHA = 0.05

# Span of the action log, used where a job covers every day of it.
LOG_START = dt.date(2023, 11, 27)
LOG_END = dt.date(2024, 2, 4)
