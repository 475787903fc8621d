"""Models trained on the portfolio: revenue drivers, forecasts and influencer recommendations."""

from datetime import date

# Train/test split: models train on campaigns starting before this date and are tested on the rest.
DEFAULT_CUTOFF = date(2025, 1, 1)
