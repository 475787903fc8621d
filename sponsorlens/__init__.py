"""Cleaning, KPIs and segmentation for influencer-marketing data on Apache Spark."""

from sponsorlens.plans.portfolio import Portfolio, RawPortfolio, open_clean, open_raw
from sponsorlens.plans.rollups import Rollups
from sponsorlens.session import build_session

__all__ = [
    "Portfolio",
    "RawPortfolio",
    "Rollups",
    "build_session",
    "open_clean",
    "open_raw",
]
