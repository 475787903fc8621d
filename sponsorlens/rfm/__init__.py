"""Segmentation by recency, frequency and monetary value (RFM)."""
