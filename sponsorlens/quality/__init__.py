"""Report-only audits of the raw inputs and integrity checks of the cleaned tables."""
