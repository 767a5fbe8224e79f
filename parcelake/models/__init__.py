"""Predictive models trained on the order history."""

from datetime import date

# Default train/test split: train on purchases before this date and score those on or after it.
CUTOFF_DATE = date(2024, 9, 1)
