"""Default date parameters for jobs and reports."""

from datetime import date

# The calendar dimension covers ten years.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_DAYS = 3653

# Customers are scored on their sales before this date.
SCORING_DATE = date(2025, 1, 1)

# Models train on data between these dates and predict from TRAINING_END onward.
TRAINING_START = date(2022, 1, 1)
TRAINING_END = date(2024, 7, 1)
