"""Default query parameters. Dates are fixed rather than read from the system clock, so results are reproducible."""

from datetime import date

# As-of date for current metrics, and the fallback date for undated documents.
RUN_DATE = date(2025, 6, 30)
# Incremental jobs process rows fetched before this date in the first load, and the rest in the second.
SECOND_LOAD_DATE = date(2024, 1, 1)
# Staging processes responses fetched before this date in the first run, and the rest in the second.
SECOND_RUN_DATE = date(2025, 6, 16)
# Models train on data published before this date and predict on the rest.
TRAINING_END_DATE = date(2024, 7, 1)

# A ticker list simulating raw user input, with extra whitespace, an empty entry and a duplicate.
WATCHLIST = "ZQVORA, ZQTANU ,zqmeld,,ZQVORA"
# The companies that the daily run refreshes.
DAILY_WATCHLIST = "ZQVORA,WDKFMR,MORAAY"
# Search queries for earnings call transcripts and press releases.
SEARCHES = ("patent dispute", "Share Buyback", "freight costs", "treasurer")
