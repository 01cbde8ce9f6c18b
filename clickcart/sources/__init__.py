"""Reading, checking and ingesting the shop tables."""
