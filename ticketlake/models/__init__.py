"""Statistical models of tickets, dealers and markets, each fitted on pre-aggregated data."""
