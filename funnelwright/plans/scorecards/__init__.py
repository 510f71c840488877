"""Market scorecards: monthly KPIs for each market owner."""
