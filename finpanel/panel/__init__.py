"""Build the company-by-period panel: merge raw statements, compute KPIs and split into tables."""
