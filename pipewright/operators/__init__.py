"""DataFrame-to-DataFrame operators: reports, measures, dashboard tables, checks, lead rules."""
