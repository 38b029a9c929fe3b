"""Jobs over a dataset folder: tickets, calendar, report, summaries and checks."""
