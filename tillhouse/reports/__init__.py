"""Sales dashboard calendar, measures, filters, visuals and pages."""
