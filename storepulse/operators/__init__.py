"""DataFrame -> DataFrame operators: scoring, ranking, dashboards, managers, reports, captures."""
