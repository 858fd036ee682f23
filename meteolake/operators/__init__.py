"""DataFrame -> DataFrame operators: reports, quality checks, series and payload audits."""
