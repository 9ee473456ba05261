"""DataFrame-to-DataFrame operators that the report jobs are composed of."""
