"""DataFrame operators: cleaning, profiling, reports, statistics, sampling, models, scoring."""
