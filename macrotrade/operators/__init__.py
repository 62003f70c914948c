"""DataFrame operators: sheet reshaping, time series, relational steps, loads, checks, audit."""
