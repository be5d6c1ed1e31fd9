"""DataFrame -> DataFrame operators: payload parsing, layers, windows, views, checks and reports."""
