"""DataFrame operators: ranking, statistics, de-duplication and merging."""
