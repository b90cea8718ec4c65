"""Statistical models of the catalog, fitted with Spark ML or with grouped aggregates."""
