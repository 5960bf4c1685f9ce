"""A Spark retail data warehouse that builds dimensions, facts, data quality checks and reports from five CSV feeds."""
