"""Reference SQL (DuckDB dialect) by query name, for cross-checking the Spark jobs."""

from starmart.plans.reference_sql import BY_QUERY as ORACLE_SQL

__all__ = ["ORACLE_SQL"]
