"""workledger: project, task and staffing data work on Spark.

Reports, bulk changes, cascading soft deletes, price history, data-quality
checks and business rules (pricing, monthly quotas, schedule overlaps,
spawned follow-up tasks, deadline extension) as DataFrame transforms that
run on whole batches or on Structured Streaming micro-batches.
"""

__all__ = ["session", "schema"]
