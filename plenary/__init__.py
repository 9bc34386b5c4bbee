"""Legislative open-data analytics on Spark.

Landed API records (bronze) are conformed into typed, deduplicated silver
tables, modelled as a star schema, and summarised into gold analytics:
caucus diversity and overlap, attendance, voting cohesion, absenteeism,
reimbursed-expense rankings and outliers, inquiry durations and member
engagement. Every operator is a lazy DataFrame -> DataFrame function.
"""

__all__ = ["entities", "functions", "operators", "sources", "plans", "streaming", "jobs"]
