"""lendwatch: consumer-lending and call-centre reporting on Spark.

The library turns six operational relations (calls, agent intervals,
borrowers, loans, loan history and payments) into the dashboard series a
lender watches every day: contact time, agent productivity, loan production,
outstanding and past-due balances, new customers, return and charge-off rates
and first, second and third payment defaults.  Everything is expressed with
DataFrame operations so Catalyst can prune columns, push filters into the
Parquet scan and choose join strategies at run time.
"""

DEFAULT_AS_OF = "2024-06-30"

__all__ = ["DEFAULT_AS_OF"]
