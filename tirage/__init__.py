"""Replenishment forecasting and dispatch workload reporting for periodical
distribution, written as Spark DataFrame jobs.

Two families of jobs are provided:

* the replenishment forecast (:mod:`tirage.plans.forecast`) turns the outlet
  sales export into ranked order quantities per outlet and title;
* the dispatch workload norms (:mod:`tirage.plans.norms`) allocate picking,
  packing, weight checks and paperwork of a sorting centre to product classes.

Every operator is a function from DataFrames to a DataFrame built only from
Spark SQL built-ins, so Catalyst plans the whole job and nothing runs in Python
on the executors.
"""

__version__ = "0.1.0"
