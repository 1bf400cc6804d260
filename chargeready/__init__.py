"""chargeready: EV charging-readiness analytics as Spark DataFrame jobs.

Raw charging-station registers become clean station tables; each city is
profiled and scored on the number and quality of its chargers; cities are
grouped into readiness tiers by a Gaussian mixture; and EV models are ranked
for whole tables of city-and-budget requests, with a feasibility verdict each.

Packages:

* :mod:`chargeready.functions` - column expressions (text parsing, scores)
* :mod:`chargeready.sources` - readers for registers, catalogs and requests
* :mod:`chargeready.operators` - DataFrame-in, DataFrame-out operators
* :mod:`chargeready.plans` - jobs over a table folder and the full refresh
* :mod:`chargeready.streaming` - incremental versions of the ingest and scoring jobs
"""
