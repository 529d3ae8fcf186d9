"""ledgerline: business analytics as Spark DataFrame jobs.

Five areas, each a set of DataFrame-in, DataFrame-out operators plus the jobs that
read a folder of Parquet tables and run them:

* retail receipts  (``operators.retail``, ``plans.retail``)
* job vacancies    (``operators.vacancies``, ``operators.market``, ``plans.vacancies``, ``plans.market``)
* workforce        (``operators.workforce``, ``plans.workforce``)
* sales vs plan    (``operators.sales``, ``plans.sales``)
* chat logs        (``operators.conversations``, ``plans.conversations``)

``functions`` holds reusable Column expressions and skew-safe ordered aggregates,
``sources`` the readers and writers, ``streaming`` the incremental versions.
"""

__version__ = "0.1.0"
