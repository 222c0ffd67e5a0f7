"""loanlens: loan-portfolio analytics on Spark.

Operators (segments, rates, rankings, running totals, period comparisons),
the portfolio, customer-risk, time and tutorial reports built from them,
reproducible distributed generation of synthetic loan books, and data
quality checks.  Everything is expressed with DataFrames and built-in
functions so Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
