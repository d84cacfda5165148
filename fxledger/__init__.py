"""fxledger: exchange-rate data pipeline as Spark DataFrame jobs.

Daily reference rates against the euro are landed as CSV lines, typed and
validated, kept in a technical store, turned into 30/60/90-day stable rates
and a pricing (tariff) rate, synced into a business currency history and
master, reconciled, and profiled.  Every operator is a function from
DataFrames to a DataFrame built on Spark's own expressions, so Catalyst plans
and distributes the work.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
