"""envpanel: county air-quality, weather and storm-impact analytics on Spark.

The package turns raw daily monitor readings, monthly weather series and storm
event deliveries into monthly and annual county panels, disaster labels and
training tables; forecasts every county series in one grouped job; fits and
scores regression models with MLlib; and evaluates whole tables of what-if
pollutant cuts. Everything is a function from DataFrames to DataFrames, so
Catalyst plans each job end to end.

Layout:

* ``envpanel.functions`` - Column expressions: parsers, keys, rounding, taxonomy.
* ``envpanel.sources`` - declared schemas, typed readers, table writers.
* ``envpanel.operators`` - reusable DataFrame operators (panels, impact,
  series windows, forecasting, models, scenarios, merges).
* ``envpanel.plans`` - end-to-end jobs of ``(spark, data_dir)`` that read the
  raw tables, run operators and write their outputs.
* ``envpanel.streaming`` - Structured Streaming versions of the monthly jobs.
"""

from envpanel.constants import MEASURES

__all__ = ["MEASURES"]
__version__ = "0.1.0"
