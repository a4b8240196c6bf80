"""Assembly-line operations analytics on Spark.

The package turns a bicycle line's task log and its employee, department and
task tables into throughput, schedule, utilization and workforce metrics,
threshold alerts, forecasts and data-quality reports. Every public function
takes and returns Spark DataFrames (or Columns), so Catalyst plans the work
and nothing is pulled through the Spark driver.
"""

__version__ = "0.1.0"
