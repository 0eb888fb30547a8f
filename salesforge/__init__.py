"""salesforge: sales analytics and demand forecasting as Spark DataFrame jobs.

The package turns a raw monthly sales feed and a product master into
data-quality profiles, sales and lifecycle reports, statistical summaries,
dense monthly panels with lag features, backtested model ensembles and
recursive twelve-month forecasts.  Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans, prunes and shuffles the work.

Sub-packages:

- ``sources``   declared schemas, readers, clean ingest jobs and file sinks
- ``functions`` reusable column expressions (clipping, rounding, codes)
- ``operators`` the relational operators: panels, features, reports, profiles,
  lifecycle, statistics and forecast metrics
- ``models``    distributed learners, the ensemble and the recursive forecast
- ``plans``     named jobs over a folder of tables, one per report or run
- ``streaming`` incremental and Structured Streaming maintenance jobs
"""

from salesforge.config import ForecastConfig

__all__ = ["ForecastConfig"]
__version__ = "0.1.0"
