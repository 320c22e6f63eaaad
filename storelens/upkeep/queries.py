"""Run each maintenance operation on a lake first built from a directory of raw feeds.

The lake is stored under ``root``, which defaults to scratch space.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.reshape import union_feeds
from storelens.plans import tables
from storelens.rules import LATEST_WEEK, Period
from storelens.sources.lake import Lake, open_lake
from storelens.sources.scratch import materialize
from storelens.upkeep.reports import SOURCE_TABLES, control_totals, write_reports
from storelens.views import Chain

DEFAULT_REPORTS = ()
BAD_DELIVERY_PERIOD = Period(date(2024, 3, 20), 1)
COMPACTION_CUTOFF = date(2024, 4, 1)
