"""Run the streaming jobs by replaying a directory of raw feeds in arrival order.

The rows arrive in several batches, and the job is stopped and restarted between them. Each
job writes its tables to its own directory under ``root``, which defaults to scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import schemas
from storelens.functions.parsing import read_time
from storelens.layers.bills import outcome
from storelens.layers.readings import reading_time
from storelens.operators.dedup import pack_hash, unpack_hash
from storelens.sources.lake import open_lake
from storelens.streaming.counter_alerts import CounterAlertStream
from storelens.streaming.hourly_sales import HourlySalesStream
from storelens.views import Chain
