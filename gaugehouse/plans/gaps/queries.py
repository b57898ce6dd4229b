"""Entry points that run the gap reports and fetch plans on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugehouse.period import STORED_DAY
from gaugehouse.plans.gaps import backup, coverage
from gaugehouse.sources import schemas
from gaugehouse.sources.catalog import build_parquet_query
from gaugehouse.sources.inputs import Inputs
from gaugehouse.sources.scratch import create_scratch_folder
