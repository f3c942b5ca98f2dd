"""Jobs that register model versions, compare them with their champions and promote them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegate.customers import CUSTOMERS
from tablegate.operators.metrics import evaluate
from tablegate.plans.inputs import Inputs
from tablegate.settings import METRICS, PromotionPolicy, TrainingPolicy
from tablegate.sources.store import Store

POLICY = PromotionPolicy()


def champion_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias to its current model version and that version's lineage."""
    return Inputs(spark, data_dir).registry().aliases()
