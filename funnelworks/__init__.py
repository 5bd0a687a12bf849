"""Sales-funnel and unit-economics reporting on Spark, from raw CRM and finance extracts."""

from funnelworks.plans.model import Model
from funnelworks.settings import DealValue, Period
from funnelworks.sources.store import Store

__all__ = ["DealValue", "Model", "Period", "Store"]
