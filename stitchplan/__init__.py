"""Material coverage planning for a garment maker's ERP data, on Spark.

Every job is a function of ``(spark, source)`` that returns a DataFrame. ``source`` is a directory of
Parquet tables, or an :class:`Erp` for other data sources or custom :class:`Rules`.
"""

from stitchplan.rules import Rules
from stitchplan.sources.erp import Erp
from stitchplan.sources.schemas import SourceError

__all__ = ["Erp", "Rules", "SourceError"]
