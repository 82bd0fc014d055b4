"""Layered, multiplexed event analytics on Spark.

Raw JSON events land as lines in files. The bronze layer stores every valid
line in one envelope table; the silver layer splits the envelope by kind into
typed tables with a surrogate key and a derived measure; the gold layer sums
the typed tables per day. Each kind is a declarative :class:`SubtypeSpec`, and
the three geometric shapes are the built-in preset.

Everything is expressed with DataFrames, SQL and Structured Streaming so that
Catalyst plans the scans, joins and aggregations.
"""

from eventlayers.spec import SubtypeSpec, registry
from eventlayers.shapes import CIRCLE, RECTANGLE, SHAPES, TRIANGLE

__all__ = ["SubtypeSpec", "registry", "CIRCLE", "RECTANGLE", "TRIANGLE", "SHAPES"]
