"""quotelake: an hourly asset-price lakehouse on Apache Spark.

Raw API responses land as payload tables; ingest and backfill jobs turn them
into bronze tables; silver merges the two bronze sources into one series per
asset; gold adds a 25-row moving average and percent deviation; the
dashboard views and data-quality reports read gold and bronze.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans the whole chain.  Jobs that read whole tables
from a folder live in :mod:`quotelake.plans`; streaming jobs live in
:mod:`quotelake.streaming`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
