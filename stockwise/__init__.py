"""Stock and procurement analytics on Apache Spark.

Batch jobs value stock, find low-stock products and expiring batches,
suggest reorder quantities, price and list purchase orders, raise alerts
and bulk-load catalog, receipt, supplier and account records with
validation and first-wins duplicate rejection. Streaming jobs keep the
same figures current while rows arrive.

Every operator is a DataFrame -> DataFrame transformation built from
Spark's own functions; reading and writing happen at the edges
(``stockwise.sources``) and runnable jobs live in ``stockwise.plans``
and ``stockwise.streaming``.
"""

from stockwise.schemas import DEFAULT_AS_OF, DEFAULT_NOW

__all__ = ["DEFAULT_AS_OF", "DEFAULT_NOW"]
