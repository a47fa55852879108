"""Sequential models of the order state machines: each order's records folded in order.

The jobs solve these rules with aggregations; these models replay every
order's sorted records one by one, as the services do, and serve as the
brute-force check.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.plans.shop import orders, payments
from eventide.sources.logs import RECORD_ORDER


_STATUS_FOLD = """
aggregate(array_sort(evs),
  named_struct('st', 'CREATED', 'fn', CAST(NULL AS STRING), 'ln', CAST(NULL AS STRING),
               'street', CAST(NULL AS STRING), 'zip', CAST(NULL AS STRING), 'city', CAST(NULL AS STRING),
               'upd', CAST(NULL AS TIMESTAMP)),
  (acc, x) -> named_struct(
    'st', CASE WHEN x.status = CASE acc.st WHEN 'CREATED' THEN 'PLACED' WHEN 'PLACED' THEN 'PAYED'
                                           WHEN 'PAYED' THEN 'SHIPPED' END THEN x.status ELSE acc.st END,
    'fn', CASE WHEN acc.st = 'CREATED' AND x.has_addr THEN x.firstName ELSE acc.fn END,
    'ln', CASE WHEN acc.st = 'CREATED' AND x.has_addr THEN x.lastName ELSE acc.ln END,
    'street', CASE WHEN acc.st = 'CREATED' AND x.has_addr THEN x.street ELSE acc.street END,
    'zip', CASE WHEN acc.st = 'CREATED' AND x.has_addr THEN x.zipCode ELSE acc.zip END,
    'city', CASE WHEN acc.st = 'CREATED' AND x.has_addr THEN x.city ELSE acc.city END,
    'upd', CASE WHEN (acc.st = 'CREATED' AND x.has_addr)
                  OR x.status = CASE acc.st WHEN 'CREATED' THEN 'PLACED' WHEN 'PLACED' THEN 'PAYED'
                                            WHEN 'PAYED' THEN 'SHIPPED' END
                THEN x.timestamp ELSE acc.upd END))
"""


def order_status_model(shop_log: DataFrame) -> DataFrame:
    """Final status and address per order under CREATED, PLACED, PAYED, SHIPPED.

    Each order's records (a bounded list) are sorted and folded JVM-side.
    """
    o = orders(shop_log).withColumn(
        "has_addr", F.col("street").isNotNull() | F.col("zipCode").isNotNull() | F.col("city").isNotNull())
    ev = F.struct(*RECORD_ORDER, "status", "has_addr", "firstName", "lastName", "street", "zipCode", "city")
    g = o.groupBy("id").agg(F.collect_list(ev).alias("evs"), F.min("timestamp").alias("first_at"))
    s = g.select("id", "first_at", F.expr(_STATUS_FOLD).alias("s"))
    return s.select(F.col("id").alias("order_id"), F.col("s.st").alias("status"),
                    F.col("s.fn").alias("first_name"), F.col("s.ln").alias("last_name"),
                    F.col("s.street").alias("street"), F.col("s.zip").alias("zip_code"),
                    F.col("s.city").alias("city"), F.coalesce("s.upd", "first_at").alias("updated_at"))


_LEDGER_FOLD = """
aggregate(array_sort(evs),
  named_struct('st', 'CREATED', 'price', CAST(NULL AS DOUBLE), 'paid_at', CAST(NULL AS TIMESTAMP), 'changes', 0),
  (acc, x) -> CASE
    WHEN acc.st = 'PAYED' THEN acc
    WHEN x.is_pay AND x.status = 'PAYED' THEN
      named_struct('st', 'PAYED', 'price', acc.price, 'paid_at', x.timestamp, 'changes', acc.changes + 1)
    WHEN NOT x.is_pay THEN
      named_struct('st', 'PAYABLE', 'price', x.price, 'paid_at', acc.paid_at,
                   'changes', acc.changes + CASE WHEN acc.st = 'PAYABLE' AND acc.price <=> x.price
                                                 THEN 0 ELSE 1 END)
    ELSE acc END)
"""


def payment_ledger_model(shop_log: DataFrame) -> DataFrame:
    """One payment per order: order messages set price and PAYABLE, a paid payment makes it PAYED for good."""
    o = orders(shop_log).filter(F.col("status") != "CREATED").select(
        F.col("id").alias("order_id"), *RECORD_ORDER, F.lit(False).alias("is_pay"), "status", "price")
    p = payments(shop_log).filter(F.col("orderRef").isNotNull()).select(
        F.col("orderRef").alias("order_id"), *RECORD_ORDER, F.lit(True).alias("is_pay"), "status",
        F.lit(None).cast("double").alias("price"))
    ev = F.struct(*RECORD_ORDER, "is_pay", "status", "price")
    g = o.unionByName(p).groupBy("order_id").agg(F.collect_list(ev).alias("evs"))
    s = g.select("order_id", F.expr(_LEDGER_FOLD).alias("s"))
    return s.select("order_id", F.col("s.st").alias("status"), F.col("s.price").alias("price"),
                    F.col("s.paid_at").alias("paid_at"), F.col("s.changes").cast("int").alias("changes"))
