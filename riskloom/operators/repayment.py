"""How loans move between days-late buckets from one instalment to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.features import payment_deltas

LOAN = "SK_ID_PREV"
UNKNOWN = "unpaid or unknown"
# Each bucket ends before the next one's first day.
BUCKETS = ((30, "1-29"), (60, "30-59"), (90, "60-89"))
LATEST = "90+"


def lateness(days: Column) -> Column:
    """The days-late bucket of an instalment; one without any payment date has a bucket of its own."""
    bucket = F.when(days.isNull(), F.lit(UNKNOWN)).when(days <= 0, F.lit("on time"))
    for end, name in BUCKETS:
        bucket = bucket.when(days < end, F.lit(name))
    return bucket.otherwise(F.lit(LATEST))


def roll_rates(installments: DataFrame, previous: DataFrame) -> DataFrame:
    """Transitions between buckets, by product: (product, from_bucket, to_bucket, transitions, roll_rate).

    An instalment is as late as its latest part, and moves to the loan's next higher
    instalment number. Loans without a known product form the product NULL.
    """
    parts = payment_deltas(installments).where("NUM_INSTALMENT_NUMBER IS NOT NULL")
    each = parts.groupBy(LOAN, "NUM_INSTALMENT_NUMBER").agg(F.max("PAYMENT_DELAY_DAYS").alias("days"))
    bucket = lateness(F.col("days"))
    after = F.lead(bucket).over(Window.partitionBy(LOAN).orderBy("NUM_INSTALMENT_NUMBER"))
    moves = each.select(LOAN, bucket.alias("from_bucket"), after.alias("to_bucket")).where("to_bucket IS NOT NULL")
    by_loan = moves.groupBy(LOAN, "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("n"))
    products = previous.select(LOAN, F.col("NAME_CONTRACT_TYPE").alias("product"))
    counts = by_loan.join(products, LOAN, "left").groupBy("product", "from_bucket", "to_bucket").agg(F.sum("n").alias("transitions"))
    every = F.sum("transitions").over(Window.partitionBy("product", "from_bucket"))  # a row for each bucket
    return counts.withColumn("roll_rate", F.col("transitions") / every)
