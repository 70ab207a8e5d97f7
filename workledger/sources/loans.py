"""Loading the loans database: persons, banks and loans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workledger.functions import fold_key, parse_ymd
from workledger.operators.changes import Change
from workledger.operators.sequence import assign_identity
from workledger.schema import MONEY, SMALLINT_MAX

LOADED_LOANS = ["id", "loan_seq", "bank_id", "national_id", "loan_date", "amount", "term",
                "cancelled"]


def checked_loans(t: dict[str, DataFrame]) -> DataFrame:
    """Loans with their parsed date, folded person key and, if rejected, the reason."""
    banks = t["banks"].select(F.col("id").alias("bank_id")).distinct().withColumn("__bank", F.lit(True))
    persons = (t["persons"].select(fold_key("national_id").alias("__nid")).distinct()
               .withColumn("__person", F.lit(True)))
    loans = (t["loans"].withColumn("__date", parse_ymd("loan_date"))
             .withColumn("__nid", fold_key("national_id")))
    j = loans.join(banks, "bank_id", "left").join(persons, "__nid", "left")
    tests = [
        (F.col("__date").isNull(), "invalid date"),
        (F.col("__bank").isNull(), "unknown bank"),
        (F.col("__person").isNull(), "unknown person"),
        (F.coalesce(F.col("amount") <= 0, F.lit(True)), "bad amount"),
        (F.coalesce((F.col("term") <= 0) | (F.col("term") > SMALLINT_MAX), F.lit(True)), "bad term"),
    ]
    reason = None
    for failed, text in reversed(tests):
        reason = F.when(failed, F.lit(text)).otherwise(reason if reason is not None else F.lit(None))
    return j.withColumn("reason", reason)


def load_loans(t: dict[str, DataFrame]) -> Change:
    """Parse, check and number the loans.

    A loan is rejected (first failing test gives the reason) for 'invalid
    date' (NULL or not a real year/month/day), 'unknown bank', 'unknown
    person' (national ids compare folded; leading blanks matter), 'bad
    amount' (<= 0) or 'bad term' (<= 0 or beyond smallint). Accepted loans
    get ids 1, 2, ... in loan_seq order, and a missing cancelled flag
    becomes false.
    """
    j = checked_loans(t)
    accepted = j.where(F.col("reason").isNull())
    numbered = assign_identity(accepted, ["loan_seq"], F.floor(F.col("loan_seq") / F.lit(1 << 20)), 1)
    loaded = numbered.select(
        "id", "loan_seq", "bank_id", "national_id", F.col("__date").alias("loan_date"),
        F.col("amount").cast(MONEY).alias("amount"), F.col("term").cast(T.ShortType()).alias("term"),
        F.coalesce(F.col("cancelled"), F.lit(False)).alias("cancelled"))
    rejected = j.where(F.col("reason").isNotNull()).select(*t["loans"].columns, "reason")
    return Change({"loans": loaded, "persons": t["persons"], "banks": t["banks"]},
                  {"loans": rejected}, loaded)


def loan_book(loaded: DataFrame) -> DataFrame:
    """Accepted loans per bank and month: count, amount and cancelled count."""
    return (loaded.groupBy("bank_id", F.trunc("loan_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.sum("amount").cast("decimal(38,4)").alias("amount"),
                 F.count(F.when(F.col("cancelled"), 1)).alias("cancelled")))


def borrower_exposure(t: dict[str, DataFrame]) -> DataFrame:
    """Open debt of each person over all banks, and its share of their declared income.

    Open loans are those that pass the loan checks and aren't cancelled. Rows of
    persons whose national ids compare equal are one person, named by the
    smallest spelling, with the smallest income declared.
    """
    people = t["persons"].groupBy(fold_key("national_id").alias("__nid")).agg(
        F.min("national_id").alias("national_id"), F.min("declared_income").cast(MONEY).alias("declared_income"))
    is_open = F.col("reason").isNull() & ~F.coalesce(F.col("cancelled"), F.lit(False))
    debts = checked_loans(t).where(is_open).groupBy("__nid").agg(
        F.count(F.lit(1)).alias("open_loans"), F.count_distinct("bank_id").alias("bank_count"),
        F.sum("amount").cast("decimal(38,4)").alias("open_amount"))
    share = F.col("open_amount").cast("double") / F.when(F.col("declared_income") > 0, F.col("declared_income").cast("double"))
    return people.join(debts, "__nid").select(
        "national_id", "open_loans", "bank_count", "open_amount", "declared_income", share.alias("income_share"))
