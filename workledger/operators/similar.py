"""Names that differ by a typing error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.functions import fold_key


def without_one(name: Column, first: Column) -> Column:
    """``name`` without one character, for each place from ``first`` on; a struct of place and text."""
    places = F.when(F.length(name) >= first, F.sequence(first, F.length(name))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(i.alias("place"), F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))).alias("text")))


def similar_names(accounts: DataFrame, column: str = "legal_name") -> DataFrame:
    """Pairs of rows (id_a < id_b) whose names differ by one or two inserted, deleted or replaced characters.

    Two such names become equal when at most two characters are left out of each.
    So each different name is listed under itself and all its forms with one or
    two characters less, and only names that share a form are compared. Case and
    trailing blanks don't count; rows without a name have no pairs.
    """
    names = accounts.select("id", fold_key(column).alias("name")).where("name IS NOT NULL")
    name = F.col("name")
    one = without_one(name, F.lit(1))
    two = F.flatten(F.transform(one, lambda o: without_one(o["text"], o["place"])))
    forms = F.array_distinct(F.concat(F.array(name), F.transform(one, lambda o: o["text"]), F.transform(two, lambda o: o["text"])))
    listed = names.select("name").distinct().select("name", F.explode(forms).alias("form")).select("name", F.xxhash64("form").alias("form"))
    a, b = listed.select(F.col("name").alias("a"), "form"), listed.select(F.col("name").alias("b"), "form")
    # A name has hundreds of forms, which Spark's size estimate leaves out: without the hint it would broadcast them all.
    pairs = a.join(b.hint("merge"), "form").where("a < b").select("a", "b").distinct().withColumn("distance", F.levenshtein("a", "b", 2)).where("distance > 0")
    found = pairs.join(names.select(F.col("id").alias("i"), F.col("name").alias("a")), "a").join(names.select(F.col("id").alias("j"), F.col("name").alias("b")), "b")
    return found.select(F.least("i", "j").alias("id_a"), F.greatest("i", "j").alias("id_b"), "distance")
