"""How many people a bank account is saved as, when spellings of one name count once.

Names of an account are compared only if they share a key: every word gives the
spellings that it can be mistyped into or cut short to. As all words of the
shorter name must be found in the other, its rarest word alone has to match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transferlens.functions.text import norm_name
from transferlens.operators.graph import connected_components
from transferlens.operators.signals import recipient_accounts
from transferlens.session import staged


def words_match(a: Column, b: Column) -> Column:
    """Whether two words differ by one character at most, or one is the other cut short with a full stop."""
    short = lambda x, y: x.endswith(".") & y.startswith(F.left(x, F.length(x) - 1))
    return (F.levenshtein(a, b) <= 1) | short(a, b) | short(b, a)


def variants(a: Column, b: Column) -> Column:
    """Whether all words of the name with fewer ones are found in the other, in the same order; both are arrays of words."""
    few, many = F.when(F.size(a) <= F.size(b), a).otherwise(b), F.when(F.size(a) <= F.size(b), b).otherwise(a)
    # Taking each word where it is found first leaves most of the name for the next ones.
    found = F.aggregate(many, F.lit(0), lambda k, word: k + F.coalesce(words_match(F.get(few, k), word), F.lit(False)).cast("int"))
    return found == F.size(few)


def spellings(word: Column) -> Column:
    """Keys of which words that match share one: the word without any one character, and what it may be cut short to."""
    places = F.sequence(F.lit(0), F.length(word))
    without = F.transform(places, lambda i: F.concat(F.left(word, i), F.substring(word, i + 2, F.length(word))))
    starts = F.transform(places, lambda i: F.concat(F.left(word, i), F.lit(".")))
    return F.array_distinct(F.concat(without, starts, F.array(word)))


def account_name_mismatches(recipients: DataFrame, transfers: DataFrame) -> DataFrame:
    """``names``, the ``persons`` they stand for, and ``payers`` of each ``bank_name`` and ``account_number``.

    Variants of variants are one person. An account whose names are all blank
    stands for nobody.
    """
    accounts = staged(recipient_accounts(recipients).select("recipient_id", "account", norm_name(F.col("recipient_name")).alias("name")), "account-names")
    names = accounts.filter("name <> ''").select("account", "name").distinct()
    names = staged(names.select(F.monotonically_increasing_id().alias("id"), "account", F.split("name", " ").alias("words")), "account-name-ids")

    # Most accounts have one name, which there is nothing to compare with.
    several = names.groupBy("account").count().filter("count > 1")
    words = names.join(several, "account", "left_semi").select("id", "account", "words", F.explode(F.array_distinct("words")).alias("word"))
    common = staged(words.groupBy("account", "word").agg(F.count("*").alias("n")), "account-name-words")
    rarest = words.join(common, ["account", "word"]).groupBy("id", "account").agg(F.min(F.struct("n", "word"))["word"].alias("word"), F.first("words").alias("few"))
    asked = staged(rarest.select("account", F.col("id").alias("a"), "few", F.explode(spellings(F.col("word"))).alias("key")), "account-name-keys")
    held = words.select("account", F.col("id").alias("b"), F.col("words").alias("many"), F.explode(spellings(F.col("word"))).alias("key"))
    alike = asked.join(held, ["account", "key"]).filter((F.col("a") != F.col("b")) & (F.size("few") <= F.size("many")) & variants(F.col("few"), F.col("many")))
    same = connected_components(alike.select("a", "b").distinct(), "a", "b").withColumnRenamed("node", "id")

    people = names.join(same, "id", "left").groupBy("account").agg(F.count("*").alias("names"), F.count_distinct(F.coalesce("component", "id")).alias("persons"))
    payers = transfers.select("recipient_id", "sender_id").distinct().join(accounts, "recipient_id").groupBy("account").agg(F.count_distinct("sender_id").alias("payers"))
    out = accounts.select("account").distinct().join(people, "account", "left").join(payers, "account", "left").fillna(0, ["names", "persons", "payers"])
    return out.select(F.col("account.bank").alias("bank_name"), F.col("account.acct").alias("account_number"), "names", "persons", "payers")
