"""Customers who are probably one person under differently spelled names.

Two names within one edit (a letter more, less or other) agree after at most one letter is left out of each.  Every
distinct name therefore meets the others on its shortened forms, which only few names share, and no
pair of unlike names is ever compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.codes import text_key
from ledgerline.operators.base import account_master

MIN_LETTERS = 6
ADDRESS, TOWN = "ADDRESS", "TOWN"


def letters(name: Column) -> Column:
    """The words of ``name`` in alphabetical order, without punctuation, so word order does not matter."""
    words = F.filter(F.split(F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{N} ]", ""), " +"), lambda w: w != "")
    return F.array_join(F.array_sort(words), " ")


def town_of(address: Column) -> Column:
    """The last part of an address, with its postal code."""
    return F.trim(F.element_at(F.split(address, ","), -1))


def similar_names(names: DataFrame) -> DataFrame:
    """``name, other, edits`` of all pairs of ``names`` within one edit, the smaller name first."""
    spelled = names.select("name").distinct().withColumn("spelling", letters(F.col("name"))).filter(F.length("spelling") >= MIN_LETTERS)
    shorter = F.transform(
        F.sequence(F.lit(1), F.length("spelling")),
        lambda i: F.concat(F.substring(F.col("spelling"), F.lit(1), i - 1), F.substring(F.col("spelling"), i + 1, F.length("spelling"))),
    )
    forms = spelled.withColumn("form", F.explode(F.array_distinct(F.array_append(shorter, F.col("spelling")))))
    others = forms.select("form", F.col("name").alias("other"), F.col("spelling").alias("other_spelling"))
    edits = F.levenshtein("spelling", "other_spelling")
    met = forms.join(others, "form").filter("name < other").withColumn("edits", edits).filter("edits <= 1")
    return met.select("name", "other", "edits").distinct()


def person_groups(pairs: DataFrame) -> DataFrame:
    """``name, person``: the smallest name that each name is connected with over ``pairs``."""
    links = pairs.select("name", "other").unionByName(pairs.select(F.col("other").alias("name"), F.col("name").alias("other"))).checkpoint()
    people = links.groupBy("name").agg(F.least("name", F.min("other")).alias("person")).checkpoint()
    while True:
        near = links.join(people.withColumnRenamed("name", "other"), "other").groupBy("name").agg(F.min("person").alias("_near"))
        moved = people.join(near, "name").select("name", F.least("person", "_near").alias("person"), (F.col("_near") < F.col("person")).alias("_moved")).checkpoint()
        people = moved.drop("_moved")
        if moved.filter("_moved").isEmpty():
            return people


def probable_same_customers(bank) -> DataFrame:
    """``person, name, other, edits, evidence``: pairs of customers with nearly the same name who also share an
    address or a town; ``person`` is the smallest name of everyone connected with them.

    Accounts without a name have no customer, and those without an address give no evidence."""
    held = account_master(bank, ["acid", "name", "address"]).filter("name IS NOT NULL AND address IS NOT NULL")
    places = held.select(text_key("name").alias("name"), text_key("address").alias("address")).distinct()
    towns = places.select("name", town_of(F.col("address")).alias("town"), F.lit(TOWN).alias("evidence")).distinct()
    places = places.select("name", F.col("address").alias("town"), F.lit(ADDRESS).alias("evidence")).unionByName(towns)
    shared = places.toDF("other", "town", "evidence")
    found = (
        similar_names(places)
        .join(places, "name")
        .join(shared, ["other", "town", "evidence"])
        .groupBy("name", "other", "edits")
        .agg(F.min("evidence").alias("evidence"))
        .checkpoint()
    )
    return person_groups(found).join(found, "name").select("person", "name", "other", "edits", "evidence")
