"""Customers who are probably one person under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.functions.keys import join_key
from brickyard.operators.components import components, cut


def match_customers(records: DataFrame, demographics: DataFrame) -> DataFrame:
    """(customer, person, members) of customers that share a birth date and all but one letter of the name.

    ``records`` has customer, cst_key, first_name and last_name, in any number of rows per customer;
    ``demographics`` gives birth dates by customer number.  Names are compared in lower case and may
    differ by one inserted, deleted or replaced character.  Such names are equal, or become equal when each
    loses at most one character: only names that share a birth date and such a shortened form are compared.
    Equal names stand for one another, so many of them cost no more than one.  ``person`` is the first
    customer reached through links.
    """
    born = (demographics.select(join_key("cid").alias("_number"), "bdate").dropna().distinct())
    named = (records.filter((F.col("first_name") != "") & (F.col("last_name") != ""))
             .select("customer", join_key("cst_key").alias("_key"),
                     F.lower(F.concat_ws(" ", "first_name", "last_name")).alias("name")))
    rows = cut(named.join(born, F.col("_key") == F.col("_number")).select("customer", "bdate", "name").distinct())
    names = cut(rows.groupBy("bdate", "name").agg(F.min("customer").alias("first")))
    alike = rows.join(names, ["bdate", "name"]).select(F.col("customer").alias("a"), F.col("first").alias("b"))
    shortened = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(
        F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))))
    forms = names.select("bdate", "name", "first",
                         F.explode(F.array_distinct(F.concat(F.array("name"), shortened))).alias("form"))
    left, right = (forms.select("bdate", "form", F.col("name").alias(f"name_{s}"), F.col("first").alias(s))
                   for s in ("a", "b"))
    near = (left.join(right, ["bdate", "form"])
            .filter((F.col("name_a") < F.col("name_b")) & (F.levenshtein("name_a", "name_b") <= 1)).select("a", "b"))
    found = components(alike.unionByName(near))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    return found.join(sizes, "component").select(F.col("id").alias("customer"), F.col("component").alias("person"),
                                                 "members")
