"""One identity for all spellings of a person's name."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.tokens import distinct_tokens


def folded_name(name: str) -> str:
    """The name composed, in lower case and with single spaces; equal for all spellings of a person."""
    return re.sub(" +", " ", unicodedata.normalize("NFC", name).lower())


def person_identities(cleaned: DataFrame) -> DataFrame:
    """Every spelling of a director or actor with the person's most used spelling and film counts.

    Spark has no function for Unicode composition, so names are folded in
    Arrow batches, film by film.  A film marks the first spelling of each person
    it names; adding up these marks counts a person's films without a distinct.
    """
    @F.pandas_udf("array<string>")
    def fold(names: pd.Series) -> pd.Series:
        return names.map(lambda film: [folded_name(n) for n in film])

    people = cleaned.select(F.array_distinct(F.concat(
        distinct_tokens("director_raw"), distinct_tokens("actors_raw"))).alias("names"))
    marked = people.withColumn("persons", fold("names")).select(F.inline(F.transform("names", lambda name, i: F.struct(
        name.alias("spelling"), F.get("persons", i).alias("person"),
        (F.array_position("persons", F.get("persons", i)) == i + 1).alias("first")))))
    spellings = marked.groupBy("person", "spelling").agg(F.count("*").alias("films"), F.count_if("first").alias("firsts"))
    person = Window.partitionBy("person")
    return spellings.select(
        "spelling", F.first("spelling").over(person.orderBy(F.desc("films"), "spelling")).alias("canonical_name"),
        "films", F.sum("firsts").over(person).alias("person_films"))
