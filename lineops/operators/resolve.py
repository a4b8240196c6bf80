"""Resolving informal names of employees, tasks and departments to IDs.

Text is normalized the same way on both sides: Unicode NFKC and case folding
(a small Arrow-batched pandas function, since Spark has no NFKC), then, in
Spark expressions, every character that is not a letter or digit becomes a
space, filler words are dropped and spaces collapse.

``resolve_aliases`` is an exact equi-join of normalized texts.
``resolve_entities`` scores names by Jaccard similarity of character trigram
sets. It never compares every mention with every name: a pair can reach the
0.3 threshold only if the two sets share one of their rarest grams (the
prefix-filtering bound of set-similarity joins), so candidate pairs come from
an equi-join on those prefix grams and are then scored exactly from all grams.
Equal texts are scored once, whoever bears the name. The normalized names and
mentions are checkpointed once, so the Python normalization runs a single time
per text although several branches use it.
"""

from __future__ import annotations

import math
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineops.session import checkpoint_root

# Filler words dropped from names before matching.
STOP_WORDS = ["the", "a", "an", "task", "step", "team", "department", "dept"]

# Fixed aliases: normalized text, entity kind, entity ID.
ALIASES = [("qc", "department", "FQC")]

MIN_SCORE = 0.3
# Scores at which closer names are looked for first.
CLOSE_SCORES = [0.75, 0.5]


@F.pandas_udf(T.StringType())
def nfkc_casefold(s: pd.Series) -> pd.Series:
    """Unicode NFKC normalization followed by case folding."""
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFKC", x).casefold())


def normalize_text(c: Column) -> Column:
    """Normalized form of a name or mention; '' when nothing is left."""
    spaced = F.regexp_replace(nfkc_casefold(c), r"[^\p{L}\p{N}]+", " ")
    words = F.filter(F.split(F.trim(spaced), " "), lambda w: (w != "") & ~w.isin(*STOP_WORDS))
    return F.coalesce(F.array_join(words, " "), F.lit(""))


def known_names(task_type: DataFrame, department: DataFrame, spark_aliases: DataFrame | None = None) -> DataFrame:
    """``entity_kind, entity_id, name`` for tasks (ID, description) and departments (ID, description, aliases)."""
    parts = [
        task_type.select(F.lit("task").alias("entity_kind"), F.col("task_id").alias("entity_id"), F.col("task_id").alias("name")),
        task_type.select(F.lit("task").alias("entity_kind"), F.col("task_id").alias("entity_id"), F.col("description").alias("name")),
        department.select(F.lit("department").alias("entity_kind"), F.col("dept_id").alias("entity_id"), F.col("dept_id").alias("name")),
        department.select(F.lit("department").alias("entity_kind"), F.col("dept_id").alias("entity_id"), F.col("description").alias("name")),
    ]
    for text, kind, eid in ALIASES:
        parts.append(
            department.where(F.col("dept_id") == eid).select(
                F.lit(kind).alias("entity_kind"), F.col("dept_id").alias("entity_id"), F.lit(text).alias("name"))
        )
    if spark_aliases is not None:
        parts.append(spark_aliases.select("entity_kind", "entity_id", "name"))
    return reduce(DataFrame.unionByName, parts).where(F.col("entity_id").isNotNull() & F.col("name").isNotNull())


def _kind_allowed(entity_type: Column, kind: Column) -> Column:
    return entity_type.isNull() | (entity_type == kind)


def _status(mentions: DataFrame, matches: DataFrame, extra: list[str]) -> DataFrame:
    """One row per mention: matched (one entity), ambiguous (several, entity NULL) or unmatched."""
    per = matches.groupBy("mention_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct("entity_kind", "entity_id", *extra)).alias("_one"),
    )
    out = mentions.select("mention_id").join(per, "mention_id", "left")
    one = F.col("_n") == 1
    return out.select(
        "mention_id",
        F.when(one, "matched").when(F.col("_n") > 1, "ambiguous").otherwise("unmatched").alias("status"),
        F.when(one, F.col("_one.entity_kind")).alias("entity_kind"),
        F.when(one, F.col("_one.entity_id")).alias("entity_id"),
    )


def resolve_aliases(mentions: DataFrame, task_type: DataFrame, department: DataFrame) -> DataFrame:
    """Map each mention to a task or department ID by exact match of normalized text."""
    names = known_names(task_type, department).select("entity_kind", "entity_id", normalize_text(F.col("name")).alias("norm"))
    names = names.where(F.col("norm") != "").distinct()
    m = mentions.select("mention_id", "entity_type", normalize_text(F.col("text")).alias("norm"))
    matches = (
        m.where(F.col("norm") != "")
        .join(names, "norm", "inner")
        .where(_kind_allowed(F.col("entity_type"), F.col("entity_kind")))
        .select("mention_id", "entity_kind", "entity_id")
        .distinct()
    )
    return _status(mentions, matches, [])


def candidate_names(employee: DataFrame, task_type: DataFrame, department: DataFrame) -> DataFrame:
    """``entity_kind, entity_id, name`` for employees (full name, first, last, e-mail, ID), tasks and departments."""
    e = employee.where(F.col("employee_id").isNotNull())
    emp = [
        e.select(F.col("employee_id").alias("entity_id"), F.concat_ws(" ", "first_name", "last_name").alias("name")),
        e.select(F.col("employee_id").alias("entity_id"), F.col("first_name").alias("name")),
        e.select(F.col("employee_id").alias("entity_id"), F.col("last_name").alias("name")),
        e.select(F.col("employee_id").alias("entity_id"), F.col("email").alias("name")),
        e.select(F.col("employee_id").alias("entity_id"), F.col("employee_id").alias("name")),
    ]
    emp_names = reduce(DataFrame.unionByName, emp).select(F.lit("employee").alias("entity_kind"), "entity_id", "name")
    return emp_names.unionByName(known_names(task_type, department)).where(F.col("name").isNotNull()).distinct()


def description_words(task_type: DataFrame, department: DataFrame) -> DataFrame:
    """``entity_kind, entity_id, norm``: each word of the descriptions of tasks and departments, but for "and"."""
    described = task_type.select(F.lit("task").alias("entity_kind"), F.col("task_id").alias("entity_id"), "description").unionByName(
        department.select(F.lit("department").alias("entity_kind"), F.col("dept_id").alias("entity_id"), "description"))
    words = F.explode(F.split(normalize_text(F.col("description")), " ")).alias("norm")
    return described.where(F.col("entity_id").isNotNull()).select("entity_kind", "entity_id", words).where(F.col("norm") != "and")


def trigrams(norm: Column) -> Column:
    """Distinct 3-character substrings of a normalized text; a shorter non-empty text is its own gram."""
    n = F.char_length(norm)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))), lambda i: F.substring(norm, i, 3))
    return F.when(n >= 3, F.array_distinct(grams)).when(n > 0, F.array(norm)).otherwise(F.array().cast("array<string>"))


def _gram_sets(texts: DataFrame, freq: DataFrame) -> DataFrame:
    """``norm, grams``: the grams of each text, rarest first by (frequency, gram)."""
    ranked = texts.select("norm", F.explode(trigrams(F.col("norm"))).alias("gram")).join(freq, "gram")
    grams = F.sort_array(F.collect_list(F.struct("freq", "gram")))
    return ranked.groupBy("norm").agg(grams.alias("_g")).select("norm", F.col("_g.gram").alias("grams"))


def _similar(mentions: DataFrame, names: DataFrame, threshold: float, parts: int) -> DataFrame:
    """``text_id, entity_kind, norm, score`` of all texts and names that reach ``threshold``.

    Both sides are ``_gram_sets``. A pair is compared once, at the rarest gram that the two prefixes share.
    """
    size = F.size("grams")
    prefix = F.slice("grams", 1, size - F.ceil(size * F.lit(threshold)).cast("int") + 1)
    # Few bytes make many pairs here, so the number of partitions does not follow the size of the shuffle.
    side = lambda df: df.withColumn("prefix", prefix).withColumn("gram", F.explode("prefix")).repartition(parts, "gram")
    m = side(mentions).select("gram", "entity_type", "text_id", F.col("grams").alias("a"), F.col("prefix").alias("pa"))
    n = side(names).select("gram", "entity_kind", "norm", F.col("grams").alias("b"), F.col("prefix").alias("pb"))
    fits = (F.size("a") >= F.size("b") * F.lit(threshold)) & (F.size("b") >= F.size("a") * F.lit(threshold))
    pairs = m.join(n, (m["gram"] == n["gram"]) & _kind_allowed(F.col("entity_type"), F.col("entity_kind")) & fits).where(
        F.get(F.array_intersect("pa", "pb"), 0) == m["gram"])
    shared = F.size(F.array_intersect("a", "b"))
    return pairs.select("text_id", "entity_kind", "norm", (shared / (F.size("a") + F.size("b") - shared)).alias("score")).where(F.col("score") >= F.lit(threshold))


def resolve_entities(mentions: DataFrame, employee: DataFrame, task_type: DataFrame, department: DataFrame,
                     min_score: float = MIN_SCORE) -> DataFrame:
    """Ranked employee, task or department IDs per mention by trigram Jaccard similarity.

    One row per mention and entity reaching the mention's top score when it is
    at least ``min_score``: 'matched' for a single entity, 'ambiguous' for each
    tied one. Otherwise one 'unmatched' row with NULL entity and score.

    Only the top score counts, so the search begins with close names, which
    share one of very few grams, and goes on to more distant ones only for
    the texts that have found none.
    """
    spark = mentions.sparkSession
    checkpoint_root(spark)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    entities = (
        candidate_names(employee, task_type, department)
        .select("entity_kind", "entity_id", normalize_text(F.col("name")).alias("norm"))
        .unionByName(description_words(task_type, department))
        .where(F.col("norm") != "")
        .distinct()
        .checkpoint(eager=True)
    )
    ms = mentions.select("mention_id", "entity_type", normalize_text(F.col("text")).alias("text")).checkpoint(eager=True)
    names = entities.select("entity_kind", "norm").distinct()

    both = names.select("norm").unionByName(ms.where("text != ''").select(F.col("text").alias("norm"))).distinct()
    freq = both.select(F.explode(trigrams(F.col("norm"))).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("freq"))
    sets = _gram_sets(both, freq).checkpoint(eager=True)
    name_sets = names.join(sets, "norm").checkpoint(eager=True)
    texts = ms.select("entity_type", F.col("text").alias("norm")).distinct().join(sets, "norm").withColumn(
        "text_id", F.monotonically_increasing_id()).checkpoint(eager=True)

    found, left = [], texts
    for threshold in [t for t in CLOSE_SCORES if t > min_score] + [min_score]:
        similar = _similar(left, name_sets, threshold, parts).checkpoint(eager=True)
        top = similar.groupBy("text_id").agg(F.max("score").alias("score"))
        found.append(similar.join(top, ["text_id", "score"], "left_semi"))
        left = left.join(top, "text_id", "left_anti")
    hits = reduce(DataFrame.unionByName, found).join(entities, ["entity_kind", "norm"]).select(
        "text_id", "entity_kind", "entity_id", "score").distinct().checkpoint(eager=True)
    ties = hits.groupBy("text_id").agg(F.count(F.lit(1)).alias("ties"))
    of = texts.select("text_id", F.col("norm").alias("text"), F.col("entity_type").alias("type")).join(ties, "text_id")
    same = (ms["text"] == of["text"]) & ms["entity_type"].eqNullSafe(of["type"])
    status = F.when(F.col("ties") == 1, "matched").when(F.col("ties") > 1, "ambiguous").otherwise("unmatched")
    return ms.join(of, same, "left").select("mention_id", "text_id", status.alias("status")).join(hits, "text_id", "left").select(
        "mention_id", "status", "entity_kind", "entity_id", "score")


def prefix_length(size: int, threshold: float = MIN_SCORE) -> int:
    """Number of rarest grams a set of ``size`` grams must share with a partner to reach ``threshold``."""
    return size - math.ceil(size * threshold) + 1
