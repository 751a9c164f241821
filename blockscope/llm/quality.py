"""Document quality by a sparse ensemble of readable rules.

Shallow random trees over simple text statistics are cut into their paths; each path is a rule such as
``upper_share > 0.3 AND words > 12``.  A logistic regression with an L1 penalty weights the rules and drops most of
them, and the rest is compiled into one Spark column expression, so scoring needs no model server and no Python.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscope.llm.common import documents, remainder_of_id, stored

TREES, DEPTH, PENALTY = 20, 3, 0.0005
STATISTICS = [
    "chars", "words", "word_chars", "distinct_words", "distinct_lines", "line_words",
    "upper_share", "symbol_share", "digit_share", "stop_share",
]
Condition = tuple[str, bool, float]


def statistics_of(docs: DataFrame, *others: str) -> DataFrame:
    """doc_id, the columns ``others`` and the STATISTICS of each whole text; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select(
        "doc_id", *others, F.char_length(text).cast("double").alias("chars"),
        F.split(F.trim(text), r"[ \n]+").alias("word_list"), F.split(text, "\n").alias("line_list"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("upper"), F.regexp_count(text, F.lit("[0-9]")).alias("digits"),
        F.regexp_count(text, F.lit(r"[!#$%&*<>=@^_|~\\{}/+]")).alias("symbols"),
        F.regexp_count(text, F.lit("[.,;:?]")).alias("stops"),
    )
    words, lines = F.size("word_list").cast("double"), F.size("line_list").cast("double")
    size = F.greatest("chars", F.lit(1.0))
    return counted.select(
        "doc_id", *others, "chars", words.alias("words"), (F.col("chars") / words).alias("word_chars"),
        (F.size(F.array_distinct("word_list")) / words).alias("distinct_words"),
        (F.size(F.array_distinct("line_list")) / lines).alias("distinct_lines"), (words / lines).alias("line_words"),
        (F.col("upper") / size).alias("upper_share"), (F.col("symbols") / size).alias("symbol_share"),
        (F.col("digits") / size).alias("digit_share"), (F.col("stops") / words).alias("stop_share"),
    )


def tree_rules(description: str) -> set[tuple[Condition, ...]]:
    """Every path from a root in a tree model's printed form, as a conjunction of conditions."""
    rules: set[tuple[Condition, ...]] = set()
    path: dict[int, Condition] = {}
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)", line):
            depth = len(found[1])
            path = {k: v for k, v in path.items() if k < depth} | {depth: (STATISTICS[int(found[2])], found[3] == ">", float(found[4]))}
            rules.add(tuple(sorted(path.values())))
    return rules


def holds(rule: tuple[Condition, ...]) -> Column:
    every = F.lit(True)
    for name, above, bound in rule:
        every = every & (F.col(name) > bound if above else F.col(name) <= bound)
    return every


def fit_rules(training: DataFrame, seed: int = 7) -> tuple[float, dict[tuple[Condition, ...], float]]:
    """Intercept and weight of each rule that survives the L1 penalty, from STATISTICS and ``label`` (0 or 1).

    With fewer than two labels there is nothing to tell apart: no rules, and the intercept follows the label's share.
    """
    counts = {row["label"]: row["n"] for row in training.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return math.log((counts.get(1.0, 0) + 1) / (counts.get(0.0, 0) + 1)), {}
    vectors = training.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, subsamplingRate=0.7, seed=seed).fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString))
    if not rules:
        return math.log((counts[1.0] + 1) / (counts[0.0] + 1)), {}
    features = array_to_vector(F.array(*[holds(rule).cast("double") for rule in rules])).alias("features")
    model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60).fit(training.select("label", features))
    weights = {rule: float(w) for rule, w in zip(rules, model.coefficients, strict=True) if w}
    return float(model.intercept), weights


def rule_score(intercept: float, weights: dict[tuple[Condition, ...], float]) -> Column:
    """The ensemble as one column expression over STATISTICS: the chance of label 1."""
    total = F.lit(intercept)
    for rule, weight in weights.items():
        total = total + F.when(holds(rule), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def _held_out() -> Column:
    return F.coalesce(remainder_of_id(F.col("doc_id"), 3) == 1, F.lit(False))


def learnt_score(facts: DataFrame, labels: DataFrame) -> Column:
    """The score of rows with STATISTICS, learnt from those of ``facts`` that have a label and aren't held out."""
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
    known = known.where("low = high").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("low").cast("double").alias("label"))
    training = stored(facts.where(~_held_out()).join(known, "doc_id").select("label", *STATISTICS), "labelled-statistics")
    return rule_score(*fit_rules(training))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every row of ``docs`` (doc_id, text), learnt from ``labels`` (doc_id, quality 0 or 1).

    Documents with crc32(doc_id) mod 3 = 1 are held out from learning.  Returns doc_id, held_out, score and predicted
    (1 from a score of 0.5).  Null and empty texts are scored by their statistics like all others; labels that are null,
    or contradict each other for a document, teach nothing.  An empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    facts = stored(statistics_of(rows), "text-statistics")
    scored = facts.select("doc_id", _held_out().alias("held_out"), learnt_score(facts, labels).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted to be of low quality, with all columns.

    Each row is judged by its own text as it is read, also where rows share a doc_id or have none; no copy is made.
    """
    score = learnt_score(statistics_of(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")), labels)
    facts = statistics_of(docs.select("doc_id", "text", F.struct(*docs.columns).alias("document")), "document")
    judged = facts.select("document", F.inline(F.array(F.struct(*STATISTICS))))  # else each rule would count them anew
    return judged.where(score >= 0.5).select("document.*")


def score_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents of a folder, learnt from its labels."""
    return score_quality(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
