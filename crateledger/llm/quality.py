"""Text quality from a sparse ensemble of rules over text statistics.

A small forest is grown on statistics of labelled documents. Every path from a
root to a node is a rule: a few statistics within limits. A logistic model with
a lasso penalty keeps the few rules that matter, and these become one Spark
column expression, so scoring runs inside the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crateledger.llm.labels import TRAINING_ROWS, held_out, training_texts
from crateledger.llm.storage import stored

TREES = 12
DEPTH = 3
PENALTY = 0.001
# (statistic, is above the limit, limit)
Condition = tuple[str, bool, float]
Rule = tuple[Condition, ...]


def statistics(text: Column) -> dict[str, Column]:
    """Shares and means over the whole text; all 0 for a null or empty text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))

    def kept(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    return {
        "symbols": share(kept(r"[\p{L}\p{M}\p{N}\s.,'’]+"), F.length(text)),
        "capitals": share(kept(r"\P{Lu}+"), F.length(text)),
        "digits": share(kept(r"[^0-9]+"), F.length(text)),
        "distinct_words": share(F.size(F.array_distinct(words)), F.size(words)),
        "repeated_next": share(
            F.size(F.filter(F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("b")),
                            lambda p: p["a"] == p["b"])), F.size(words)),
        "word_length": share(F.length(text), F.size(words) + 1),
        "words": F.log1p(F.size(words).cast("double")),
    }


def _paths(node, names: list[str], path: Rule = ()) -> set[Rule]:
    """Every path below ``node`` as a rule."""
    if node.getClass().getSimpleName() == "LeafNode":
        return set()
    name, limit = names[node.split().featureIndex()], float(node.split().threshold())
    rules = set()
    for above, child in ((False, node.leftChild()), (True, node.rightChild())):
        rule = (*path, (name, above, limit))
        rules |= {rule} | _paths(child, names, rule)
    return rules


def holds(rule: Rule) -> Column:
    """1.0 where all conditions of ``rule`` hold, else 0.0."""
    met = [F.col(name) > limit if above else F.col(name) <= limit for name, above, limit in rule]
    return reduce(lambda a, b: a & b, met).cast("double")


def learn_rules(training: DataFrame) -> tuple[float, list[tuple[float, Rule]]]:
    """The intercept and the rules with a weight, from stored statistics and ``label``.

    With labels of one class only, there are no rules and the intercept says
    which; without labels it is 0.
    """
    seen = sorted(row["label"] for row in training.select("label").distinct().collect())
    if len(seen) < 2:
        return (5.0 if seen[0] else -5.0) if seen else 0.0, []
    names = [c for c in training.columns if c != "label"]
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=5, featureSubsetStrategy="onethird").fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(training))
    rules = sorted(set().union(*[_paths(tree._call_java("rootNode"), names) for tree in forest.trees]))
    if not rules:
        return 0.0, []
    matched = stored(VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(
        training.select("label", *[holds(r).alias(f"r{i}") for i, r in enumerate(rules)])).select("label", "features"), "rules")
    model = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, maxIter=60, standardization=False).fit(matched)
    weights = zip(model.coefficients.toArray().tolist(), rules)
    return float(model.intercept), [(w, rule) for w, rule in weights if w]


def score_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with ``quality`` from 0 to 1.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good texts. Null and empty
    texts are scored like any other, with all statistics 0. An input column
    ``quality`` is replaced.
    """
    sample = training_texts(docs, labels, "quality", rows)
    names = list(statistics(F.col("text")))
    training = stored(sample.select("label", *[c.alias(n) for n, c in statistics(F.col("text")).items()]), "statistics")
    intercept, rules = learn_rules(training.select("label", *names))
    measured = docs.withColumn("_stats", F.struct(*[c.alias(n) for n, c in statistics(F.col("text")).items()]))
    total = F.lit(intercept)
    for weight, rule in rules:
        total = total + F.lit(weight) * holds(tuple((f"_stats.{name}", above, limit) for name, above, limit in rule))
    return measured.withColumn("quality", 1 / (1 + F.exp(-total))).drop("_stats")


def predictions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document."""
    return score_quality(docs.select("doc_id", "text"), labels).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"))
