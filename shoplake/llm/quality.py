"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents, every path from a root to a
node becomes a rule ("few distinct words and many symbols"), and a logistic
regression with an L1 penalty keeps the rules that help and weighs them.
The result is a plain column expression, which scores any table without
Python.  Only whole texts are scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.frames import WORD, without

# feature -> (lower bound, upper bound): lower < value <= upper
Rule = tuple[tuple[str, float, float], ...]


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text; all are finite, also for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(text, r"[\x20\x09-\x0D]+")
    length = F.greatest(F.length(text), F.lit(1)).cast("double")

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / length

    return {
        "s_length": F.log1p(F.length(text).cast("double")),
        "s_words": F.regexp_count(text, F.lit(WORD)) / length,
        "s_distinct": F.size(F.array_distinct(words)) / F.size(words),
        "s_upper": share(r"\p{Lu}"),
        "s_marks": share(r"[.,;:?]"),
        "s_symbols": share(r"[^\p{L}\p{M}\p{N}\s.,;:?'()-]"),
        "s_digits": share(r"[0-9]"),
        "s_lines": share(r"\n"),
    }


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with a column for each statistic of ``text``.  They are made by
    a generator: a filter on a score is then applied after it, and does not
    repeat the statistics for every rule."""
    columns = statistics(F.col("text"))
    return without(docs, *columns).select(
        "*", F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``score`` compiles them into a column expression."""
    intercept: float
    rules: tuple[tuple[float, Rule], ...]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def holds(rule: Rule) -> Column:
    met = F.lit(True)
    for name, lower, upper in rule:
        if lower != float("-inf"):
            met = met & (F.col(name) > lower)
        if upper != float("inf"):
            met = met & (F.col(name) <= upper)
    return met


def tree_rules(node, names: list[str], bounds: dict[str, tuple[float, float]]) -> set[Rule]:
    """The rules of all nodes below ``node`` of a fitted tree."""
    rules = {tuple((k, *v) for k, v in sorted(bounds.items()))} if bounds else set()
    if node.subtreeDepth() == 0:
        return rules
    name, at = names[node.split().featureIndex()], node.split().threshold()
    lower, upper = bounds.get(name, (float("-inf"), float("inf")))
    return (rules | tree_rules(node.leftChild(), names, bounds | {name: (lower, min(upper, at))})
            | tree_rules(node.rightChild(), names, bounds | {name: (max(lower, at), upper)}))


def fit(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002,
        seed: int = 3) -> RuleModel:
    """Fit a model to the columns ``text`` and ``label`` (0 or 1; rows with a
    null label are left out).  Without examples of both classes, the model
    gives every text the share of label 1, or 0.5 without any label."""
    names = list(statistics(F.col("text")))
    rows = with_statistics(labelled.where("label is not null")
                           .select(F.col("label").cast("double").alias("label"), "text")).drop("text").persist()
    try:
        share = rows.agg(F.avg("label")).first()[0]
        if share is None or share in (0.0, 1.0):
            odds = {None: 0.0, 0.0: -20.0, 1.0: 20.0}[share]
            return RuleModel(odds, ())
        points = rows.select("label", array_to_vector(F.array(*names)).alias("features"))
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed,
                                        featureSubsetStrategy="onethird").fit(points)
        rules = sorted(set().union(*(tree_rules(t._call_java("rootNode"), names, {}) for t in forest.trees)))
        met = F.array(*[holds(r).cast("double") for r in rules])
        model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(
            rows.select("label", array_to_vector(met).alias("features")))
        weights = zip(model.coefficients.toArray().tolist(), rules)
        return RuleModel(float(model.intercept), tuple((w, r) for w, r in weights if w))
    finally:
        rows.unpersist()


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Up to ``limit`` labelled texts, chosen by a hash of ``doc_id``, from
    ``labels`` with the columns ``doc_id`` and ``label``.  Only the ids are
    sorted, and only the chosen texts are read further."""
    chosen = (labels.where("label is not null and doc_id is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def score(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``docs`` with the column ``score``, the estimated chance of label 1."""
    return (with_statistics(without(docs, "score")).withColumn("score", model.score())
            .drop(*statistics(F.col("text"))))
