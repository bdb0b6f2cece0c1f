"""A quality classifier made of a few readable rules.

Shallow decision trees are grown over statistics of the texts. Every path from a root to a node is
a rule, a conjunction of conditions such as `symbols > 0.02 AND words <= 310`. A logistic regression
with a lasso penalty then weighs the rules, and most weights become 0. What is left is compiled into
one Spark column expression, so scoring runs no Python and the model can be printed and reviewed.

Null and empty texts have all statistics 0 and are scored by the rules that hold there. Where the labels
can't tell texts apart (there are none, or of one class only, or all statistics agree), every text gets the
share of good ones among the labelled, and 0 without any.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from math import exp, log
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts that the model is fitted on, about; more are sampled down.
SAMPLE_ROWS = 12_000
TREES, DEPTH, LASSO = 12, 3, 0.001


def _count(text: Column, pattern: str) -> Column:
    """How many characters of the class `pattern` a text holds."""
    return F.length(F.regexp_replace(text, f"[^{pattern}]+", ""))


def statistics(text: Column) -> dict[str, Column]:
    """The statistics rules speak of, by name; each is computed from the whole text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    size = F.greatest(F.length(text), F.lit(1))
    count = F.greatest(F.size(words), F.lit(1))
    return {
        "characters": F.length(text),
        "words": F.size(words),
        "word_length": F.length(text) / count,
        "distinct_words": F.size(F.array_distinct(words)) / count,
        "capitals": _count(text, r"\p{Lu}") / size,
        "symbols": _count(text, r"#$%&*<>{}\\\[\]=+~^_@") / size,
        "bars": _count(text, "|") / count,
        "digits": _count(text, "0-9") / size,
        "exclamations": _count(text, "!?") / size,
        "stops": _count(text, ".,;:") / count,
        "lines": _count(text, r"\n") / count,
    }


#: (statistic, threshold, whether the value lies above it)
Condition = tuple[str, float, bool]


@dataclass(frozen=True)
class RuleModel:
    rules: tuple[tuple[tuple[Condition, ...], float], ...]
    intercept: float

    def score(self, values: dict[str, Column]) -> Column:
        """The probability of good quality as a column expression over the statistics."""
        if not self.rules:
            return F.lit(1 / (1 + exp(-self.intercept)))
        margin = reduce(add, [F.when(_holds(rule, values), weight).otherwise(0.0) for rule, weight in self.rules],
                        F.lit(self.intercept))
        return 1 / (1 + F.exp(-margin))

    def __str__(self) -> str:
        lines = [f"{weight:+.3f}  if " + " and ".join(f"{n} {'>' if above else '<='} {limit:g}" for n, limit, above in rule)
                 for rule, weight in sorted(self.rules, key=lambda r: -abs(r[1]))]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def _holds(rule: tuple[Condition, ...], values: dict[str, Column]) -> Column:
    return reduce(and_, [values[name] > limit if above else values[name] <= limit for name, limit, above in rule])


def paths(tree: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """Every path from the root of a tree to one of its nodes, from the tree's printed form."""
    found, path = set(), []
    for line in tree.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            path = [x for x in path if x[0] < depth] + [(depth, (names[int(m[2])], float(m[4]), m[3] == ">"))]
            found.add(_shortened([condition for _, condition in path]))
    return found


def _shortened(path: list[Condition]) -> tuple[Condition, ...]:
    """A path with only the tightest limit on each side of each statistic."""
    tightest: dict[tuple[str, bool], float] = {}
    for name, limit, above in path:
        now = tightest.get((name, above), limit)
        tightest[name, above] = max(now, limit) if above else min(now, limit)
    return tuple(sorted((name, limit, above) for (name, above), limit in tightest.items()))


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> RuleModel:
    """Fit on `documents` (doc_id, text) that `labels` (doc_id, label 0 or 1) marks."""
    labels = labels.where(F.col("label").isin(0, 1))
    share = min(1.0, sample_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).select(
        "doc_id", F.col("label").cast("double").alias("label"))
    names = list(statistics(F.lit("")))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most about `sample_rows` rows
    rows = rows.select("label", *[c.cast("double").alias(n) for n, c in statistics(F.col("text")).items()])
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows).repartition(4).persist()
    try:
        good, texts = rows.agg(F.sum("label"), F.count("*")).first()
        if not 0 < (good or 0) < texts:
            return RuleModel((), 700.0 if good else -700.0)  # 1 or 0 as a probability
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=7,
                                        minInstancesPerNode=5).fit(rows)
        rules = sorted(set().union(*[paths(tree.toDebugString, names) for tree in forest.trees]))
        if not rules:
            return RuleModel((), log(good / (texts - good)))
        values = {n: F.col(n) for n in names}
        held = [_holds(rule, values).cast("double").alias(f"rule{i}") for i, rule in enumerate(rules)]
        table = VectorAssembler(inputCols=[f"rule{i}" for i in range(len(rules))], outputCol="rules").transform(
            rows.select("label", *held))
        lasso = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=LASSO, standardization=False,
                                   maxIter=40).fit(table.select("label", "rules"))
    finally:
        rows.unpersist()
    weighed = tuple((rule, float(w)) for rule, w in zip(rules, lasso.coefficients.toArray()) if w)
    return RuleModel(weighed, float(lasso.intercept))


def with_scores(documents: DataFrame, model: RuleModel, column: str = "score") -> DataFrame:
    """The documents with the probability of good quality added."""
    names = [f"__{n}" for n in statistics(F.lit(""))]
    used = {name for rule, _ in model.rules for name, _, _ in rule}
    stats = {f"__{n}": c for n, c in statistics(F.col("text")).items() if n in used}
    values = {n.removeprefix("__"): F.col(n) for n in stats}
    return documents.withColumns(stats).withColumn(column, model.score(values)).drop(*names)
