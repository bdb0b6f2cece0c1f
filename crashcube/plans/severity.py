"""How severe an accident is likely to be, learned from earlier ones.

A multinomial logistic regression over the time and place of the start, the road features and the
weather nearest to it.  Flags, hours, weekdays and conditions are categories, of which values not seen
in learning form one more; missing numbers count as 0 and are marked as missing.  A lasso penalty that
shrinks with the number of accidents keeps chance patterns out.  The fitted model is stored and scores
later reports.  Every severity keeps a small probability, so nothing is held impossible.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcube.plans.model import Warehouse
from crashcube.plans.weather import nearest_weather
from crashcube.schemas import ACCIDENT_FILE_SCHEMA
from crashcube.session import run_dir

SEVERITIES = (1, 2, 3, 4)
LEARN_BEFORE = "2020-06-01 00:00:00"
FLAGS = tuple(f.name for f in ACCIDENT_FILE_SCHEMA.fields if f.dataType.simpleString() == "boolean")
CATEGORIES = (*FLAGS, "condition", "hour", "weekday")
NUMBERS = ("start_lat", "start_lng", "temperature", "visibility")
#: Probability that every severity has at least.
FLOOR = 1e-4


def with_features(rows: DataFrame) -> DataFrame:
    """Rows with matched weather and the model's inputs added."""
    usable = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) <= 1000)
    source = {c: F.col(c) for c in (*FLAGS, "condition")} | {"hour": F.hour("start_time"), "weekday": F.dayofweek("start_time")}
    return rows.withColumns({f"__{c}": F.coalesce(F.concat(F.lit("="), source[c].cast("string")), F.lit("missing")) for c in CATEGORIES}
                            | {f"__{c}": F.when(usable(c), F.col(c)).otherwise(0.0) for c in NUMBERS}
                            | {f"__no_{c}": (~usable(c)).cast("double") for c in NUMBERS})


def learn(rows: DataFrame, folder: str) -> None:
    """Fit the model on the rows with a severity of 1 to 4 and store it in a new folder."""
    known = with_features(rows.where(F.col("severity").isin(*SEVERITIES))).withColumn("__label", F.col("severity").cast("double")).persist()
    try:
        if not (count := known.count()):
            raise ValueError("no accidents of known severity to learn from")
        indexed, coded = [f"__at_{c}" for c in CATEGORIES], [f"__is_{c}" for c in CATEGORIES]
        Pipeline(stages=[
            StringIndexer(inputCols=[f"__{c}" for c in CATEGORIES], outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=coded, dropLast=False, handleInvalid="keep"),
            VectorAssembler(inputCols=[*coded, *[f"__{c}" for c in NUMBERS], *[f"__no_{c}" for c in NUMBERS]], outputCol="__inputs"),
            LogisticRegression(featuresCol="__inputs", labelCol="__label", probabilityCol="__probability", rawPredictionCol="__raw",
                               predictionCol="__prediction", family="multinomial", elasticNetParam=1.0, regParam=min(0.05, 0.8 / count**0.5), maxIter=60),
        ]).fit(known).write().save(folder)
    finally:
        known.unpersist()


def predict(rows: DataFrame, folder: str) -> DataFrame:
    """id, start_time, severity, the probabilities p1 to p4 and the likeliest severity of every row."""
    scored = PipelineModel.load(folder).transform(with_features(rows)).withColumn("__probability", vector_to_array("__probability"))
    share = [F.coalesce(F.get("__probability", F.lit(s)), F.lit(0.0)) for s in SEVERITIES]
    total = sum(share, F.lit(0.0))
    each = scored.select("id", "start_time", "severity", *[((1 - 4 * FLOOR) * p / total + FLOOR).alias(f"p{s}") for s, p in zip(SEVERITIES, share)])
    best, likeliest = F.greatest(*[F.col(f"p{s}") for s in SEVERITIES]), F.lit(SEVERITIES[-1])
    for s in reversed(SEVERITIES[:-1]):
        likeliest = F.when(F.col(f"p{s}") == best, s).otherwise(likeliest)
    return each.withColumn("predicted", likeliest.cast("int"))


def predictions(reports: DataFrame, observations: DataFrame, folder: str, learn_before: str = LEARN_BEFORE) -> DataFrame:
    """Learn from the reports that start before a time and score all that start then or later."""
    columns = ["id", "start_time", "severity", "airport_code", "start_lat", "start_lng", *FLAGS]
    rows = nearest_weather(reports.where(F.col("start_time").isNotNull()).select(*columns), observations)
    border = F.to_timestamp(F.lit(learn_before))
    learn(rows.where(F.col("start_time") < border), folder)
    return predict(rows.where(F.col("start_time") >= border), folder)


def predict_accident_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = Warehouse.from_tables(spark, base_dir)
    return predictions(wh.accident_reports, wh.observations, run_dir(spark, "severity-model"))
