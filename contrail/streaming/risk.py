"""The chance that a flight arrives late, learned from history and given to each live flight as its message comes in.

The model is a logistic regression on carrier, both airports, month and weekday: all that is known before departure.
Codes are compared without case and outer white space, and values that history lacks add nothing to the score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.parsing import canonical_code
from contrail.operators.models import counted
from contrail.streaming.decode import decode_messages
from contrail.streaming.jobs import DEFAULT_TRIGGER, with_trigger

LATE_MINUTES = 15.0
SCORE_SCHEMA = "partition int, offset long, late_risk double, base_risk double, was_late boolean"
_FEATURES = ["risk_carrier", "risk_origin", "risk_dest", "risk_month", "risk_weekday"]


def _with_features(flights: DataFrame) -> DataFrame:
    codes = [F.nullif(canonical_code(c), F.lit("")) for c in ("OP_UNIQUE_CARRIER", "ORIGIN", "DEST")]
    times = [f("FL_DATE").cast("string") for f in (F.month, F.dayofweek)]
    # codes are upper case, so none of them is "none"
    return flights.withColumns({name: F.coalesce(value, F.lit("none")) for name, value in zip(_FEATURES, [*codes, *times], strict=True)})


def was_late() -> Column:
    """Whether a flight that took place arrived late; NULL if that is unknown."""
    return F.when((F.col("CANCELLED") == 0) & F.col("ARR_DELAY").isNotNull(), F.col("ARR_DELAY") > LATE_MINUTES)


def train_risk(flights: DataFrame, path: str, spread: float = 0.1) -> None:
    """Learn from all flights that took place, and store the model below ``path``, which must not exist.

    ``spread`` is how far carriers, airports and times are expected to differ, in log odds.  Effects that
    rest on few flights are drawn towards none accordingly, and the more flights there are, the less.
    """
    known = counted(_with_features(flights).withColumn("label", was_late().cast("double")).where("label IS NOT NULL"), [*_FEATURES, "label"])
    base = known.agg((F.sum(F.col("label") * F.col("n")) / F.nullif(F.sum("n"), F.lit(0))).alias("base_risk"), F.sum("n").alias("n")).first()
    known.sparkSession.createDataFrame([(base.base_risk or 0.0,)], "base_risk double").coalesce(1).write.parquet(f"{path}/base")
    if base.base_risk in (None, 0.0, 1.0):
        return  # nothing to tell apart: every flight has the base risk
    indexes, flags = [f"{c}_index" for c in _FEATURES], [f"{c}_flags" for c in _FEATURES]
    stages = [
        StringIndexer(inputCols=_FEATURES, outputCols=indexes, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexes, outputCols=flags, dropLast=True),
        VectorAssembler(inputCols=flags, outputCol="risk_features"),
        LogisticRegression(
            featuresCol="risk_features", labelCol="label", weightCol="n", regParam=1 / (base.n * spread**2), standardization=False, maxIter=50,
            predictionCol="risk_class", probabilityCol="risk_chances", rawPredictionCol="risk_raw",
        ),
    ]
    Pipeline(stages=stages).fit(known).write().save(f"{path}/model")


def score_risk(flights: DataFrame, path: str) -> DataFrame:
    """``flights``, a batch or a stream, with the stored model's ``late_risk`` and the overall ``base_risk``."""
    base = flights.sparkSession.read.parquet(f"{path}/base").first()
    if not _has_model(flights.sparkSession, path):
        return flights.withColumns({"late_risk": F.lit(base.base_risk), "base_risk": F.lit(base.base_risk)})
    scored = PipelineModel.load(f"{path}/model").transform(_with_features(flights))
    return scored.select(*flights.columns, vector_to_array("risk_chances")[1].alias("late_risk"), F.lit(base.base_risk).alias("base_risk"))


def _has_model(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/model")
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def start_scoring(messages: DataFrame, model: str, location: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Append a row for each message to ``location``, with its position, its risk and, where known, what happened."""
    flights = decode_messages(messages, keep=("partition", "offset"))
    rows = score_risk(flights, model).select("partition", "offset", "late_risk", "base_risk", was_late().alias("was_late"))
    writer = rows.writeStream.format("parquet").option("path", location).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def risk_errors(scores: DataFrame) -> DataFrame:
    """Mean squared error of the risks beside that of the base risk, over flights whose arrival is known."""
    late = F.col("was_late").cast("double")
    return scores.where("was_late IS NOT NULL").agg(
        F.count("*").alias("n_flights"), F.avg((F.col("late_risk") - late) ** 2).alias("error"), F.avg((F.col("base_risk") - late) ** 2).alias("base_error")
    )
