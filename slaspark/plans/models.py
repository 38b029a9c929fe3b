"""Models learned from the SLA report with Spark ML.

* Compliance risk: the chance that a ticket meets its SLA, from what is known
  when it is opened (urgency, group, symptom category, robot attributes, host
  count, FTEs, weekday and month of opening).
* Resolution days: the business days a ticket will take, as the median of
  tickets opened on the same weekday.
* Symptom category: the category a ticket's summary text points to, to fill it
  in where the symptom lacks one.

Tickets opened before the cut-off date train the first two models and later
ones are scored, so the models are judged on the future, as they would be used.
Every model is saved with the scored rows, under the dataset's work folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slaspark.functions.dates import day_of_week
from slaspark.operators.joins import checked_broadcast
from slaspark.plans.report import report_from_tables, scoped_tickets
from slaspark.sources import storage
from slaspark.sources.tables import read_table

CUTOFF = dt.date(2023, 1, 1)
CATEGORICAL = ("urgency", "group", "symptom_category", "assistant_bia", "assistant_advantage", "open_weekday", "open_month")
NUMERIC = ("machine", "ftes_filled", "ftes_missing")


def opening_features(report: DataFrame) -> DataFrame:
    """Columns known when a ticket is opened, with nulls made explicit."""
    return report.select(
        "case_id",
        "assistant_id",
        "open_date",
        "business_days",
        "compliance",
        *[F.coalesce(F.col(c), F.lit("<null>")).alias(c) for c in ("urgency", "group", "symptom_category", "assistant_bia", "assistant_advantage")],
        day_of_week("open_date").cast("string").alias("open_weekday"),
        F.month("open_date").cast("string").alias("open_month"),
        F.col("machine").cast("double").alias("machine"),
        F.coalesce(F.col("ftes"), F.lit(0.0)).alias("ftes_filled"),
        F.col("ftes").isNull().cast("double").alias("ftes_missing"),
    )


def _feature_stages() -> list:
    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    return [indexer, encoder, assembler]


def _split(report: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    feats = storage.stored(opening_features(report), "opening-features")
    return feats.where(F.col("open_date") < F.lit(cutoff)), feats.where(F.col("open_date") >= F.lit(cutoff))


def _save(model: PipelineModel, spark: SparkSession, tables_dir: str, name: str) -> str:
    path = f"{storage.dataset_dir(spark, tables_dir, 'models')}/{name}/v={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    model.write().save(path)
    return path


def fit_compliance_model(train: DataFrame) -> PipelineModel:
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
    return Pipeline(stages=[*_feature_stages(), lr]).fit(train.withColumn("label", F.col("compliance").cast("double")))


def compliance_risk_model(spark: SparkSession, tables_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Train on tickets opened before ``cutoff``, score later ones with the chance to comply."""
    train, score = _split(report_from_tables(spark, tables_dir), cutoff)
    model = fit_compliance_model(train)
    _save(model, spark, tables_dir, "compliance_risk")
    scored = model.transform(score).select(
        "case_id", "assistant_id", vector_to_array("probability")[1].alias("p_comply")
    )
    out = f"{storage.dataset_dir(spark, tables_dir, 'models')}/compliance_risk_scores"
    return spark.read.parquet(storage.publish(scored, out))


def fit_segment_medians(train: DataFrame, segments: tuple[str, ...], target: str) -> DataFrame:
    """The exact lower median of an integer ``target`` per segment, plus the overall median.

    Counts per (segment, value) make a table bounded by segments times distinct
    values; the running count within each segment finds its median without
    sorting the training rows.  The row with null segment values holds the
    overall median, used for segments unseen in training.
    """
    keyed = train.select(*[F.col(c) for c in segments], F.col(target).alias("__y")).where(F.col("__y").isNotNull())
    per_segment = keyed.groupBy(*segments, "__y").agg(F.count(F.lit(1)).alias("__n"))
    overall = per_segment.groupBy("__y").agg(F.sum("__n").alias("__n")).select(
        *[F.lit(None).cast(keyed.schema[c].dataType).alias(c) for c in segments], "__y", "__n"
    )
    counts = per_segment.withColumn("__overall", F.lit(False)).unionByName(overall.withColumn("__overall", F.lit(True)))
    upto = Window.partitionBy("__overall", *segments).orderBy("__y").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("__overall", *segments)
    ranked = counts.withColumn("__cum", F.sum("__n").over(upto)).withColumn("__tot", F.sum("__n").over(whole))
    median = ranked.where(
        (F.col("__cum") * 2 >= F.col("__tot")) & ((F.col("__cum") - F.col("__n")) * 2 < F.col("__tot"))
    )
    return median.select("__overall", *segments, F.col("__y").cast("double").alias("prediction"))


def predict_segment_medians(model: DataFrame, rows: DataFrame, segments: tuple[str, ...]) -> DataFrame:
    per_segment = model.where(~F.col("__overall")).drop("__overall")
    overall = model.where(F.col("__overall")).select(F.col("prediction").alias("__fallback"))
    scored = rows.join(checked_broadcast(per_segment), list(segments), "left")
    scored = scored.withColumn("__k", F.lit(0)).join(F.broadcast(overall.withColumn("__k", F.lit(0))), "__k", "left")
    return scored.withColumn("prediction", F.coalesce("prediction", "__fallback")).drop("__k", "__fallback")


# Segments of the resolution-days model: business days left in the opening week
# drive how many business days a resolution spans.
RESOLUTION_SEGMENTS = ("open_weekday",)


def resolution_days_model(spark: SparkSession, tables_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Train on tickets opened before ``cutoff``, predict business days for later ones.

    The model predicts the median business days of the ticket's segment, which
    minimises the mean absolute error within the segment.
    """
    train, score = _split(report_from_tables(spark, tables_dir), cutoff)
    model = fit_segment_medians(train, RESOLUTION_SEGMENTS, "business_days")
    model_path = storage.publish(model, f"{storage.dataset_dir(spark, tables_dir, 'models')}/resolution_days")
    scored = predict_segment_medians(spark.read.parquet(model_path), score, RESOLUTION_SEGMENTS).select(
        "case_id", "assistant_id", F.col("prediction").alias("predicted_days")
    )
    out = f"{storage.dataset_dir(spark, tables_dir, 'models')}/resolution_days_scores"
    return spark.read.parquet(storage.publish(scored, out))


def held_out(case_id: str = "case_id", seed: int = 17, folds: int = 5):
    """A seeded fifth of the rows, chosen by a hash of the ticket number."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(case_id)), F.lit(folds)) == 0


def fit_category_model(train: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    stages = [
        StringIndexer(inputCol="symptom_category", outputCol="label", handleInvalid="error"),
        RegexTokenizer(inputCol="summary_text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ]
    fitted = Pipeline(stages=stages).fit(train)
    labels = fitted.stages[0].labels
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return PipelineModel(stages=[*fitted.stages, to_text])


SMOOTHING_CHOICES = (1.0, 10.0, 100.0, 1_000.0, 10_000.0, 100_000.0)


def _accuracy(judged: DataFrame) -> float:
    value = judged.agg(F.avg((F.col("predicted_category") == F.col("symptom_category")).cast("double"))).first()[0]
    return float(value or 0.0)


def symptom_category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn the symptom category from summary text and predict it where the symptom has none.

    Held-out accuracy, with the majority-label baseline, is published next to
    the model.
    """
    scoped = scoped_tickets(read_table(spark, tables_dir, "ticket_export"))
    rows = storage.stored(scoped.select("case_id", "symptom_category", F.coalesce("summary", F.lit("")).alias("summary_text")), "summaries")
    labelled = rows.where(F.col("symptom_category").isNotNull())
    train, test = labelled.where(~held_out()), labelled.where(held_out())

    # Smoothing is chosen on a validation fold of the training rows, never on the held-out fifth.
    fit_part, check_part = train.where(~held_out(seed=29)), train.where(held_out(seed=29))
    smoothing = max(SMOOTHING_CHOICES, key=lambda a: _accuracy(fit_category_model(fit_part, a).transform(check_part)))
    evaluation_model = fit_category_model(train, smoothing)
    judged = evaluation_model.transform(test)
    majority = train.groupBy("symptom_category").count().orderBy(F.desc("count"), "symptom_category").first()
    metrics = judged.agg(
        F.avg((F.col("predicted_category") == F.col("symptom_category")).cast("double")).alias("accuracy"),
        F.avg((F.col("symptom_category") == F.lit(majority["symptom_category"] if majority else None)).cast("double")).alias(
            "majority_baseline"
        ),
        F.count(F.lit(1)).alias("held_out_rows"),
    )
    base = f"{storage.dataset_dir(spark, tables_dir, 'models')}/symptom_category"
    storage.publish(metrics, f"{base}/held_out_accuracy")

    model = fit_category_model(labelled, smoothing)
    _save(model, spark, tables_dir, "symptom_category")
    scored = model.transform(rows.where(F.col("symptom_category").isNull())).select("case_id", "predicted_category")
    return spark.read.parquet(storage.publish(scored, f"{base}/scores"))
