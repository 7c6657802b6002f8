"""Visit scoring models: bounce and purchase propensity.

One example per visit, with categorical features from the visit's rows (the
least value when versions differ) and the hour of its start.  Visits whose ID
ends in 0 or 1 are held out and never used for training; every visit is
scored.  Training is Spark ML logistic regression over one-hot features, so
it runs distributed like the rest of the job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblogs.plans.common import base_table, inputs_of

CATEGORICAL = ["lastTrafficSource", "deviceCategory", "browser", "regionCountry", "isNewUser", "hour"]


def visit_features(base: DataFrame, label: F.Column, label_known: F.Column | None = None) -> DataFrame:
    """One row per visit: ``visitID, held_out, label`` and the categorical features as text."""
    feats = [F.min(c).cast("string").alias(c) for c in CATEGORICAL if c != "hour"]
    per_visit = base.groupBy("visitID").agg(
        *feats, F.min(F.hour("dateTime")).cast("string").alias("hour"), label.alias("label"),
        *([label_known.alias("known")] if label_known is not None else []),
    )
    if label_known is not None:
        per_visit = per_visit.where(F.col("known")).drop("known")
    return per_visit.withColumn("held_out", F.col("visitID").rlike("[01]$"))


def fit_and_score(examples: DataFrame) -> DataFrame:
    """Train on visits not held out and score every visit with the probability of label 1."""
    # Fitting reads the examples once per indexer and per optimizer round.
    filled = examples.fillna("(none)", subset=CATEGORICAL).checkpoint()
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label_d", regParam=0.01, maxIter=50)
    train = filled.where(~F.col("held_out")).withColumn("label_d", F.col("label").cast("double"))
    model = Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(train)
    scored = model.transform(filled.withColumn("label_d", F.col("label").cast("double")))
    return scored.select(
        "visitID", "held_out", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("score"),
    )


def bounce_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a visit bounces, from source, device, region, novelty and hour."""
    cols = [c for c in CATEGORICAL if c != "hour"] + ["dateTime", "bounce"]
    base = base_table(inputs_of(spark, folder), "visits", cols)
    examples = visit_features(
        base, (F.max("bounce") == 1).cast("int"), F.max("bounce").isNotNull()
    )
    return fit_and_score(examples)


def purchase_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a visit ends in a purchase, from source, device, region, novelty and hour."""
    cols = [c for c in CATEGORICAL if c != "hour"] + ["dateTime", "purchaseID"]
    base = base_table(inputs_of(spark, folder), "visits", cols, {"purchaseID": "quoted"})
    bought = F.max(F.coalesce(F.exists("purchaseID", lambda x: x != ""), F.lit(False))).cast("int")
    return fit_and_score(visit_features(base, bought))
