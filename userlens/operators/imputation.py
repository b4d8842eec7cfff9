"""Predicting a missing nationality code from the rest of a profile.

A multinomial Naive Bayes model (Spark MLlib) is trained on records that
carry a nationality and applied to those that lack one.  Each record
becomes a bag of categorical tokens: its country, its title, its email
domain, and the shapes of its phone, cell and postcode (digits as 9,
letters as A), since number formats differ by country.  Training is one
distributed aggregation of token counts per class; the fitted model is a
small table of per-class weights shipped to every task for scoring.
Codes are compared in upper case, so "mv" and "MV" train one class.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlens.functions.text import email_domain
from userlens.operators.parse import PARSED, distinct_records, leaf, with_parsed
from userlens.schemas import POSITION
from userlens.session import shared_dir

FEATURE_BITS = 14


def shape(col: Column) -> Column:
    """The text with digits as 9 and ASCII letters as A."""
    return F.regexp_replace(F.regexp_replace(col, "[0-9]", "9"), "[A-Za-z]", "A")


def profile_tokens(parsed: str = PARSED) -> Column:
    """The record's categorical tokens: country, title, domain and number shapes."""
    def p(path):
        return leaf(path, parsed)
    toks = [
        F.concat(F.lit("country="), p("location.country")),
        F.concat(F.lit("title="), p("name.title")),
        F.concat(F.lit("domain="), F.lower(email_domain(p("email")))),
        F.concat(F.lit("phone="), shape(p("phone"))),
        F.concat(F.lit("cell="), shape(p("cell"))),
        F.concat(F.lit("postcode="), shape(p("location.postcode"))),
    ]
    return F.array_compact(F.array(*toks))


#: Only two-letter codes are learned, so free text in the field cannot add classes without end.
COUNTRY_CODE = r"\A[A-Z]{2}\z"


def imputation_records(messages: DataFrame) -> DataFrame:
    """Distinct records with their nationality (upper case, NULL when missing) and tokens."""
    leaves = ["login.uuid", "location.country", "location.postcode", "name.title", "email", "phone",
              "cell", "nat"]
    rows = with_parsed(messages, leaves=leaves).select(
        *POSITION, leaf("login.uuid").alias("login_uuid"),
        leaf("location.country").alias("country"),
        F.upper(leaf("nat")).alias("nationality"), profile_tokens().alias("tokens"))
    return distinct_records(rows)


def fit_nationality_model(labelled: DataFrame, smoothing: float = 0.01) -> PipelineModel:
    """Fit tokens -> nationality on rows with a non-NULL ``nationality``.

    Smoothing is small because it is spread over the whole hashed feature
    space: with add-one smoothing, rare nationalities lose to common ones
    that share number formats even when the country token is decisive.
    """
    stages = [
        StringIndexer(inputCol="nationality", outputCol="label", handleInvalid="skip"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << FEATURE_BITS, binary=True),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ]
    return Pipeline(stages=stages).fit(labelled)


def predict_nationality(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_nationality`` and its posterior ``confidence``."""
    indexer, hashing, bayes = model.stages
    # Scoring skips the label indexer, which would drop rows without a label.
    labels = indexer.labels
    scored = bayes.transform(hashing.transform(rows))
    decode = IndexToString(inputCol="prediction", outputCol="predicted_nationality", labels=labels)
    return (decode.transform(scored)
            .withColumn("confidence", F.array_max(vector_to_array("probability")))
            .drop("label", "features", "rawPrediction", "probability", "prediction"))


def impute_missing_nationality(messages: DataFrame) -> DataFrame:
    """For each distinct record without a nationality: the predicted code and its confidence.

    The parsed records are checkpointed once to the shared folder, since
    fitting and scoring read them several times.
    """
    shared_dir(messages.sparkSession)
    recs = imputation_records(messages).checkpoint()
    model = fit_nationality_model(recs.where(F.col("nationality").rlike(COUNTRY_CODE)))
    missing = recs.where(F.col("nationality").isNull())
    return predict_nationality(model, missing).select(
        *POSITION, "login_uuid", "country", "predicted_nationality", "confidence")


def holdout_accuracy(messages: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> float:
    """Share of held-out labelled records whose nationality the model predicts exactly."""
    recs = imputation_records(messages).where(F.col("nationality").isNotNull())
    train, test = recs.randomSplit([1 - test_fraction, test_fraction], seed)
    model = fit_nationality_model(train)
    scored = predict_nationality(model, test)
    row = scored.agg(F.avg((F.col("predicted_nationality") == F.col("nationality")).cast("double"))).collect()[0]
    return float(row[0] or 0.0)
