"""A learned intent classifier for business questions.

Reviewers label about a quarter of the questions by meaning.  A text model
trained on those labels catches phrasings and languages the keyword rules
miss ("Would a price rise hurt sales?", questions in Spanish or Chinese).
Features are hashed word unigrams and character trigrams of the normalised
question (character n-grams carry over to scripts without spaces); the
classifier is multinomial naive Bayes, trained in a single aggregation pass,
or optionally a multinomial logistic regression over TF-IDF features.
Training and scoring are Spark ML stages, distributed over the question
table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.intents import FULL_RULES, intent_of
from shelfwise.functions.text import normalize_question, writing_script
from shelfwise.session import checkpoint_root


def _tokens(questions: DataFrame) -> DataFrame:
    text = F.coalesce(normalize_question("question"), F.lit(""))
    words = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    chars = F.split(F.concat(F.lit(" "), text, F.lit(" ")), "")
    return questions.withColumn("_words", words).withColumn("_chars", chars)


def labelled_questions(questions: DataFrame) -> DataFrame:
    """Reviewed questions, one row per question_id."""
    return questions.where(F.col("reviewed_intent").isNotNull()).select(
        "question_id", "question", "reviewed_intent"
    ).distinct()


def train_intent_model(labelled: DataFrame, method: str = "naive_bayes", num_features: int = 1 << 16,
                       smoothing: float = 0.5, reg: float = 0.01) -> PipelineModel:
    """Fit the feature and classifier stages on ``(question, reviewed_intent)`` rows.

    ``naive_bayes`` (the default) is trained by one aggregation pass over the
    labelled questions; ``logistic`` runs an iterative multinomial logistic
    regression, a few points more accurate but one pass per iteration.
    """
    stages = [
        NGram(n=3, inputCol="_chars", outputCol="_trigrams"),
        HashingTF(inputCol="_words", outputCol="_tf_words", numFeatures=num_features),
        HashingTF(inputCol="_trigrams", outputCol="_tf_chars", numFeatures=num_features),
        StringIndexer(inputCol="reviewed_intent", outputCol="_label", handleInvalid="keep"),
    ]
    if method == "naive_bayes":
        stages += [
            VectorAssembler(inputCols=["_tf_words", "_tf_chars"], outputCol="_features"),
            NaiveBayes(featuresCol="_features", labelCol="_label", modelType="multinomial",
                       smoothing=smoothing, predictionCol="_pred", probabilityCol="_prob"),
        ]
    elif method == "logistic":
        stages += [
            IDF(inputCol="_tf_words", outputCol="_idf_words"),
            IDF(inputCol="_tf_chars", outputCol="_idf_chars"),
            VectorAssembler(inputCols=["_idf_words", "_idf_chars"], outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial",
                               regParam=reg, elasticNetParam=0.0, maxIter=2**31 - 1,
                               predictionCol="_pred", probabilityCol="_prob"),
        ]
    else:
        raise ValueError(f"unknown method {method!r}")
    return Pipeline(stages=stages).fit(_tokens(labelled))


def predict_intents(model: PipelineModel, questions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every question with its keyword intent, the learned intent and the model's confidence.

    ``keep`` names further input columns to carry through.
    """
    indexer = next(s for s in model.stages if hasattr(s, "labels"))
    to_label = IndexToString(inputCol="_pred", outputCol="predicted_intent", labels=indexer.labels)
    scored = model.transform(_tokens(questions).withColumn("reviewed_intent", F.lit(None).cast("string")))
    return to_label.transform(scored).select(
        "question_id", "question", *keep,
        intent_of("question", FULL_RULES).alias("rule_intent"),
        "predicted_intent",
        F.array_max(vector_to_array("_prob")).alias("confidence"),
    )


def learned_intent_classifier(questions: DataFrame) -> DataFrame:
    """Train on the reviewed questions and label every question."""
    model = train_intent_model(labelled_questions(questions))
    return predict_intents(model, questions)


def _hits(label: str) -> Column:
    """Number of rows whose ``label`` equals the reviewers' intent."""
    return F.coalesce(F.sum((F.col(label) == F.col("reviewed_intent")).cast("long")), F.lit(0))


def held_out_predictions(questions: DataFrame, fold_by: Column, folds: int = 5, num_features: int = 1 << 16,
                         smoothing: float = 0.5) -> DataFrame:
    """Reviewed questions with ``rule_intent`` and the ``predicted_intent`` of a model that never saw them.

    Questions with equal ``fold_by`` share a fold.  Each fold is scored by a naive Bayes model trained on the others.  Hashed features need
    no fitting, so they are computed once and checkpointed; each fold then costs
    one aggregation pass.  Without questions to train on the prediction is null.
    """
    if folds < 2:
        raise ValueError("folds must be at least 2")
    checkpoint_root(questions.sparkSession)
    labelled = labelled_questions(questions).withColumn("_fold", F.pmod(F.xxhash64(fold_by), F.lit(folds)))
    own = ("question_id", "question", "reviewed_intent", intent_of("question", FULL_RULES).alias("rule_intent"))
    if labelled.isEmpty():
        return labelled.select(*own, F.lit(None).cast("string").alias("predicted_intent"))
    featurizer = Pipeline(stages=[
        NGram(n=3, inputCol="_chars", outputCol="_trigrams"),
        HashingTF(inputCol="_words", outputCol="_tf_words", numFeatures=num_features),
        HashingTF(inputCol="_trigrams", outputCol="_tf_chars", numFeatures=num_features),
        StringIndexer(inputCol="reviewed_intent", outputCol="_label"),
        VectorAssembler(inputCols=["_tf_words", "_tf_chars"], outputCol="_features"),
    ]).fit(_tokens(labelled))
    labels = F.array(*[F.lit(x) for x in featurizer.stages[3].labels])
    features = featurizer.transform(_tokens(labelled)).select(*own, "_fold", "_label", "_features").checkpoint(eager=True)
    own = ("question_id", "question", "reviewed_intent", "rule_intent")
    scored = None
    for k in range(folds):
        train, test = features.where(F.col("_fold") != k), features.where(F.col("_fold") == k)
        if train.isEmpty():
            part = test.select(*own, F.lit(None).cast("string").alias("predicted_intent"))
        else:
            model = NaiveBayes(featuresCol="_features", labelCol="_label", modelType="multinomial",
                               smoothing=smoothing, predictionCol="_pred", probabilityCol="_prob",
                               rawPredictionCol="_raw").fit(train)
            part = model.transform(test).select(*own, F.element_at(labels, F.col("_pred").cast("int") + 1).alias("predicted_intent"))
        scored = part if scored is None else scored.unionByName(part)
    return scored


def intent_model_review(questions: DataFrame, folds: int = 5) -> DataFrame:
    """Held-out accuracy of the learned classifier next to the keyword rules, per writing script and intent."""
    scored = held_out_predictions(questions, F.col("question_id"), folds).withColumn("script", writing_script("question"))
    review = scored.groupBy("script", "reviewed_intent").agg(
        F.count(F.lit(1)).alias("n_questions"),
        _hits("rule_intent").alias("rule_correct"),
        _hits("predicted_intent").alias("model_correct"),
    )
    return review.withColumns({
        "rule_accuracy": F.col("rule_correct") / F.col("n_questions"),
        "model_accuracy": F.col("model_correct") / F.col("n_questions"),
    })


def intent_quality_by_language(questions: DataFrame, languages: DataFrame, folds: int = 5) -> DataFrame:
    """Accuracy of the keyword rules and of the learned classifier per question language.

    ``languages`` has ``question_id, language``; region and script are cut from a
    code, so ``en-US`` counts as ``en``.  Questions of unknown language are a group of their own.
    No question is judged by a model that was trained on the same text, case and white space aside.
    """
    bare = F.lower(F.regexp_replace("question", r"[\s\p{Z}]+", ""))
    trimmed = F.regexp_replace("language", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    code = F.lower(F.regexp_extract(trimmed, "^[^_-]*", 0))
    known = languages.select("question_id", F.nullif(code, F.lit("")).alias("language"))
    scored = held_out_predictions(questions, bare, folds).join(known, "question_id", "left")
    return scored.groupBy("language").agg(
        F.count(F.lit(1)).alias("n_questions"),
        (_hits("rule_intent") / F.count(F.lit(1))).alias("rule_accuracy"),
        (_hits("predicted_intent") / F.count(F.lit(1))).alias("model_accuracy"),
    )
