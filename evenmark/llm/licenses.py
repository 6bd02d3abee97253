"""Licence notice detection with a trained paragraph classifier, using only built-in Spark functions.

Each licence family has a one-vs-rest logistic regression on sparse word unigrams and bigrams, so a paragraph may have
several labels. An additional binary classifier separates notices from other text. A notice that matches no family is
labelled ``unknown``, with a probability calibrated on real licences excluded from training. A predicted family is
confirmed only if the paragraph also matches one of its templates, see :mod:`evenmark.llm.license_templates`.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StopWordsRemover, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenmark.functions import literal
from evenmark.llm.license_notices import (
    FAMILIES,
    NO_LICENSE,
    PROPRIETARY,
    SOFTWARE_FAMILIES,
    UNKNOWN,
    generate_training_paragraphs,
    generate_held_out_paragraphs,
)
from evenmark.llm.license_templates import (
    MIN_TEMPLATE_SHARE,
    sql_let,
    template_match_sql,
)
from evenmark.llm.sieve import BitmapFilter
from evenmark.operators.joins import null_safe_join
from evenmark.session import run_concurrently
from evenmark.workspace import release_tables, tabled

# A paragraph ends at a blank line, or at a line break after the end of a sentence. Wrapped lines stay together.
PARAGRAPH_BREAK = r"""\n(?:(?<=[.!?]["')]?[ \t\r]?\n)|[ \t\r]*\n)\s*"""

# Limits on the row count and total text size of the sampled user-provided examples. These bound the model size.
MAX_EXAMPLES = 20_000
MAX_EXAMPLE_BYTES = 2 << 20

MIN_PROBABILITY = 0.5

# Group notices by id and text hash, so each collected array covers a single text even if many rows share an id.
_DOCUMENT_KEY = ("doc_id", "text_hash")

# Calibration features. A family's logit is capped at the any-notice logit; unknown means a notice matching no family.
_FAMILY_CALIBRATION_FEATURES = ("least(logit, logits[0])",)
_UNKNOWN_CALIBRATION_FEATURES = (
    "logits[0]",
    "array_max(slice(logits, 2, size(logits)))",
)


@dataclass(frozen=True)
class LicenseModel:
    """A trained licence classifier.

    ``weights`` maps each ``ngram`` to a ``weights`` array: the any-notice weight, then one for each of ``families``.
    Each calibration holds the coefficients, followed by the intercept, of a logistic regression on the logits.
    """

    weights: DataFrame
    families: list[str]
    intercepts: list[float]
    family_calibration: list[float]
    unknown_calibration: list[float]

    def save(self, path: str) -> None:
        """Write the model to a new Parquet table, storing the other fields as metadata on the weights column."""
        metadata = {
            name: value for name, value in vars(self).items() if name != "weights"
        }
        self.weights.withMetadata("weights", metadata).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LicenseModel":
        """Load a model written by :meth:`save`."""
        weights = spark.read.parquet(path)
        return cls(weights, **weights.schema["weights"].metadata)


def train_license_model(
    spark: SparkSession,
    examples: DataFrame | None = None,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
) -> LicenseModel:
    """Train a model on the built-in notices and a bounded sample of the optional ``examples``.

    ``examples`` has one row per ``paragraph`` and ``family``; rows with an unrecognized label are ignored. The
    vocabulary is every n-gram that occurs in a notice, except those consisting only of stop words and numbers. One
    fifth of the examples is held out for calibration.
    """
    schema = "paragraph string, families array<string>"
    corpus = _literal_table(spark, generate_training_paragraphs(), schema)
    if examples is not None:
        corpus = corpus.union(
            _sample_examples(examples, max_examples, max_example_bytes)
        )
    unseen = _literal_table(spark, generate_held_out_paragraphs(), schema).withColumn(
        "held_out", F.lit(True)
    )
    labelled = (
        corpus.withColumn("held_out", F.expr("pmod(xxhash64(paragraph), 5) = 0"))
        .union(unseen)
        .coalesce(1)
    )
    ngrams = F.array_distinct(_ngrams("paragraph"))
    example_id = F.monotonically_increasing_id()
    labelled = tabled(
        labelled.select(
            "families", "held_out", ngrams.alias("ngrams"), example_id.alias("example")
        )
    )

    weights, intercepts = _fit_weights(labelled.filter("NOT held_out"))
    held_out = tabled(
        _with_logits(
            labelled.filter("held_out"), ["example", "families"], weights, intercepts
        )
    )
    by_family = held_out.select("*", F.inline(_family_logits(list(FAMILIES))))
    calibrations = run_concurrently(
        spark,
        partial(
            _calibrate,
            by_family,
            _FAMILY_CALIBRATION_FEATURES,
            F.expr("array_contains(families, family)"),
        ),
        partial(
            _calibrate,
            held_out,
            _UNKNOWN_CALIBRATION_FEATURES,
            F.array_contains("families", UNKNOWN),
        ),
    )
    release_tables(labelled, held_out)
    return LicenseModel(weights, list(FAMILIES), intercepts, *calibrations)


def paragraph_logits(
    docs: DataFrame, model: LicenseModel, paragraph_break: str = PARAGRAPH_BREAK
) -> DataFrame:
    """Compute the logits of each paragraph that contains at least one n-gram in the model's vocabulary.

    Returns ``doc_id``, ``text_hash``, ``paragraph_no`` (zero-based) and ``logits``. Duplicate rows count once.
    """
    # Wrap the hash in a generator so that it is computed once per text rather than once per n-gram.
    hashed = docs.select(
        "doc_id", "text", F.explode(F.array(F.xxhash64("text"))).alias("text_hash")
    )
    paragraphs = hashed.select(
        *_DOCUMENT_KEY,
        F.posexplode(F.split("text", paragraph_break)).alias("paragraph_no", "text"),
    )
    paragraph_key = [*_DOCUMENT_KEY, "paragraph_no"]
    tokenized = paragraphs.select(*paragraph_key, _words("text").alias("a"))
    # Exploding twice yields the same n-grams as _ngrams, but stays within whole-stage codegen.
    pairs = tokenized.selectExpr(
        *paragraph_key,
        "inline_outer(arrays_zip(a, slice(a, 2, size(a)))) AS (word, following)",
    )
    ngrams = pairs.selectExpr(
        *paragraph_key, "explode(array(word, concat(word, ' ', following))) AS ngram"
    )
    in_vocabulary = ngrams.join(
        F.broadcast(model.weights.select("ngram")), "ngram", "left_semi"
    )
    ngram_sets = in_vocabulary.groupBy(*paragraph_key).agg(
        F.collect_set("ngram").alias("ngrams")
    )
    return _with_logits(ngram_sets, paragraph_key, model.weights, model.intercepts)


def classify_paragraphs(
    docs: DataFrame, model: LicenseModel, paragraph_break: str = PARAGRAPH_BREAK
) -> DataFrame:
    """Return one row per paragraph and ``family``, including ``unknown``, with a ``probability`` of at least 0.5."""

    def apply_calibration(calibration: Sequence[float], signs: Sequence[str]) -> Column:
        terms = " + ".join(
            f"{coef!r}D * {feature}"
            for coef, feature in zip(calibration, [*signs, "1"])
        )
        return F.expr(f"1 / (1 + exp(-({terms})))")

    unknown = F.struct(F.lit(UNKNOWN).alias("family"), F.lit(0.0).alias("logit"))
    classes = F.inline(F.array_append(_family_logits(model.families), unknown))
    probability = F.when(
        F.col("family") == UNKNOWN,
        apply_calibration(model.unknown_calibration, _UNKNOWN_CALIBRATION_FEATURES),
    )
    probability = probability.otherwise(
        apply_calibration(model.family_calibration, _FAMILY_CALIBRATION_FEATURES)
    ).alias("probability")
    scored = paragraph_logits(docs, model, paragraph_break).select("*", classes)
    return scored.select(*_DOCUMENT_KEY, "paragraph_no", "family", probability).filter(
        f"probability >= {MIN_PROBABILITY}"
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, paragraph_break: str = PARAGRAPH_BREAK
) -> DataFrame:
    """Return ``doc_id``, confirmed ``licenses``, a ``needs_review`` flag and all ``notices`` for each input row.

    Each notice has ``paragraph_no``, ``family``, ``probability``, ``template_share`` (the fraction of the template
    found in the paragraph) and ``confirmed``. A document needs review if any of its families is unknown or never
    confirmed. The full legal text of a licence may mention other licences, so there only passage matches confirm a
    notice. "All rights reserved" is ignored inside another notice or in a document under a software licence, where it
    is just copyright boilerplate.

    A null or empty text has no notices. Each row gets the notices of its own text, even if its id is null or
    duplicated. Texts and paragraphs are never truncated, other columns are ignored, and empty input gives empty output.
    """
    predictions_agg = F.expr(
        "sort_array(collect_list(struct(paragraph_no, family, probability))) AS predicted"
    )
    predicted = tabled(
        classify_paragraphs(docs, model, paragraph_break)
        .groupBy(*_DOCUMENT_KEY)
        .agg(predictions_agg)
    )
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    texts = BitmapFilter(predicted.select("text_hash")).marked(
        hashed, ["text_hash"], "wanted"
    )
    joined = null_safe_join(
        texts.selectExpr(*_DOCUMENT_KEY, "IF(wanted, text, NULL) AS text"),
        predicted,
        _DOCUMENT_KEY,
    )

    match_sql = template_match_sql("paragraphs[found.paragraph_no]", "found.family")
    all_matches_sql = f"transform(predicted, found -> named_struct('found', found, 'shares', {match_sql}))"
    evidence_sql = sql_let(
        "paragraphs", f"split(text, {literal(paragraph_break)})", all_matches_sql
    )
    is_legal_text = f"exists(evidence, own -> own.shares.legal_text AND own.shares.passage >= {MIN_TEMPLATE_SHARE})"
    notice_sql = f"""named_struct(
        'paragraph_no', own.found.paragraph_no, 'family', own.found.family, 'probability', own.found.probability,
        'template_share', greatest(own.shares.passage, own.shares.grant),
        'confirmed', greatest(own.shares.passage, IF(legal, 0, own.shares.grant)) >= {MIN_TEMPLATE_SHARE})"""
    grants_sql = (
        f"filter(judged, own -> own.confirmed AND own.family != '{PROPRIETARY}')"
    )
    keep_condition = f"""own.family != '{PROPRIETARY}' OR NOT exists(
        granted, other -> other.paragraph_no = own.paragraph_no OR other.family IN {SOFTWARE_FAMILIES})"""
    candidates_sql = sql_let(
        "evidence",
        evidence_sql,
        sql_let("legal", is_legal_text, f"transform(evidence, own -> {notice_sql})"),
    )
    notices_sql = sql_let(
        "judged",
        candidates_sql,
        sql_let("granted", grants_sql, f"filter(judged, own -> {keep_condition})"),
    )
    return (
        joined.selectExpr(
            "doc_id",
            f"explode(array(nvl2(predicted, {notices_sql}, array()))) AS notices",
        )
        .selectExpr(
            "*",
            "sort_array(array_distinct(filter(notices, own -> own.confirmed).family)) AS licenses",
        )
        .selectExpr(
            "doc_id",
            "licenses",
            "size(array_except(notices.family, licenses)) > 0 AS needs_review",
            "notices",
        )
    )


def _words(text_col: str) -> Column:
    normalized = F.replace(F.lower(text_col), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _ngrams(text_col: str) -> Column:
    words = _words(text_col)
    bigrams = F.zip_with(
        words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b)
    )
    return F.concat(words, F.array_compact(bigrams))


def _literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from a single JSON literal, which avoids starting Python workers on the executors."""
    field_names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(field_names, row)) for row in rows])
    parsed = F.from_json(F.lit(rows_json), f"array<struct<{schema}>>")
    return tabled(spark.range(1, numPartitions=1).select(F.inline(parsed)))


def _sample_examples(
    examples: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    valid = (
        examples.select("paragraph", "family")
        .dropna()
        .filter(F.col("family").isin(NO_LICENSE, UNKNOWN, *FAMILIES))
    )
    labelled = valid.groupBy("paragraph").agg(
        F.array_remove(F.collect_set("family"), NO_LICENSE).alias("families")
    )
    sampled = labelled.orderBy(F.xxhash64("paragraph")).limit(max_examples)
    cumulative_bytes = F.expr(
        "sum(octet_length(paragraph)) OVER (ORDER BY xxhash64(paragraph))"
    )
    return (
        sampled.withColumn("reached", cumulative_bytes)
        .filter(F.col("reached") <= max_bytes)
        .drop("reached")
    )


def _fit_weights(train_df: DataFrame) -> tuple[DataFrame, list[float]]:
    """Return the weights and intercepts of all classifiers. Their features are disjoint, so one fit trains them all."""
    stop_words = "|".join(["[0-9]+", *StopWordsRemover.loadDefaultStopWords("english")])
    notice_ngrams = (
        train_df.filter("size(families) > 0")
        .select(F.explode("ngrams").alias("ngram"))
        .distinct()
    )
    vocabulary = tabled(
        notice_ngrams.filter(
            ~F.col("ngram").rlike(rf"\A(?:{stop_words})(?: (?:{stop_words}))?\z")
        )
    )

    # The empty n-gram is added to every example as a bias feature, so its weight is the intercept.
    targets = F.array(
        F.size("families") > 0,
        *(F.array_contains("families", family) for family in FAMILIES),
    )
    exploded = train_df.selectExpr(
        "example", "families", "explode(array_append(ngrams, '')) AS ngram"
    )
    in_vocabulary = exploded.join(vocabulary, "ngram", "left_semi").unionByName(
        exploded.filter("ngram = ''")
    )
    ngram_sets = (
        in_vocabulary.groupBy("example", "families")
        .agg(F.collect_list("ngram").alias("ngrams"))
        .coalesce(1)
    )
    instances = ngram_sets.sortWithinPartitions("example").select(
        "ngrams", F.posexplode(targets).alias("place", "label")
    )
    feature_names_sql = "transform(ngrams, ngram -> place || ':' || ngram) AS names"
    instances = tabled(
        instances.selectExpr("double(label) AS label", feature_names_sql)
    )
    vectorizer = CountVectorizer(
        inputCol="names", outputCol="features", vocabSize=2**31 - 1
    ).fit(instances)
    # Materialize the vectors so that the vocabulary is not serialized into the tasks of every iteration.
    vectors = tabled(
        vectorizer.transform(instances)
        .select("label", "features")
        .withMetadata("features", {})
    )
    lr_model = (
        _build_logistic_regression(len(FAMILIES) + 1)
        .setFitIntercept(False)
        .fit(vectors)
    )
    coefficients = dict(
        zip(vectorizer.vocabulary, lr_model.coefficients.toArray().tolist())
    )
    release_tables(vocabulary, instances, vectors)

    ngrams = sorted(
        name.removeprefix("0:") for name in coefficients if name.startswith("0:")
    )
    weights = {
        ngram: [coefficients[f"{i}:{ngram}"] for i in range(len(FAMILIES) + 1)]
        for ngram in ngrams
    }
    intercepts = weights.pop("")
    return (
        _literal_table(
            train_df.sparkSession,
            weights.items(),
            "ngram string, weights array<double>",
        ),
        intercepts,
    )


def _build_logistic_regression(n_classifiers: int = 1) -> LogisticRegression:
    return LogisticRegression(
        regParam=1e-4 / n_classifiers, standardization=False, tol=1e-4, maxIter=40
    )


def _calibrate(
    held_out: DataFrame, signs: Sequence[str], target: Column
) -> list[float]:
    features = {f"sign_{i}": F.expr(feature_sql) for i, feature_sql in enumerate(signs)}
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        held_out.withColumns(features)
    )
    lr_model = _build_logistic_regression().fit(
        vectors.withColumn("label", target.cast("double")).coalesce(1)
    )
    return [*lr_model.coefficients.toArray().tolist(), lr_model.intercept]


def _with_logits(
    df: DataFrame, keys: Sequence[str], weights: DataFrame, intercepts: Sequence[float]
) -> DataFrame:
    """Return the ``keys`` and ``logits`` of each row that has at least one n-gram in the vocabulary."""
    weighted = df.select(*keys, F.explode("ngrams").alias("ngram")).join(
        F.broadcast(weights), "ngram"
    )
    logits_sql = ", ".join(
        f"sum(weights[{i}]) + {intercept!r}D" for i, intercept in enumerate(intercepts)
    )
    return weighted.groupBy(*keys).agg(F.expr(f"array({logits_sql}) AS logits"))


def _family_logits(families: Sequence[str]) -> Column:
    structs = (
        f"struct({literal(name)} AS family, logits[{i}] AS logit)"
        for i, name in enumerate(families, start=1)
    )
    return F.expr(f"array({', '.join(structs)})")
