"""Text models for reviewer and referee comments."""

from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenmark.functions import ColumnOrName, cells
from evenmark.functions.aggregates import collect_ordered
from evenmark.functions.labels import concat_columns
from evenmark.layouts import APPLICATION, COMMENT_FIELDS, LETTERS, find_slots
from evenmark.models.training import (
    MAX_ITERATIONS,
    predict_probabilities,
    report_classification_metrics,
)
from evenmark.operators.joins import null_safe_join
from evenmark.operators.ranking import top_n_per_group
from evenmark.operators.reshape import slot_values_array, union_by_name
from evenmark.operators.reviews import tidy_reviews
from evenmark.operators.skew import repartition_if_small
from evenmark.policy import CANDIDATE_KEY, COHORT_KEY
from evenmark.sources.tables import read_cohorts, read_table
from evenmark.workspace import checkpoint_to_shared_dir, resolve_output_dir, tabled

WORD_BUCKETS = 2**15

# Minimum number of sentences in which a word or bigram must appear to count as frequent.
MIN_SENTENCES = 3

# Minimum normalised pointwise mutual information (NPMI) for a collocation: 0 is chance, and 1 is always adjacent.
MIN_AFFINITY = 0.2
WORDS_PER_THEME = 3


def words(text: ColumnOrName) -> Column:
    """Tokenise a text into lowercase words."""
    return F.regexp_extract_all(F.lower(F.upper(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def comment_vote_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_new_year: int = 2023,
    max_iterations: int = MAX_ITERATIONS,
    word_buckets: int = WORD_BUCKETS,
) -> DataFrame:
    """Train a classifier on past comments to predict whether a reviewer votes to interview.

    A later review whose probability is far from its ``voted_yes`` may be a data entry error. Saves the model
    under ``comment_vote_model`` and publishes ``comment_vote_quality`` for the later years, which also reports whether
    the fit converged within ``max_iterations``. Words are hashed into ``word_buckets`` features.
    """
    reviews = tidy_reviews(
        read_table(spark, data_dir, "app_exports_votes"),
        fields=["vote_yes", *COMMENT_FIELDS],
    )
    comments = reviews.select(
        *CANDIDATE_KEY,
        "slot",
        F.expr("vote_yes <=> true AS voted_yes"),
        concat_columns(COMMENT_FIELDS, " ").alias("text"),
    ).filter("text != ''")
    comments = null_safe_join(
        comments, read_cohorts(spark, data_dir, "cycle_year"), COHORT_KEY, "inner"
    )
    examples = checkpoint_to_shared_dir(
        comments.withColumn("words", words("text")).drop("text")
    )
    train = examples.filter(f"cycle_year < {first_new_year:d}")
    test = examples.filter(f"cycle_year >= {first_new_year:d}")

    output_dir = resolve_output_dir(spark, out_dir)
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=word_buckets, binary=True
    )
    scored, fit = predict_probabilities(
        hashing_tf,
        "voted_yes",
        train,
        test,
        f"{output_dir}/comment_vote_model",
        max_iterations,
    )
    scored = scored.select(*CANDIDATE_KEY, "slot", "voted_yes", "probability")
    return report_classification_metrics(
        scored, "voted_yes", fit, f"{output_dir}/comment_vote_quality"
    )


def comment_themes(
    spark: SparkSession, data_dir: str, *, per_candidate: int = 3
) -> DataFrame:
    """Extract recurring themes from reviewer and referee comments, and return each candidate's top themes.

    A theme is a group of frequently adjacent words, such as "research poster". A candidate's themes are ranked by a
    TF-IDF-style ``weight``, which increases with the number of sentences that mention the theme and with its rarity.
    There is no maximum word frequency, but boilerplate phrases get a low weight. Single-word themes are less
    informative, so they are returned only for candidates with no multi-word theme.
    """
    sentences = tabled(
        _tokenise_sentences(read_table(spark, data_dir, "app_exports_votes"))
    )
    vocabulary = tabled(_assign_word_themes(sentences, sentences.count()))
    tokens = sentences.selectExpr(
        *CANDIDATE_KEY, "sentence_no", "explode(words) AS word"
    )
    mentions = (
        null_safe_join(tokens, vocabulary, ["word"], "inner")
        .groupBy(*CANDIDATE_KEY, "theme", "rarity", "lone")
        .agg(F.expr("count(DISTINCT sentence_no) AS mentions"))
    )
    weighted = mentions.selectExpr(
        "*", "(1 + ln(mentions)) * rarity * rarity AS weight"
    )
    top_themes = top_n_per_group(
        weighted,
        CANDIDATE_KEY,
        ["lone", F.desc("weight"), "theme"],
        per_candidate,
        "theme_rank",
    )
    top_themes = top_themes.withColumn(
        "only_lone", F.min("lone").over(Window.partitionBy(*CANDIDATE_KEY))
    ).filter("lone = only_lone")
    return top_themes.selectExpr(
        *CANDIDATE_KEY, "theme_rank", "theme", "mentions", "weight"
    )


def _tokenise_sentences(export: DataFrame) -> DataFrame:
    """Return one row per sentence about a candidate, with its distinct words in order and stop words removed."""
    slots = find_slots(export.columns, APPLICATION, LETTERS)
    comments = F.concat(
        *(
            slot_values_array(slots, field, cells.text)
            for field in (*COMMENT_FIELDS, "comments")
        )
    )
    texts = repartition_if_small(
        export.select(
            *CANDIDATE_KEY, F.array_join(comments, "\n").alias("text")
        ).distinct()
    )
    sentences = texts.select(
        *CANDIDATE_KEY,
        F.posexplode(F.split("text", r"[.!?]\s|\n")).alias("sentence_no", "text"),
    )
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    sentences = sentences.filter("text != ''").withColumn(
        "words", F.array_except(words("text"), stop_words)
    )
    return sentences.drop("text")


def _assign_word_themes(sentences: DataFrame, num_sentences: int) -> DataFrame:
    """Assign each frequent ``word`` a ``theme`` by grouping on its hub: the most frequent of it and its collocates."""
    bigrams = sentences.selectExpr("words", "posexplode(words) AS (position, word)")
    bigrams = tabled(
        bigrams.groupBy("word", F.expr("get(words, position + 1) AS other")).agg(
            F.expr("count(*) AS together"), F.expr("sum(position) AS positions")
        )
    )
    frequent_words = (
        bigrams.groupBy("word")
        .agg(
            F.expr("sum(together) AS uses"),
            F.expr("sum(positions) / sum(together) AS position"),
        )
        .filter(f"uses >= {MIN_SENTENCES}")
    )
    pair_key = (
        F.least("word", "other").alias("word"),
        F.greatest("word", "other").alias("other"),
    )
    pairs = (
        bigrams.filter("other IS NOT NULL")
        .groupBy(*pair_key)
        .agg(F.expr("sum(together) AS together"))
    )
    pairs = null_safe_join(
        pairs.filter(f"together >= {MIN_SENTENCES}"), frequent_words, ["word"], "inner"
    )
    pairs = null_safe_join(
        pairs,
        frequent_words.selectExpr("word AS other", "uses AS other_uses"),
        ["other"],
        "inner",
    )
    npmi = f"ln(together / uses / other_uses * {num_sentences + 1}) / ln({num_sentences + 1} / together)"
    collocations = pairs.filter(f"{npmi} >= {MIN_AFFINITY}")
    hub_candidates = union_by_name(
        [
            collocations.selectExpr(
                "stack(2, word, other, other_uses, other, word, uses) AS (word, hub, hub_uses)"
            ),
            frequent_words.selectExpr("*", "word AS hub", "uses AS hub_uses"),
        ]
    )
    word_hubs = hub_candidates.groupBy("word").agg(
        F.expr("max(struct(hub_uses, hub)).hub AS hub"),
        F.expr("max(uses) AS uses"),
        F.expr("max(position) AS position"),
    )
    # In a longer phrase, a word's hub may be assigned to another hub, so self-join to follow one more hop.
    word_hubs = tabled(word_hubs)
    with_parent_hub = null_safe_join(
        word_hubs, word_hubs.selectExpr("word AS hub", "hub AS main_hub"), ["hub"]
    )
    word_hubs = checkpoint_to_shared_dir(
        with_parent_hub.selectExpr("word", "main_hub AS hub", "uses", "position")
    )
    themes = (
        top_n_per_group(word_hubs, ["hub"], [F.desc("uses"), "word"], WORDS_PER_THEME)
        .groupBy("hub")
        .agg(
            F.array_join(collect_ordered(F.col("word"), ["position"]), " ").alias(
                "theme"
            ),
            F.expr(f"ln({num_sentences + 1} / max(uses)) AS rarity"),
            F.expr("count(*) = 1 AS lone"),
        )
    )
    return null_safe_join(word_hubs, themes, ["hub"]).select(
        "word", "theme", "rarity", "lone"
    )
