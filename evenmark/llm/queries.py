"""Queries that run each operator on a full table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.llm.exact_duplicates import find_exact_duplicates
from evenmark.llm.filter_audit import audit_filters
from evenmark.llm.katz import train_katz
from evenmark.llm.licenses import LicenseModel, scan_licenses, train_license_model
from evenmark.llm.lm_scoring import score_documents
from evenmark.llm.minhash import MinHashMatcher
from evenmark.llm.near_duplicates import find_near_duplicates
from evenmark.llm.packing import split_into_pieces, pack_pieces
from evenmark.llm.piece_sampling import sampled_pieces
from evenmark.llm.pieces import PieceVocabulary
from evenmark.llm.token_counts import token_count
from evenmark.llm.token_store import read_tokens, write_tokens
from evenmark.llm.tokenizing import resolve_tokenizer_path
from evenmark.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, train_toxicity
from evenmark.llm.vector_codes import compress_vectors
from evenmark.llm.vector_duplicates import find_similar_vectors
from evenmark.operators.skew import repartition_if_small
from evenmark.sources.tables import read_table
from evenmark.workspace import resolve_output_dir

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
END_OF_STORED_DOCUMENT_ID = 1

NEAR_DUPLICATE_THRESHOLD = 0.85
COSINE_THRESHOLD = 0.93

# Documents are hashed into five folds by id. Each model holds out one fold from training for evaluation.
FOLDS = 5
TOXICITY_FOLD = 0
LANGUAGE_MODEL_FOLD = 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted class, and whether its label was held out."""
    scored_df = _read_documents(spark, data_dir).select(
        "doc_id",
        _in_fold(TOXICITY_FOLD).alias("held_out"),
        toxicity_model(spark, data_dir).score().alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the ``documents`` and ``labels`` tables, excluding the held-out labels."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(
        ~_in_fold(TOXICITY_FOLD)
    )
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels_df)


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the piece ids of one sampled segmentation per document, and whether they decode losslessly."""
    vocabulary = PieceVocabulary(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded_df = _read_documents(spark, data_dir).select(
        "doc_id", sampled_pieces(vocabulary, verify=True).alias("sample")
    )
    n_pieces = "coalesce(array_size(sample.ids), 0L) AS n_pieces"
    return encoded_df.selectExpr("doc_id", "sample.ids", n_pieces, "sample.lossless")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by its smallest id, which is the document to keep."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), MinHashMatcher(NEAR_DUPLICATE_THRESHOLD)
    )


def license_findings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's confirmed license families and supporting notices, using a saved or newly fit model."""
    model = (
        LicenseModel.load(spark, model_path)
        if model_path
        else train_license_model(spark)
    )
    return scan_licenses(_read_documents(spark, data_dir), model)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz backoff model of the corpus and its unigram baseline."""
    docs_df = _read_documents(spark, data_dir)
    is_held_out = _in_fold(LANGUAGE_MODEL_FOLD)
    model = train_katz(docs_df.filter(~is_held_out))
    return score_documents(model, docs_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.unigrams.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the document to keep, and the SHA-256 of its text."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents").select("doc_id", "text", digest),
        ["text_sha256"],
    )


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, and its group, identified by the smallest id."""
    return find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), COSINE_THRESHOLD
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the pieces in each document's most probable segmentation."""
    vocabulary = PieceVocabulary(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return _read_documents(spark, data_dir).select(
        "doc_id", token_count(vocabulary).alias("n_tokens")
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    return plan_sequences(_read_documents(spark, data_dir), tokenizer_dir)


def plan_sequences(
    docs_df: DataFrame, tokenizer_dir: str | None = None, *, with_ids: bool = False
) -> DataFrame:
    """Build the :func:`packing_plan` for the given documents, optionally including each piece's token ``ids``."""
    pieces_df = split_into_pieces(
        docs_df,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    checksummed_df = pieces_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
    return pack_pieces(checksummed_df if with_ids else checksummed_df.drop("ids"))


def filter_order_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per source what each of the five standard filters removes in every ordering, and the affected labels."""
    return audit_filters(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to ``token_store``, then read back each document's offset, length and id checksum."""
    store_path = f"{resolve_output_dir(spark, out_dir)}/token_store"
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    write_tokens(
        read_table(spark, data_dir, "documents"),
        store_path,
        tokenizer_path,
        END_OF_STORED_DOCUMENT_ID,
    )
    return read_tokens(spark, store_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's quantized code in hex, its own and its label's error, and a digest of the codebooks."""
    codebooks, codes_df = compress_vectors(
        repartition_if_small(read_table(spark, data_dir, "embeddings"))
    )
    digest = F.lit(codebooks.sha256()).alias("codebooks_sha256")
    return codes_df.select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _in_fold(fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == fold
