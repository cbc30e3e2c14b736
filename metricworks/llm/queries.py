"""Queries that apply each operator to a full corpus table with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, get, length, lit, lower, sha2, size, when
from pyspark.sql.types import StructType

from metricworks.llm.alignment import (
    TokenizerPair,
    count_links,
    encode_both,
    summarise_alignment,
)
from metricworks.llm.bpe import (
    Tokenizer,
    Vocabulary,
    as_uint32_bytes,
    decoded,
    encode_texts,
)
from metricworks.llm.clustering import cluster_vectors, quantised
from metricworks.llm.exact_dedup import find_exact_duplicates
from metricworks.llm.fingerprints import compare_revisions
from metricworks.llm.html_extraction import extract_main_text
from metricworks.llm.jaccard import Similarity, near_duplicates
from metricworks.llm.language_id import identify_language, train_language_model
from metricworks.llm.line_dedup import remove_repeated_lines
from metricworks.llm.mixing import MixConfig, plan_mix
from metricworks.llm.packing import cut_pieces, pack_pieces
from metricworks.llm.pretrained import ByteLevelBpe, SentencePiece
from metricworks.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES, text_or_empty
from metricworks.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from metricworks.llm.url_filter import ALLOW, BLOCK, RULES_DDL, filter_urls
from metricworks.sources.constants import constant_table
from metricworks.sources.inputs import Source
from metricworks.sources.scratch import materialize

# DuckDB equivalents of the queries that can be expressed in SQL, named after each query.
SQL_FOLDER = Path(__file__).parent / "sql"

# Crawl URL filter rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
SEQUENCE_TOKENS, END_OF_DOCUMENT = 1024, 2
NEAR_DUPLICATE_SIMILARITY = Similarity(width=4, threshold=0.85)
TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_repeats=2)


def document_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language with a model trained on four fifths of the documents."""
    docs = DOCUMENTS.read(spark, source).withColumn("held_out", _fold_id(5) == 0)
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Whether the crawl's rules allow or block each page, and by which rule."""
    schema = StructType.fromDDL(RULES_DDL)
    rules = constant_table(
        spark, (dict(zip(schema.names, rule)) for rule in URL_RULES), schema
    )
    verdicts = filter_urls(PAGES.read(spark, source).select("page_id", "url"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def texts_without_repeated_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Remove from each document any three-line spans that occur earlier in the corpus."""
    cleaned = remove_repeated_lines(
        DOCUMENTS.read(spark, source).select("doc_id", "text")
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(PAGES.read(spark, source)).select(
        "page_id", "url", "text", "n_chars"
    )


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document for toxicity, holding out the labels for a third of the documents."""
    docs = DOCUMENTS.read(spark, source)
    scored = score_toxicity(docs, toxicity_model(spark, docs, source))
    return scored.select(
        "doc_id", (_fold_id(3) == 1).alias("held_out"), "score", "predicted"
    )


def token_digests(
    spark: SparkSession, source: Source, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = load_multilingual_tokenizer(tokenizer_dir)
    return encode_texts(
        DOCUMENTS.read(spark, source).select("doc_id", "text"), tokenizer
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(as_uint32_bytes("token_ids"), 256).alias("ids_sha256"),
        sha2(decoded("token_ids", tokenizer.vocabulary), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    return near_duplicates(
        DOCUMENTS.read(spark, source), NEAR_DUPLICATE_SIMILARITY
    ).drop("listings")


def revision_fingerprints(revisions: DataFrame) -> DataFrame:
    """Return hex-encoded fingerprints of each row's ``text`` and its ``edited`` version.

    ``near_edited`` and ``near_next`` give the text's similarity to ``edited`` and ``next_text``.
    Null texts are treated as empty, and every row is returned regardless of its id.
    """
    return compare_revisions(revisions, "edited", "next_text").select(
        "doc_id",
        length(text_or_empty()).cast("bigint").alias("n_chars"),
        sha2(text_or_empty("edited"), 256).alias("edited_sha256"),
        lower(F.hex("fingerprint")).alias("fingerprint"),
        lower(F.hex("revised_fingerprint")).alias("edited_fingerprint"),
        col("near_revision").alias("near_edited"),
        col("near_other").alias("near_next"),
    )


def mixed_word_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's sampled word count in the training mix and its source's target."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = plan_mix(DOCUMENTS.read(spark, source), TRAINING_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def exact_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    text_sha256 = lower(F.hex("digest")).alias("text_sha256")
    groups = find_exact_duplicates(DOCUMENTS.read(spark, source))
    return groups.select("doc_id", "keep_id", "group_size", "kept", text_sha256)


def embedding_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Group valid embeddings into 16 clusters in 3 iterations and return assignments and inertias."""
    vectors = quantised(EMBEDDINGS.read(spark, source), dimensions=64, scale=64)
    clustering = cluster_vectors(vectors, clusters=16, rounds=3, seed=1)
    centroid_strs = [",".join(map(str, centroid)) for centroid in clustering.centroids]
    return clustering.assignments.withColumns(
        {
            "cluster_inertia": get(
                lit(clustering.inertias).cast("array<bigint>"), "cluster"
            ),
            "inertia": lit(sum(clustering.inertias)).cast("bigint"),
            "centroid_sha256": sha2(
                get(lit(centroid_strs).cast("array<string>"), "cluster"), 256
            ),
        }
    )


def packed_pieces(
    spark: SparkSession, source: Source, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    tokenizer = ByteLevelBpe(_tokenizer_file(BYTE_BPE_FILE, tokenizer_dir))
    pieces = cut_pieces(
        DOCUMENTS.read(spark, source), tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_alignments(
    spark: SparkSession, source: Source, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Summarise the alignment between each document's byte-level BPE and SentencePiece tokens."""
    tokenizers = TokenizerPair(
        ByteLevelBpe(
            _tokenizer_file(BYTE_BPE_FILE, tokenizer_dir), specials_as_text=True
        ),
        SentencePiece(_tokenizer_file(PIECE_MODEL_FILE, tokenizer_dir)),
    )
    docs = DOCUMENTS.read(spark, source).select("doc_id", "text")
    encoded = materialize(encode_both(docs, tokenizers).drop("text"))
    summaries = summarise_alignment(
        encoded, tokenizers, count_links(encoded, tokenizers)
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return summaries.withColumn("groups_sha256", digest).drop("groups")


def toxicity_model(
    spark: SparkSession, docs: DataFrame, source: Source
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the source's labels, excluding the held-out fold."""
    return train_toxicity_model(
        docs, LABELS.read(spark, source).filter(_fold_id(3) != 1)
    )


def load_multilingual_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Tokenizer(Vocabulary.read(_tokenizer_file(RANK_FILE, tokenizer_dir)))


def _tokenizer_file(name: str, folder: str | None) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
