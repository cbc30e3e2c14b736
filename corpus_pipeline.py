"""Pipeline that turns raw documents into a tokenised training mix.

Each stage consumes the full output of the previous one. Results are written to Parquet and read
back, so losing an executor recomputes at most one stage. All stages except the last preserve their
input columns, including extra ones. Null text is treated as empty, texts are never truncated, and
empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, size

from metricworks.llm.bpe import encode_texts
from metricworks.llm.exact_dedup import drop_exact_duplicates
from metricworks.llm.jaccard import Similarity, drop_near_duplicates
from metricworks.llm.mixing import mix_documents
from metricworks.llm.queries import (
    TRAINING_MIX,
    load_multilingual_tokenizer,
    toxicity_model,
)
from metricworks.llm.tables import DOCUMENTS
from metricworks.llm.toxicity import drop_toxic
from metricworks.sources.outputs import JobOutput
from metricworks.sources.scratch import scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on ``docs`` and the labels in ``sf_dir``; drop rows scoring >= 0.7.

    Empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Texts match when their five-word shingles have a Jaccard similarity of at least 0.8. Texts with
    no words and rows with a null id never match and are always kept.
    """
    return drop_near_duplicates(docs, Similarity(width=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target, so each document appears zero, one or two times."""
    return mix_documents(docs, TRAINING_MIX)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and the token count, ``n_tokens``."""
    encoded = encode_texts(docs, load_multilingual_tokenizer())
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint")).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``labels``.

    Each stage's result is published to ``output`` under the stage name, along with a report of row
    counts. Without ``output``, results go to scratch storage that lasts for the application's
    lifetime. A stage's intermediate tables are deleted as soon as its result is written.
    """
    job_output = JobOutput(spark, output)
    docs = DOCUMENTS.read(spark, sf_dir)
    row_counts = {}
    for name, stage in STAGES:
        observation = Observation()
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir).observe(
                observation, count("*").alias("rows")
            )
            docs = job_output.publish(name, result)
        row_counts[name] = observation.get["rows"]
    job_output.report("corpus_pipeline", rows_after=row_counts)
    return docs
