"""Tests for queries on the sample tables against reference SQL, held-out labels or plain Python."""

import base64
import hashlib
import html
import os
import re
import struct
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import avg, col

from metricworks.llm import queries
from metricworks.llm.bpe.chunks import SPLIT_PATTERN
from metricworks.llm.tables import DOCUMENTS, LABELS, PAGES
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    "file", sorted(queries.SQL_FOLDER.glob("*.sql")), ids=lambda f: f.stem
)
def test_query_matches_reference_sql(spark, sample_tables, file):
    result_df = getattr(queries, file.stem)(spark, sample_tables)
    assert (
        assert_matches_sql(result_df, file.read_text(encoding="utf-8"), sample_tables)
        > 0
    )


def test_language_accuracy_on_held_out_documents(spark, sample_tables):
    predictions_df = queries.document_languages(spark, sample_tables).filter("held_out")
    labeled_df = predictions_df.join(DOCUMENTS.read(spark, sample_tables), "doc_id")
    assert (
        labeled_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.95
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, sample_tables
):
    predictions_df = queries.toxicity_scores(spark, sample_tables).filter("held_out")
    labeled_df = predictions_df.join(LABELS.read(spark, sample_tables), "doc_id")
    positive_rate_by_label = dict(
        labeled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.85
    assert positive_rate_by_label[0] < 0.02


def test_page_texts_match_article_blocks(spark, sample_tables):
    actual = {
        row.page_id: row.text
        for row in queries.page_texts(spark, sample_tables).collect()
    }
    for page in PAGES.read(spark, sample_tables).collect():
        article = (page.html or "").partition("<article>")[2].partition("</article>")[0]
        blocks = re.split("</?(?:h1|p|br)>", article)
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert actual[page.page_id] == "\n".join(filter(None, lines))


def test_token_digests_match_tiktoken(spark, sample_tables):
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE).read_text().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)
    }
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def reference_digests(text):
        ids = encoding.encode_ordinary(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    actual = {
        row.doc_id: row[1:]
        for row in queries.token_digests(spark, sample_tables).collect()
    }
    docs = DOCUMENTS.read(spark, sample_tables).collect()
    assert actual == {row.doc_id: reference_digests(row.text or "") for row in docs}


def test_mix_allocates_full_budget_within_repeat_limit(spark, sample_tables):
    rows = queries.mixed_word_counts(spark, sample_tables).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert all(row.taken <= 2 * row.size for row in rows)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
