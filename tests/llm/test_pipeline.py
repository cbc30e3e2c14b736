"""End-to-end pipeline tests on a synthetic corpus with known test cases."""

import random
from collections import Counter

import pyarrow as pa

import corpus_pipeline
from metricworks.llm.queries import load_multilingual_tokenizer
from metricworks.llm.tables import DOCUMENTS, LABELS
from metricworks.sources.scratch import materialize
from tests.frames import make_df, write_parquet
from tests.llm.corpus import with_conflicting_columns, generate_words


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(8)
    texts = {n: " ".join(generate_words(rng, 200)) for n in range(60)}
    toxic_texts = {
        n: " ".join(generate_words(rng, 50)) + " stupid pathetic idiot"
        for n in range(100, 110)
    }
    texts |= toxic_texts | {
        200: texts[1].upper(),
        201: texts[2] + " more",
        202: None,
        203: "",
    }
    texts |= {204: " ".join(generate_words(rng, 30_000)), None: "no id"}
    sources = ["small", "large", "large", "large", "large", None]
    rows = [(n, text, None, rng.choice(sources), None) for n, text in texts.items()]
    labels = [
        {"doc_id": n, "toxic": int(n in toxic_texts)}
        for n in [*range(40), *range(100, 106)]
    ]
    write_parquet(tmp_path / "labels.parquet", LABELS, labels)

    docs_df = input_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS.ddl, [*rows, rows[5]]), "score", "kept"
    )
    stage_counts = [Counter(row.doc_id for row in docs_df.collect())]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        stage_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    raw, non_toxic, exact_deduped, near_deduped, mixed, tokenized = stage_counts
    assert raw - non_toxic == Counter(toxic_texts.keys())
    assert non_toxic - exact_deduped == Counter([1, 5, 202])
    assert exact_deduped - near_deduped == Counter([201])
    assert mixed.keys() <= near_deduped.keys()
    assert max(mixed.values()) == 2
    assert tokenized == mixed
    output_rows = docs_df.collect()
    decoded = load_multilingual_tokenizer().vocabulary.decode(
        pa.array([r.token_ids for r in output_rows])
    )
    assert decoded.to_pylist() == [
        (texts[row.doc_id] or "").encode() for row in output_rows
    ]


def test_empty_corpus_passes_through_every_stage(spark, tmp_path, out):
    for table in (DOCUMENTS, LABELS):
        write_parquet(tmp_path / f"{table.name}.parquet", table, [])
    result_df = corpus_pipeline.run(spark, str(tmp_path), out.location)
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]
    assert result_df.isEmpty()
    assert (
        spark.read.parquet(f"{out.location}/mixing").columns == DOCUMENTS.schema.names
    )
    row_counts = out.last_report("corpus_pipeline")["rows_after"]
    assert row_counts == {name: 0 for name, _ in corpus_pipeline.STAGES}
