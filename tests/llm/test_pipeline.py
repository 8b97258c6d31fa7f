import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cellpulse.llm import queries
from cellpulse.sources.scratch import materialize
from tests.llm.corpora import with_conflicting_columns, table
from tests.llm.test_minhash import brute_force

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_takes_effect(spark, corpus_dir, piece_model_file):
    input_df = docs = queries.read(spark, corpus_dir, "documents")
    snapshots = [dict(docs.select("doc_id", "text").collect())]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir), name)
        assert docs.dtypes == input_df.dtypes
        snapshots.append(dict(docs.select("doc_id", "text").collect()))
    raw, non_toxic, deduped, redacted, sampled = snapshots

    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    retained = [
        [row["doc_id"] in non_toxic for row in labels if row["toxic"] == y]
        for y in (0, 1)
    ]
    assert sum(retained[0]) > 0.99 * len(retained[0]) and sum(retained[1]) < 0.15 * len(
        retained[1]
    )
    assert set(deduped) == {
        doc_id for doc_id, *_, kept in brute_force(non_toxic.items()) if kept
    }
    assert redacted.keys() == deduped.keys()
    assert "example.com" in "".join(raw.values()) and "example.com" not in "".join(
        redacted.values()
    )
    assert sampled.items() < redacted.items()

    reference = SentencePieceProcessor(model_file=str(piece_model_file))
    result = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {row.doc_id: reference.decode(row.token_ids) for row in result} == sampled


@pytest.mark.parametrize("copies", [0, 20])
def test_pipeline_handles_edge_cases_and_empty_tables(spark, tmp_path, copies):
    rows = [(None,) * 5, (1, "", "en", "a", 0), (2, "same", "en", "a", 4)] * copies
    rows += [
        (10 + n, f"{n} 10.0.0.{n} " * (1 + 500 * n), None, "b", None)
        for n in range(copies)
    ]
    docs = with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA),
        "score",
        "kept",
        "copy",
        "n_replaced",
        "a.b",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = table(spark, [(1, None), (2, 0)][:copies], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        assert {value for row in docs.collect() for value in row[5:]} <= {"extra"}
    tokenized = corpus_pipeline.tokenize(spark, docs, str(tmp_path)).collect()
    assert bool(tokenized) == bool(copies) and all(
        row.round_trip is not False for row in tokenized
    )
