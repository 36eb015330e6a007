"""Stage-level and end-to-end corpus pipeline tests. Toxic terms and credentials are synthetic."""

from __future__ import annotations

import corpus_pipeline
from roamlake.llm import queries
from roamlake.sources.scratch import materialize
from tests.llm.corpora import make_documents, random_text

EXTRA_COLUMNS = ", lang STRING, source STRING, n_chars LONG"


def run_pipeline_stages(spark, data_dir, rows, labels):
    labels_df = spark.createDataFrame(labels, "doc_id LONG, toxic INT")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    docs = input_docs = make_documents(spark, rows, EXTRA_COLUMNS)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = materialize(stage(spark, docs, str(data_dir)))
        results[name] = docs.collect()
    return results


def test_each_stage_affects_only_targeted_rows(spark, tmp_path):
    texts = {n: f"{random_text(n, 60)} {'grobnik' * (n % 5 == 4)}" for n in range(150)}
    texts |= {
        200: None,
        201: "",
        202: "123",
        203: texts[0].upper(),
        204: random_text(204, 20_000),
    }
    texts |= {
        205: f"{random_text(205, 20)} password=abcdefgh1",
        None: random_text(206, 20),
    }
    rows = [
        (n, text, "aa" if n else None, None, len(text or ""))
        for n, text in texts.items()
    ]
    labels = [(n, int(n % 5 == 4)) for n in range(100)]
    results = run_pipeline_stages(spark, tmp_path, [*rows, rows[1]], labels)
    ids = {name: {row.doc_id for row in result} for name, result in results.items()}
    assert set(texts) - ids["toxicity"] == set(range(4, 150, 5))
    assert ids["toxicity"] - ids["language_id"] == {200, 201, 202}
    assert ids["language_id"] - ids["simhash_near_dedup"] == {203}
    assert ids["simhash_near_dedup"] == ids["secret_scan"] == ids["packing"]
    assert len(results["secret_scan"]) == len(ids["secret_scan"])
    for row in results["secret_scan"]:
        assert row.text == texts[row.doc_id].replace("password=abcdefgh1", "[SECRET]")
        assert row.n_chars == len(row.text)


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert not any(run_pipeline_stages(spark, tmp_path, [], []).values())


def test_most_sample_documents_are_packed_into_full_sequences(spark, sample_tables):
    pieces = corpus_pipeline.run(spark, sample_tables).toPandas()
    assert (
        0.7
        < pieces.doc_id.nunique() / queries.load_table(spark, sample_tables).count()
        < 0.9
    )
    assert (pieces.groupby("sequence_id").length.sum().iloc[:-1] == 1024).all()
