"""The whole pipeline on the smallest tables, on copies and on no documents."""

import corpus_pipeline
from parlance.llm import queries, sentencepiece_codec
from parlance.sources.tables import read_table
from tests.conftest import data_root


def test_every_stage_keeps_the_columns_and_ends_in_tokens(spark):
    root = data_root("sf0.001")
    docs = read_table(spark, root, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), root).columns == docs.columns
    out = corpus_pipeline.run(spark, root)
    assert out.columns == ["doc_id", "token_ids", "token_starts", "token_ends"]
    assert 0 < out.count() < docs.count()


def test_a_text_with_many_copies_comes_out_once(spark, tmp_path):
    docs = read_table(spark, data_root("sf0.001"), "documents").where("lang = 'en'")
    # A song made up for this test.
    song = "The river and the stone\nwere waiting for the rain\n\nOh the garden of the morning\nthat is where they all remain\n\nOh the garden of the morning"
    copies = spark.createDataFrame([(10_000 + k, song, "en", "made", len(song)) for k in range(12)], docs.schema)
    docs.union(copies).write.parquet(str(tmp_path / "documents.parquet"))
    read_table(spark, data_root("sf0.001"), "benchmark").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).where("doc_id >= 10000").collect()
    model = sentencepiece_codec.SentencePieceModel.load(queries.tokenizer_model())
    assert [(r.doc_id, model.decode(r.token_ids)) for r in out] == [(10_000, song)]


def test_common_lines_of_code_stay_and_shared_passages_go(spark):
    # Small programs and a notice, made up for this test.
    notice = "Copies of this file may be shared by all who keep this notice.\nNo promise is made that it does what you need."
    code = [f"def f{k}(x):\n    if x > 5:\n        return x\n    else:\n        return 5" for k in range(12)]
    rows = [(k, c, "en", "made", len(c)) for k, c in enumerate(code)] + [(20 + k, f"{notice}\nown words {k}", "en", "made", 1) for k in range(12)]
    schema = "doc_id long, text string, lang string, row_key string, size long"  # columns named like the stage's own
    kept = {r.doc_id: r.text for r in corpus_pipeline.own_lines(spark, spark.createDataFrame(rows, schema), "").collect()}
    assert [kept[k] for k in range(12)] == code
    assert kept[20] == f"{notice}\nown words 0" and all(kept[20 + k] == f"own words {k}" for k in range(1, 12))
