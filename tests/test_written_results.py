"""Files that jobs leave behind, read back."""

from parlance.plans import signal, transcripts
from parlance.session import output_dir
from tests.conftest import data_root


def test_result_files_hold_the_returned_rows_exactly(spark):
    root = data_root("sf0.01")
    for job, name in ((transcripts.tagged_asr_results, "results_tagged_csv"), (transcripts.token_asr_results, "results_token_csv")):
        rows = job(spark, root)
        read = spark.read.schema(rows.schema).options(**transcripts.RESULT_FILE, multiLine="true", emptyValue="").csv(output_dir(spark, name, root))
        plain = lambda df: sorted(tuple(v or "" for v in r) for r in df.select(*rows.columns).collect())
        assert plain(read) == plain(rows)


def test_chunk_folders_stay_text_and_hold_the_chunks(spark):
    root = data_root("sf0.001")
    table = signal.chunk_build_job(spark, root)
    assert dict(table.dtypes)["folder"] == "string"
    key = lambda df: sorted((r.name, r.folder, r.start, r.end, len(r.samples)) for r in df.collect())
    assert key(table) == key(signal.chunks(spark, root))
