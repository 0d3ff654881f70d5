"""Streaming jobs end equal to their batch forms, whatever the arrival order.

Each table is cut into shuffled files (so later files hold older rows) with
some rows repeated in a later file. The files are ingested in two runs, the
first seeing only part of them (a stop and restart); a third run over the
same files must read nothing new.
"""

import os
import shutil
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from parlance.operators.downloads import retry_outcome
from parlance.operators.transcripts import results_upsert
from parlance.sources.tables import read_table
from parlance.streaming import ingest

from .conftest import data_root


def split_into_files(src: str, folder: str, pieces: int, seed: int) -> list[str]:
    """Write ``src`` as ``pieces`` shuffled files, repeating a few rows later."""
    table = pq.read_table(src)
    rng = np.random.default_rng(seed)
    order = rng.permutation(table.num_rows)
    parts = np.array_split(order, pieces)
    names = []
    for i, idx in enumerate(parts):
        rows = table.take(pa.array(idx))
        if i > 0 and len(parts[i - 1]):
            again = parts[i - 1][: max(1, len(parts[i - 1]) // 20)]
            rows = pa.concat_tables([rows, table.take(pa.array(again))])
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(rows, name)
        names.append(name)
    return names


def staged(src: str, pieces: int, seed: int):
    """(input folder, later files): the first half is in place, the rest held back."""
    scratch = tempfile.mkdtemp(prefix="stream-src-")
    held = tempfile.mkdtemp(prefix="stream-held-")
    names = split_into_files(src, held, pieces, seed)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    first, later = names[: pieces // 2], names[pieces // 2:]
    for n in first:
        shutil.copy(n, inbox)
    return inbox, later


def release(inbox: str, later: list[str]) -> None:
    for n in later:
        shutil.copy(n, inbox)


def assert_frames_equal(a, b):
    assert sorted(a.columns) == sorted(b.columns)
    cols = a.columns
    left = sorted(tuple(r) for r in a.select(*cols).collect())
    right = sorted(tuple(r) for r in b.select(*cols).collect())
    assert left == right


def test_a_stop_in_a_micro_batch_loses_and_repeats_nothing(spark):
    root = data_root("sf0.01")
    inbox, later = staged(f"{root}/asr_outputs.parquet", 6, 5)
    out = tempfile.mkdtemp(prefix="stream-out-")
    table = ingest.results_ingest(f"{out}/table", f"{out}/ckpt")
    table.run(spark, inbox)
    release(inbox, later)
    taken = spark.read.parquet(inbox).count()
    last = spark.read.parquet(later[-1]).first()["output_id"]
    whole, table.prepare = table.prepare, lambda rows: whole(rows).where(F.when(F.col("output_id") == last, F.raise_error(F.lit("stopped")).isNull()).otherwise(True))
    with pytest.raises(StreamingQueryException, match="stopped"):
        table.run(spark, inbox, max_files=1)
    assert 0 < table.rows(spark).count() < taken
    table.prepare = whole
    table.run(spark, inbox, max_files=1)
    assert table.rows(spark).count() == taken
    assert_frames_equal(table.current(spark), results_upsert(read_table(spark, root, "asr_outputs")))


def test_a_stream_without_rows_gives_an_empty_table(spark, tmp_path):
    read_table(spark, data_root("sf0.01"), "fetch_log").limit(0).write.parquet(str(tmp_path / "in"))
    table = ingest.fetch_ledger(str(tmp_path / "table"), str(tmp_path / "ckpt"))
    table.run(spark, str(tmp_path / "in"))
    assert table.current(spark).count() == 0
