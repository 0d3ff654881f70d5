"""From recordings to transcribed chunks, and the finished dataset.

The chain has four stages: vocals, chunks, enhanced chunks and transcripts.
Each keeps its output in a ``StageTable``, works on the recordings that the
stage before finished, and skips those that it finished itself. A run that
stops anywhere is carried on by the next one, which ends with the same rows as
a single undisturbed run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.functions.paths import base_name, parent_name
from parlance.operators import inference as host
from parlance.operators import signal as sig
from parlance.operators.baseline_models import LoudSampleCounter, MovingAverageSeparator, PeakNormaliser
from parlance.operators.stage_table import StageTable
from parlance.plans.crawl import episodes
from parlance.plans.inference import TEXT, VOCALS_COLUMNS, chunk_keys, separated_vocals, usable_length
from parlance.plans.inventory import file_scan_recursive
from parlance.plans.transcripts import transcripts_wide
from parlance.session import materialize, output_dir
from parlance.sources.tables import read_table

_CHUNK = "audio_id long, seg_no long, start long, end long, key string"
STAGES = {
    "vocals": VOCALS_COLUMNS,
    "chunks": f"{_CHUNK}, samples array<double>",
    "enhanced": f"{_CHUNK}, samples array<float>, error string",
    "transcripts": f"{_CHUNK}, text string, error string",
}
KEYS = ["audio_id", "seg_no"]


class SpeechCorpus:
    """The chain over one set of recordings, with its tables under ``path``.

    Every stage method does what is left to do and returns counts taken while
    it wrote: what went in and came out, what failed or was skipped, and the
    samples of its output at 16 kHz.
    """

    def __init__(
        self, spark: SparkSession, path: str, frames: DataFrame, recordings: DataFrame,
        separator: Callable = MovingAverageSeparator, enhancer: Callable = PeakNormaliser, recogniser: Callable = LoudSampleCounter,
    ) -> None:
        self.frames, self.recordings = frames, recordings
        self.separator, self.enhancer, self.recogniser = separator, enhancer, recogniser
        self.tables = {name: StageTable(spark, f"{path}/{name}", columns, "frame_no" if name == "vocals" else "seg_no") for name, columns in STAGES.items()}

    def vocals(self) -> dict[str, int]:
        """Vocals of all recordings with frames. One that the separator fails on
        stays unfinished, so that the next run tries it again."""
        table = self.tables["vocals"]
        todo = materialize(self.recordings.select("audio_id", "sample_rate").join(table.unfinished(self.frames), "audio_id"))
        vocals, failed = separated_vocals(self.frames, todo, self.separator, "separator")
        seen = table.add(vocals, todo.join(failed, "audio_id", "left_anti"), samples=F.sum(F.size("samples")))
        lost = failed.count()
        return {"rows_in": seen["recordings"] + lost, "rows_out": seen["recordings"], "failed": lost, "samples": seen["samples"]}

    def chunks(self) -> dict[str, int]:
        """Speech chunks of the vocals. A recording without speech is finished
        without rows."""
        table = self.tables["chunks"]
        todo = materialize(table.unfinished(self.tables["vocals"].finished()))
        mono = self.tables["vocals"].read(todo)
        segments = materialize(sig.speech_segments(sig.frame_energy(mono)))
        # Enhancers take single precision, so no more than that is shuffled.
        single = mono.withColumn("samples", F.col("samples").cast("array<float>"))
        cut = sig.slice_mono(segments, single).select(*KEYS, F.col("samples").cast("array<double>").alias("samples"))
        seen = table.add(chunk_keys(segments, self.recordings).join(cut, KEYS), todo, samples=F.sum(F.size("samples")))
        return {"rows_in": seen["recordings"], "rows_out": seen["rows"], "samples": seen["samples"]}

    def enhanced(self) -> dict[str, int]:
        """Every chunk through the enhancer; one that fails keeps its error."""
        table = self.tables["enhanced"]
        todo = materialize(table.unfinished(self.tables["chunks"].finished()))
        rows = host.map_waveforms(self.tables["chunks"].read(todo), [*KEYS, "start", "end", "key"], "enhancer", self.enhancer)
        good = F.col("error").isNull()
        seen = table.add(rows, todo, failed=F.count_if(~good), samples=F.sum(F.when(good, F.size("samples"))))
        return {"rows_in": seen["rows"], "rows_out": seen["rows"] - seen["failed"], "failed": seen["failed"], "samples": seen["samples"]}

    def transcripts(self) -> dict[str, int]:
        """Text of every enhanced chunk of one to thirty seconds. All chunks
        have a row; ``error`` tells which model failed on it."""
        table = self.tables["transcripts"]
        todo = materialize(table.unfinished(self.tables["enhanced"].finished()))
        chunks = self.tables["enhanced"].read(todo)
        good = F.col("error").isNull()
        texts = host.recognise(chunks.where(good & usable_length()), KEYS, ["samples"], "recogniser", self.recogniser, TEXT)
        texts = texts.select(*KEYS, "text", F.col("error").alias("refused"))
        rows = chunks.drop("samples").join(texts, KEYS, "left")
        rows = rows.withColumn("error", F.coalesce("error", "refused"))
        length, read = F.col("end") - F.col("start"), F.col("text").isNotNull()
        seen = table.add(
            rows, todo, given=F.count_if(good | F.col("refused").isNotNull()), skipped=F.count_if(good & ~usable_length()),
            failed=F.count_if(F.col("refused").isNotNull()), texts=F.count_if(read), samples=F.sum(F.when(read, length)),
        )
        return {"rows_in": seen["given"], "rows_out": seen["texts"], "failed": seen["failed"], "skipped": seen["skipped"], "samples": seen["samples"]}

    def run(self) -> dict[str, dict[str, int]]:
        """All stages in order, with the counts of each."""
        return {name: getattr(self, name)() for name in STAGES}


def speech_corpus_job(
    spark: SparkSession, root: str,
    separator: Callable = MovingAverageSeparator, enhancer: Callable = PeakNormaliser, recogniser: Callable = LoudSampleCounter,
) -> DataFrame:
    """Separate, cut, enhance and transcribe all recordings not yet done.

    One row per speech segment of every finished recording: ``text`` is null if
    the chunk is outside one to thirty seconds or if a model failed on it.
    """
    frames, recordings = read_table(spark, root, "frames"), read_table(spark, root, "recordings")
    corpus = SpeechCorpus(spark, output_dir(spark, "speech_corpus", root), frames, recordings, separator, enhancer, recogniser)
    corpus.run()
    return corpus.tables["transcripts"].read()


def corpus_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """What each stage of a fresh run took in, gave out, failed on and skipped,
    and the seconds of audio left. Four rows, counted while the stages wrote."""
    frames, recordings = read_table(spark, root, "frames"), read_table(spark, root, "recordings")
    counts = SpeechCorpus(spark, output_dir(spark, f"speech_corpus_{uuid.uuid4().hex}", root), frames, recordings).run()
    rows = [(name, c["rows_in"], c["rows_out"], c.get("failed", 0), c.get("skipped", 0), c["samples"] / sig.TARGET_RATE) for name, c in counts.items()]
    return spark.createDataFrame(rows, "stage string, rows_in long, rows_out long, failed long, skipped long, seconds_out double")


def speech_dataset(files: DataFrame, episodes: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Every enhanced chunk with its episode, its place and its transcripts.

    ``files`` has ``path`` and ``duration_s``, once for each file. A chunk lies
    in the folder ``<pid>-<eid>`` of its episode, and its name gives number,
    start and end. Files, episodes and transcripts that do not match leave
    their columns null.
    """
    number = r"^[0-9]+-([0-9]+)-([0-9]+)\.mp3$"
    place = lambda k: F.nullif(F.regexp_extract(base_name(F.col("path")), number, k), F.lit("")).try_cast("bigint")
    folders = episodes.where("pid is not null").groupBy(F.concat_ws("-", "pid", "eid").alias("folder")).agg(F.min(F.struct("eid", "title", "date")).alias("episode"))
    rows = files.select("path", "duration_s", parent_name(F.col("path")).alias("folder"), place(1).alias("start"), place(2).alias("end"))
    texts = transcripts.select(F.col("audio_file").alias("path"), "tagged_lang", "tagged_text", "large_text", "yue_text")
    return rows.join(folders, "folder", "left").join(texts, "path", "left").select(
        "path", "episode.eid", "episode.title", "episode.date", "start", "end", "duration_s", "tagged_lang", "tagged_text", "large_text", "yue_text"
    )


def speech_dataset_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the finished speech dataset; a rerun replaces it."""
    table = output_dir(spark, "speech_dataset", root)
    rows = speech_dataset(file_scan_recursive(spark, root), episodes(spark, root), transcripts_wide(spark, root))
    rows.write.mode("overwrite").parquet(table)
    return spark.read.schema(rows.schema).parquet(table)
