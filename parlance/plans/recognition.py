"""Recognition runs that go on where the last one stopped."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlance.functions.text import language_tag, strip_rich_tags
from parlance.operators import inference as host
from parlance.operators import signal as sig
from parlance.operators.baseline_models import LoudSampleCounter, LoudSeconds
from parlance.operators.guided_decoding import HEARD, GuidedDecoder, audio_windows, load_scorer, whole_recordings
from parlance.operators.lm import model_table
from parlance.operators.transcripts import decode_tokens, decoder_start, tagged_asr_results
from parlance.plans.inference import TEXT
from parlance.plans.lm import arpa_load
from parlance.plans.transcripts import merged_results, token_results
from parlance.session import materialize, output_dir
from parlance.sources.csv_cache import SavedResults
from parlance.sources.tables import read_table


def recording_files(frames: DataFrame, recordings: DataFrame) -> DataFrame:
    """``key``, ``audio_id`` and ``seconds`` of every audio file with frames.

    The key is the recording's path, or its id if it has none. Of several
    recordings with one key the smallest id counts.
    """
    known = recordings.join(frames.select("audio_id").distinct(), "audio_id", "left_semi")
    key = F.coalesce("path", F.col("audio_id").cast("string")).alias("key")
    files = known.groupBy(key).agg(F.min(F.struct("audio_id", "sample_rate")).alias("r")).select("key", "r.*")
    seconds = F.col("n_samples") / F.col("sample_rate")
    return files.join(sig.sample_counts(frames), "audio_id").select("key", "audio_id", seconds.alias("seconds"))


def whole_audio(frames: DataFrame, recordings: DataFrame, files: DataFrame) -> DataFrame:
    """``key`` and all mono samples at 16 kHz of each of these files, one row a
    file. For files of bounded length only."""
    wanted = sig.join_recordings(frames, files.select("audio_id"), "left_semi")
    mono = sig.mono_16k(wanted, recordings)
    parts = mono.groupBy("audio_id").agg(F.sort_array(F.collect_list(F.struct("frame_no", "samples"))).alias("parts"))
    return parts.join(files, "audio_id").select("key", F.flatten("parts.samples").alias("samples"))


def transcription_job(
    spark: SparkSession,
    root: str,
    factory: Callable = partial(LoudSampleCounter, prefix="<|yue|>"),
    model_name: str = "tagged-recogniser",
    low: float = 1.0,
    high: float = 30.0,
) -> DataFrame:
    """Recognise every audio file without a saved result; save old and new ones.

    Files of ``low`` to under ``high`` seconds go to the model, whose text may
    hold rich tags. Results are kept as CSV files (``key``, ``lang``, ``text``)
    together with those that the tagged recogniser saved before, and a file
    with a result there never goes to the model again. Files that the model
    fails on have no result; they are listed in a table of their own and tried
    again by the next run.
    """
    frames, recordings = read_table(spark, root, "frames"), read_table(spark, root, "recordings")
    results = SavedResults(spark, output_dir(spark, "transcriptions_csv", root), "key string, lang string, text string")
    before = tagged_asr_results(merged_results(spark, root)).join(results.read(), "key", "left_anti")
    before = materialize(before)

    files = recording_files(frames, recordings).where((F.col("seconds") >= low) & (F.col("seconds") < high))
    todo = materialize(files.join(results.read().unionByName(before), "key", "left_anti"))
    found = materialize(host.recognise(whole_audio(frames, recordings, todo), ["key"], ["samples"], model_name, factory, TEXT))
    good, failed = host.split_errors(found)
    results.add(before.unionByName(good.select("key", language_tag(F.col("text")).alias("lang"), strip_rich_tags(F.col("text")).alias("text"))))
    failed.select("key", "error").write.mode("overwrite").parquet(output_dir(spark, "transcriptions_failed", root))
    return results.read()


class TokenRun:
    """One run of a recogniser that gives token ids, over the files it has not
    transcribed yet.

    Its results are CSV files (``audio_file``, ``transcription``), to which the
    saved results of ``model`` are added first. Failures are listed in a table
    of their own and tried again by the next run.
    """

    def __init__(self, spark: SparkSession, root: str, model: str) -> None:
        self.spark, self.root, self.model = spark, root, model
        self.results = SavedResults(spark, output_dir(spark, f"{model}_csv", root), "audio_file string, transcription string")
        saved = token_results(spark, root).where(F.col("model") == model).select("audio_file", "transcription")
        self.results.add(materialize(saved.where("transcription is not null").join(self.results.read(), "audio_file", "left_anti")))
        self.frames, recordings = read_table(spark, root, "frames"), read_table(spark, root, "recordings")
        files = recording_files(self.frames, recordings).withColumnRenamed("key", "audio_file")
        self.todo = materialize(files.join(self.results.read(), "audio_file", "left_anti").select("audio_file", "audio_id"))
        wanted = sig.join_recordings(self.frames, self.todo.select("audio_id"), "left_semi")
        self.windows = audio_windows(sig.mono_16k(wanted, recordings))

    def hear(self, windows: DataFrame, name: str, factory: Callable) -> DataFrame:
        """What the model hears in each whole recording, or its error."""
        outputs = T.StructType.fromDDL(HEARD)
        return whole_recordings(host.recognise(windows, ["audio_id", "seg_no"], ["samples"], name, factory, outputs, n=8))

    def save(self, found: DataFrame) -> DataFrame:
        """Keep the text of ``found`` (``audio_id``, ``token_ids``, ``error``);
        returns all results. Ids that the vocabulary lacks are an error."""
        found = materialize(found.join(self.todo, "audio_id"))
        good, failed = host.split_errors(found)
        rows = good.select(F.col("audio_id").alias("output_id"), "audio_file", F.lit(self.model).alias("model"), "token_ids")
        texts = materialize(decode_tokens(rows, read_table(self.spark, self.root, "token_vocab")))
        self.results.add(texts.where(F.size("bad_ids") == 0).select("audio_file", F.col("text").alias("transcription")))
        unknown = texts.where(F.size("bad_ids") > 0).select("audio_file", F.lit("unknown token ids").alias("error"))
        failed.select("audio_file", "error").unionByName(unknown).write.mode("overwrite").parquet(output_dir(self.spark, f"{self.model}_failed", self.root))
        return self.results.read()


def prompted_transcription_job(
    spark: SparkSession,
    root: str,
    factory: Callable = partial(LoudSeconds, tokens=5000),
    model_name: str = "prompted-recogniser",
) -> DataFrame:
    """Recognise every audio file without a saved result of the prompted
    recogniser; save old and new ones.

    A spoken prompt and half a second of silence go before each recording, and
    the decoder starts from the prompt's text: ``factory`` gets the start ids as
    ``start_ids``. Recordings are heard in windows of 30 seconds, so that long
    ones spread over tasks.
    """
    run = TokenRun(spark, root, "asr-large")
    prompts = read_table(spark, root, "decoder_prompts").where(F.col("model") == run.model)
    start = prompts.select(decoder_start().alias("ids")).first().ids
    first = sig.prompt_prefix_concat(run.windows.where("seg_no = 0"), sig.prompt_samples(run.frames)).drop("n")
    windows = first.unionByName(run.windows.where("seg_no > 0"))
    heard = run.hear(windows, model_name, partial(factory, start_ids=tuple(start)))
    return run.save(heard.withColumnRenamed("heard", "token_ids"))


def lm_guided_transcription_job(
    spark: SparkSession,
    root: str,
    factory: Callable = LoudSeconds,
    decoder: Callable = GuidedDecoder,
    model_name: str = "guided-recogniser",
) -> DataFrame:
    """Recognise every audio file without a saved result of the recogniser that
    a language model guides; save old and new ones.

    ``factory`` makes the model that hears the windows of a recording. What it
    heard, one number a second, goes to the ``decoder``, which chooses word by
    word and asks the language model about each candidate after all words
    chosen before.
    """
    run = TokenRun(spark, root, "asr-yue")
    heard = materialize(run.hear(run.windows, model_name, factory))
    good, failed = host.split_errors(heard)
    scorer = spark.sparkContext.broadcast(load_scorer(materialize(model_table(arpa_load(spark, root)))))
    tokens = T.StructType.fromDDL("token_ids array<int>")
    found = host.recognise(good, ["audio_id"], ["heard"], f"{model_name}-decoder", partial(decoder, scorer), tokens)
    return run.save(found.unionByName(failed.select("audio_id", F.lit(None).cast("array<int>").alias("token_ids"), "error")))
