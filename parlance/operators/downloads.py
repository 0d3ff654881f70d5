"""Download stage: media names and paths, the attempt ledger, artifact state.

An attempt succeeds when it did not raise (``error`` is null); the response
status is not checked, as the downloader never checked it either. A response
smaller than 1000 bytes is treated as an error page and dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.functions.paths import base_name, extension
from parlance.session import materialize

TOO_SMALL_BYTES = 1000
MIN_VALID_SECONDS = 10


def unique_attempts(fetch_log: DataFrame) -> DataFrame:
    """Attempt rows logged twice are exact copies: keep one per attempt_id."""
    return fetch_log.dropDuplicates(["attempt_id"])


def retry_outcome(fetch_log: DataFrame) -> DataFrame:
    """Per episode: attempts, errors, last good response and its state.

    One aggregation per episode; every aggregate is partial, so an episode
    with a huge number of attempts is combined map-side first.
    """
    att = unique_attempts(fetch_log)
    ok = F.col("error").isNull()
    last_ok = F.max(F.when(ok, F.struct("attempted_at", "attempt_id", "bytes")))
    agg = att.groupBy("episode_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(~ok, F.lit(1))).alias("errors"),
        last_ok.alias("last_ok"),
    )
    state = (
        F.when(F.col("last_ok").isNull(), "failed")
        .when(F.col("last_ok.bytes") < TOO_SMALL_BYTES, "too_small")
        .otherwise("ok")
    )
    return agg.select(
        "episode_id",
        F.col("attempts").cast("bigint"),
        F.col("errors").cast("bigint"),
        F.col("last_ok.attempted_at").alias("last_ok_at"),
        F.col("last_ok.bytes").alias("last_ok_bytes"),
        state.alias("state"),
    )


def retry_sweep(fetch_log: DataFrame) -> DataFrame:
    """Episodes whose first pass never succeeded, and whether a later pass did.

    Attempts in attempt_id order form passes; a pass starts at every
    attempt_no = 1 (and at the episode's first attempt). Pass 1 is therefore
    every attempt before ``s2``, the first attempt_no = 1 after the episode's
    first attempt. Both boundaries come from per-episode aggregates joined
    back, so no window has to hold all attempts of one episode. Their size is
    known when the joins are planned: they are sent to all tasks while small,
    and an episode with very many attempts is split over tasks otherwise.
    """
    att = unique_attempts(fetch_log).select(
        "episode_id", "attempt_id", "attempt_no", F.col("error").isNull().alias("ok")
    )
    first = materialize(att.groupBy("episode_id").agg(F.min("attempt_id").alias("first_id")))
    later_start = (F.col("attempt_no") == 1) & (F.col("attempt_id") > F.col("first_id"))
    bounds = materialize(
        att.join(first, "episode_id")
        .groupBy("episode_id")
        .agg(
            F.min(F.when(later_start, F.col("attempt_id"))).alias("s2"),
            F.count(F.when(later_start, F.lit(1))).alias("later_passes"),
        )
    )
    in_first = F.col("s2").isNull() | (F.col("attempt_id") < F.col("s2"))
    per_ep = (
        att.join(bounds, "episode_id")
        .groupBy("episode_id")
        .agg(
            F.count(F.when(in_first, F.lit(1))).alias("first_pass_attempts"),
            F.max(in_first & F.col("ok")).alias("first_ok"),
            F.max(~in_first & F.col("ok")).alias("recovered"),
            F.first("later_passes").alias("later_passes"),
        )
    )
    return per_ep.where(~F.col("first_ok")).select(
        "episode_id",
        F.col("first_pass_attempts").cast("bigint"),
        F.col("later_passes").cast("bigint"),
        F.col("recovered"),
    )


def media_name_parts(episodes: DataFrame) -> DataFrame:
    """File name and extension of each episode's media URL."""
    named = episodes.where(F.col("mediafile").isNotNull()).select(
        "eid", base_name(F.col("mediafile")).alias("file_name")
    )
    return named.select("eid", "file_name", extension(F.col("file_name")).alias("ext"))


def episode_paths(episodes: DataFrame) -> DataFrame:
    """``(eid, pid, url, raw_path, path_16k)`` of every episode with a media URL.

    The 16 kHz path swaps the folder and replaces every occurrence of the
    extension with '.mp3'; with no extension '.mp3' is appended.
    """
    with_ext = episodes.where(F.col("mediafile").isNotNull()).select(
        "eid", "pid", F.col("mediafile").alias("url"),
        extension(base_name(F.col("mediafile"))).alias("ext"),
    )
    raw = F.concat(F.lit("audios/"), F.col("pid"), F.lit("-"), F.col("eid"), F.col("ext"))
    swapped = F.replace(raw, F.lit("audios/"), F.lit("audios_16k/"))
    path_16k = F.when(F.col("ext") == "", F.concat(swapped, F.lit(".mp3"))).otherwise(
        F.replace(swapped, F.col("ext"), F.lit(".mp3"))
    )
    return with_ext.select("eid", "pid", "url", raw.alias("raw_path"), path_16k.alias("path_16k"))


def artifact_paths(episodes: DataFrame) -> DataFrame:
    """Raw download path and 16 kHz mono path of each episode."""
    return episode_paths(episodes).select("eid", "raw_path", "path_16k")


def artifact_states(paths: DataFrame, media_files: DataFrame) -> DataFrame:
    """Per episode: valid, too_small or fetch, from the file inventory.

    Both files of an episode (raw and 16 kHz) are looked up in one join: the
    episode lists its two paths, the inventory is joined once, and size and
    duration are folded back per episode. Extra columns of ``paths`` (such as
    the media URL) are carried through.
    """
    extra = [c for c in paths.columns if c not in ("eid", "raw_path", "path_16k")]
    wanted = paths.where(F.col("raw_path").isNotNull() & F.col("path_16k").isNotNull()).select(
        "eid", "raw_path", "path_16k", *extra,
        F.explode(
            F.array(
                F.struct(F.lit("raw").alias("kind"), F.col("raw_path").alias("path")),
                F.struct(F.lit("16k").alias("kind"), F.col("path_16k").alias("path")),
            )
        ).alias("x"),
    ).select("eid", "raw_path", "path_16k", *extra, "x.kind", "x.path")
    inventory = media_files.select("path", "length", "duration_s")
    folded = (
        wanted.join(inventory, "path", "left")
        .groupBy("eid")
        .agg(
            F.first("raw_path").alias("raw_path"),
            *[F.first(c).alias(c) for c in extra],
            F.max(F.when(F.col("kind") == "raw", F.col("length"))).alias("size"),
            F.max(F.when(F.col("kind") == "16k", F.col("duration_s"))).alias("dur"),
        )
    )
    duration = F.coalesce(F.col("dur"), F.lit(0.0))
    state = (
        F.when((F.col("size") > TOO_SMALL_BYTES) & (duration > MIN_VALID_SECONDS), "valid")
        .when(F.col("size").isNotNull() & (F.col("size") < TOO_SMALL_BYTES), "too_small")
        .otherwise("fetch")
    )
    return folded.select(
        "eid", "raw_path", "size", duration.alias("duration"), state.alias("state"), *extra
    )


def download_todo(states: DataFrame, outcome: DataFrame) -> DataFrame:
    """Episodes whose audio must be fetched, with URL, target and prior state.

    ``states`` are artifact states carrying the media URL as ``url``.
    """
    todo = states.where(F.col("state").isin("fetch", "too_small")).select(
        "eid", "url", "raw_path", "state"
    )
    prior = outcome.select(
        F.col("episode_id").alias("_eid_num"), F.col("state").alias("prior_state")
    )
    return (
        todo.withColumn("_eid_num", F.col("eid").try_cast("bigint"))
        .join(prior, "_eid_num", "left")
        .select("eid", "url", "raw_path", "state", "prior_state")
    )
