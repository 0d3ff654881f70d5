"""Transcript jobs: merged results, per-model result files, decoded tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlance.operators import transcripts as ops
from parlance.session import output_dir
from parlance.sources.csv_cache import RESULT_FILE
from parlance.sources.tables import read_table


def _outputs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "asr_outputs")


def _vocab(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "token_vocab")


def merged_results(spark: SparkSession, root: str) -> DataFrame:
    return ops.results_upsert(_outputs(spark, root))


def results_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Write the merged results table; rerunning gives the same table."""
    table = output_dir(spark, "results", root)
    merged_results(spark, root).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def lang_tag_priority(spark: SparkSession, root: str) -> DataFrame:
    return ops.lang_tag_priority(_outputs(spark, root))


def strip_rich_tags(spark: SparkSession, root: str) -> DataFrame:
    return ops.strip_tags(_outputs(spark, root))


def tagged_asr_results(spark: SparkSession, root: str) -> DataFrame:
    """Write the tagged recogniser's results file (key, lang, text)."""
    rows = ops.tagged_asr_results(merged_results(spark, root))
    rows.write.mode("overwrite").options(**RESULT_FILE).csv(output_dir(spark, "results_tagged_csv", root))
    return rows


def detokenize(spark: SparkSession, root: str) -> DataFrame:
    return ops.detokenize(_outputs(spark, root), _vocab(spark, root))


def token_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return ops.token_quarantine(_outputs(spark, root), _vocab(spark, root))


def token_results(spark: SparkSession, root: str) -> DataFrame:
    return ops.token_asr_results(merged_results(spark, root), _vocab(spark, root))


def token_asr_results(spark: SparkSession, root: str) -> DataFrame:
    """Write one results file per token-based model (audio_file, transcription)."""
    rows = token_results(spark, root)
    rows.write.mode("overwrite").partitionBy("model").options(**RESULT_FILE).csv(output_dir(spark, "results_token_csv", root))
    token_quarantine(spark, root).write.mode("overwrite").parquet(
        output_dir(spark, "token_quarantine", root)
    )
    return rows


def transcripts_wide(spark: SparkSession, root: str) -> DataFrame:
    merged = merged_results(spark, root)
    return ops.transcripts_wide(
        ops.tagged_asr_results(merged), ops.token_asr_results(merged, _vocab(spark, root))
    )


def transcript_consensus(spark: SparkSession, root: str) -> DataFrame:
    """Write the transcript of each audio file that agrees best with the others."""
    table = output_dir(spark, "transcript_consensus", root)
    ops.transcript_consensus(transcripts_wide(spark, root)).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def decoder_prompt_ids(spark: SparkSession, root: str) -> DataFrame:
    """Decoder input ids of every token-based result, by its model's prompt."""
    return ops.decoder_prompt_ids(_outputs(spark, root), read_table(spark, root, "decoder_prompts"))


def checkpoint_marks(spark: SparkSession, root: str) -> DataFrame:
    return ops.checkpoint_marks(_outputs(spark, root))


# --- reference SQL (DuckDB) ---------------------------------------------------

_UNIQUE_OUTPUTS = "(SELECT DISTINCT * FROM asr_outputs)"

_LANG_EXPR = """coalesce(
  CASE WHEN contains(raw_text, '<|zn|>') THEN 'zn' END,
  CASE WHEN contains(raw_text, '<|en|>') THEN 'en' END,
  CASE WHEN contains(raw_text, '<|yue|>') THEN 'yue' END,
  CASE WHEN contains(raw_text, '<|ja|>') THEN 'ja' END,
  CASE WHEN contains(raw_text, '<|ko|>') THEN 'ko' END,
  CASE WHEN contains(raw_text, '<|nospeech|>') THEN 'nospeech' END)"""

_CLEAN_EXPR = """trim(regexp_replace(regexp_replace(raw_text, '(?s)<\\|.*?\\|>', '', 'g'),
  '[ \\t\\r\\n]+', ' ', 'g'), ' ')"""

_MERGED = f"""(SELECT * FROM {_UNIQUE_OUTPUTS}
  QUALIFY row_number() OVER (PARTITION BY model, audio_file ORDER BY written_at, output_id) = 1)"""

RESULTS_UPSERT_SQL = f"""
SELECT model, audio_file, output_id, written_at, raw_text, token_ids FROM {_MERGED}
"""

LANG_TAG_PRIORITY_SQL = f"""
SELECT output_id, {_LANG_EXPR} AS lang FROM {_UNIQUE_OUTPUTS} WHERE raw_text IS NOT NULL
"""

STRIP_RICH_TAGS_SQL = f"""
SELECT output_id, {_CLEAN_EXPR} AS text FROM {_UNIQUE_OUTPUTS} WHERE raw_text IS NOT NULL
"""

TAGGED_ASR_RESULTS_SQL = f"""
SELECT audio_file AS key, {_LANG_EXPR} AS lang, {_CLEAN_EXPR} AS text
FROM {_MERGED} WHERE model = 'asr-tagged'
"""

_DECODED = f"""(
  WITH rows AS (SELECT * FROM {_UNIQUE_OUTPUTS} WHERE token_ids IS NOT NULL),
  toks AS (
    SELECT r.output_id, t.pos, t.id FROM rows r,
      LATERAL (SELECT unnest(r.token_ids) AS id, generate_subscripts(r.token_ids, 1) AS pos) t
  ),
  looked AS (
    SELECT k.output_id, k.pos, k.id, v.piece, v.special FROM toks k
    LEFT JOIN token_vocab v ON v.token_id = k.id
  ),
  agg AS (
    SELECT output_id,
      coalesce(string_agg(CASE WHEN piece IS NOT NULL AND NOT special THEN piece END, '' ORDER BY pos), '') AS text,
      list(id ORDER BY pos) FILTER (WHERE piece IS NULL) AS bad_ids
    FROM looked GROUP BY output_id
  )
  SELECT r.*, coalesce(a.text, '') AS text, a.bad_ids FROM rows r LEFT JOIN agg a USING (output_id)
)"""

DETOKENIZE_SQL = f"""
SELECT output_id, text FROM {_DECODED} WHERE bad_ids IS NULL OR len(bad_ids) = 0
"""

TOKEN_QUARANTINE_SQL = f"""
SELECT output_id, audio_file, model, bad_ids FROM {_DECODED} WHERE len(bad_ids) > 0
"""

TOKEN_ASR_RESULTS_SQL = f"""
SELECT m.model, m.audio_file, d.text AS transcription
FROM {_MERGED} m JOIN {_DECODED} d USING (output_id)
WHERE m.model IN ('asr-large', 'asr-yue') AND (d.bad_ids IS NULL OR len(d.bad_ids) = 0)
"""

TRANSCRIPTS_WIDE_SQL = f"""
WITH tagged AS (
  SELECT audio_file, {_LANG_EXPR} AS lang, {_CLEAN_EXPR} AS text FROM {_MERGED} WHERE model = 'asr-tagged'
), tok AS ({TOKEN_ASR_RESULTS_SQL}),
files AS (SELECT audio_file FROM tagged UNION SELECT audio_file FROM tok)
SELECT f.audio_file, t.lang AS tagged_lang, t.text AS tagged_text,
       l.transcription AS large_text, y.transcription AS yue_text,
       CAST((t.text IS NOT NULL)::INT + (l.transcription IS NOT NULL)::INT
            + (y.transcription IS NOT NULL)::INT AS INTEGER) AS n_models
FROM files f
LEFT JOIN tagged t USING (audio_file)
LEFT JOIN (SELECT * FROM tok WHERE model = 'asr-large') l USING (audio_file)
LEFT JOIN (SELECT * FROM tok WHERE model = 'asr-yue') y USING (audio_file)
"""

CHECKPOINT_MARKS_SQL = f"""
WITH h AS (
  SELECT model, date_trunc('hour', written_at) AS hour, count(*) AS added
  FROM {_UNIQUE_OUTPUTS} GROUP BY 1, 2
), c AS (
  SELECT *, sum(added) OVER (PARTITION BY model ORDER BY hour) AS cum FROM h
)
SELECT model, CAST(hour AS TIMESTAMP) AS hour, added, CAST(cum AS BIGINT) AS cum,
       cum > 0 AND cum % 100 = 0 AS as_written,
       floor(cum / 100) > floor((cum - added) / 100) AS crossed
FROM c
"""

DECODER_PROMPT_IDS_SQL = """
SELECT DISTINCT o.output_id, o.model, o.audio_file,
       list_concat(list_concat([50258, p.language_id, 50359, 50363], p.text_ids),
                   CASE WHEN p.blank_id IS NULL THEN [] ELSE [p.blank_id] END) AS decoder_input_ids
FROM asr_outputs o JOIN decoder_prompts p USING (model) WHERE o.token_ids IS NOT NULL
"""
