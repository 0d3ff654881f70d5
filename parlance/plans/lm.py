"""Language-model jobs over decoder beam states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.operators import lm as ops
from parlance.operators.lm_build import build_lm, sentences
from parlance.operators.transcripts import TOKEN_MODELS
from parlance.plans.transcripts import merged_results
from parlance.session import materialize, output_dir
from parlance.sources.arpa import load_arpa, load_arpa_text, write_arpa_text
from parlance.sources.tables import read_table


def _steps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "decoder_steps")


def arpa_load(spark: SparkSession, root: str) -> DataFrame:
    return load_arpa(read_table(spark, root, "arpa_lines"))


def lm_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the decoder's trigram model from the saved token transcripts, write
    it as ARPA text and load it by its path."""
    saved = merged_results(spark, root).where(F.col("model").isin(*TOKEN_MODELS))
    path = output_dir(spark, "transcripts_arpa", root)
    write_arpa_text(materialize(build_lm(materialize(sentences(saved, read_table(spark, root, "token_vocab"))))), path)
    return load_arpa_text(spark, path)


def _model(spark: SparkSession, root: str) -> DataFrame:
    """The model keyed by word ids, parsed once and written to the checkpoint
    folder: the scoring joins and size checks read it several times."""
    return materialize(ops.model_table(arpa_load(spark, root)))


def lm_topk_candidates(spark: SparkSession, root: str) -> DataFrame:
    return ops.lm_topk_candidates(_steps(spark, root))


def lm_start_gate(spark: SparkSession, root: str) -> DataFrame:
    return ops.lm_start_gate(_steps(spark, root))


def ngram_backoff_score(spark: SparkSession, root: str) -> DataFrame:
    return ops.ngram_backoff_score(_steps(spark, root), _model(spark, root))


def ngram_prefix_score(spark: SparkSession, root: str) -> DataFrame:
    return ops.ngram_prefix_score(_steps(spark, root), _model(spark, root))


def prefix_score_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return ops.prefix_score_dedupe(_steps(spark, root), _model(spark, root))


def lm_shallow_fusion(spark: SparkSession, root: str) -> DataFrame:
    return ops.lm_shallow_fusion(_steps(spark, root), _model(spark, root))


def fused_best_token(spark: SparkSession, root: str) -> DataFrame:
    return ops.fused_best_token(lm_shallow_fusion(spark, root))


# --- reference SQL (DuckDB) ---------------------------------------------------
# Back-off written out for a trigram model: try the trigram, else the
# context's back-off plus the bigram, else the bigram context's back-off
# plus the unigram.

ARPA_LOAD_SQL = """
WITH marks AS (
  SELECT line_no, regexp_matches(line, '^\\\\[0-9]+-grams:$') AS is_section FROM arpa_lines
  WHERE regexp_matches(line, '^\\\\[0-9]+-grams:$') OR line IN ('\\end\\', '\\data\\')
), sections AS (
  SELECT line_no AS s, lead(line_no) OVER (ORDER BY line_no) AS e, is_section FROM marks
), entries AS (
  SELECT a.line FROM arpa_lines a JOIN sections x
    ON x.is_section AND a.line_no > x.s AND (x.e IS NULL OR a.line_no < x.e)
  WHERE contains(a.line, chr(9))
)
SELECT CAST(len(string_split(split_part(line, chr(9), 2), ' ')) AS INTEGER) AS ord,
       string_split(split_part(line, chr(9), 2), ' ') AS words,
       CAST(split_part(line, chr(9), 1) AS DOUBLE) AS logprob,
       coalesce(TRY_CAST(nullif(split_part(line, chr(9), 3), '') AS DOUBLE), 0) AS backoff
FROM entries
"""

_MODEL = f"""(
  SELECT list_transform(words, lambda w: CASE w WHEN '<s>' THEN -1 WHEN '</s>' THEN -2
                                           WHEN '<unk>' THEN -3 ELSE unicode(w) - 100 END) AS ids,
         logprob, backoff
  FROM ({ARPA_LOAD_SQL}))"""

_TOPK = """(
  WITH c AS (SELECT step_id, unnest(cand_tokens) AS token, unnest(cand_scores) AS score FROM decoder_steps),
  d AS (SELECT step_id, token, max(score) AS score FROM c WHERE NOT isnan(score) GROUP BY 1, 2),
  r AS (SELECT *, row_number() OVER (PARTITION BY step_id ORDER BY score DESC, token) AS rank FROM d)
  SELECT step_id, CAST(rank AS INTEGER) AS rank, token, score FROM r WHERE rank <= 10)"""

_GATE = """(
  WITH g AS (SELECT step_id, prefix_ids, coalesce(list_position(prefix_ids, 50363), 0) AS p FROM decoder_steps)
  SELECT step_id, p > 0 AND len(prefix_ids) > p AS gated,
         CASE WHEN p > 0 AND len(prefix_ids) > p THEN prefix_ids[p + 1:] ELSE CAST([] AS INTEGER[]) END AS context
  FROM g)"""

# Gated contexts with unknown words replaced by <unk> (-3), one row per position.
_CONTEXT_WORDS = f"""(
  WITH g AS (SELECT * FROM {_GATE} WHERE gated),
  known AS (SELECT ids[1] AS w FROM {_MODEL} WHERE len(ids) = 1),
  pos AS (SELECT step_id, context, generate_subscripts(context, 1) AS i, unnest(context) AS t FROM g)
  SELECT p.step_id, p.context, p.i, CASE WHEN k.w IS NULL THEN -3 ELSE p.t END AS w
  FROM pos p LEFT JOIN known k ON k.w = p.t)"""

_MAPPED = f"""(
  SELECT g.step_id, g.context,
         coalesce((SELECT list(c.w ORDER BY c.i) FROM {_CONTEXT_WORDS} c WHERE c.step_id = g.step_id),
                  CAST([] AS INTEGER[])) AS mapped
  FROM {_GATE} g WHERE g.gated)"""


def _scored(pairs: str) -> str:
    """Score rows of ``pairs`` having ``c INTEGER[]`` (1 or 2 ids) and ``w``."""
    return f"""(
  SELECT p.*,
    CASE WHEN t3.logprob IS NOT NULL THEN t3.logprob
         ELSE (CASE WHEN len(p.c) = 2 THEN coalesce(b2.backoff, 0) ELSE 0 END)
              + CASE WHEN t2.logprob IS NOT NULL THEN t2.logprob
                     ELSE coalesce(b1.backoff, 0) + t1.logprob END END AS lm
  FROM {pairs} p
  LEFT JOIN {_MODEL} t3 ON len(p.c) = 2 AND t3.ids = list_concat(p.c, [p.w])
  LEFT JOIN {_MODEL} b2 ON len(p.c) = 2 AND b2.ids = p.c
  LEFT JOIN {_MODEL} t2 ON t2.ids = [p.c[-1], p.w]
  LEFT JOIN {_MODEL} b1 ON b1.ids = [p.c[-1]]
  LEFT JOIN {_MODEL} t1 ON t1.ids = [p.w])"""


_CAND_PAIRS = f"""(
  WITH known AS (SELECT ids[1] AS w FROM {_MODEL} WHERE len(ids) = 1)
  SELECT k.step_id, k.token,
         list_concat([-1], m.mapped)[-2:] AS c,
         CASE WHEN kn.w IS NULL THEN -3 ELSE k.token END AS w
  FROM {_TOPK} k JOIN {_MAPPED} m USING (step_id)
  LEFT JOIN known kn ON kn.w = k.token)"""

_POS_PAIRS = f"""(
  SELECT m.step_id, m.context, i,
         list_concat([-1], m.mapped[1:i - 1])[-2:] AS c, m.mapped[i] AS w
  FROM {_MAPPED} m, LATERAL (SELECT unnest(range(1, len(m.mapped) + 1)) AS i))"""

_PREFIX = f"""(
  SELECT m.step_id, m.context, CAST(len(m.context) AS INTEGER) AS m,
         coalesce((SELECT sum(s.lm) FROM {_scored(_POS_PAIRS)} s WHERE s.step_id = m.step_id), 0) AS prefix_lm
  FROM {_MAPPED} m)"""

LM_TOPK_CANDIDATES_SQL = f"SELECT * FROM {_TOPK}"

LM_START_GATE_SQL = f"SELECT * FROM {_GATE}"


NGRAM_BACKOFF_SCORE_SQL = f"SELECT step_id, token, lm FROM {_scored(_CAND_PAIRS)}"

NGRAM_PREFIX_SCORE_SQL = f"SELECT step_id, m, prefix_lm FROM {_PREFIX}"

PREFIX_SCORE_DEDUPE_SQL = f"""
SELECT context, any_value(prefix_lm) AS prefix_lm, count(*) AS steps FROM {_PREFIX} GROUP BY context
"""

LM_SHALLOW_FUSION_SQL = f"""
WITH c AS (SELECT step_id, unnest(cand_tokens) AS token, CAST(unnest(cand_scores) AS DOUBLE) AS score
           FROM decoder_steps),
b AS (SELECT step_id, token,
             coalesce(max(score) FILTER (WHERE NOT isnan(score)), CAST('NaN' AS DOUBLE)) AS score
      FROM c GROUP BY 1, 2),
l AS (SELECT step_id, token, lm FROM {_scored(_CAND_PAIRS)})
SELECT b.step_id, b.token, b.score,
       CASE WHEN g.gated THEN coalesce(l.lm, 0) ELSE 0 END AS lm,
       CASE WHEN g.gated THEN b.score + (0.25 * coalesce(l.lm, 0) * ln(10) + 0.5) ELSE b.score END AS new_score
FROM b JOIN {_GATE} g USING (step_id) LEFT JOIN l USING (step_id, token)
"""

FUSED_BEST_TOKEN_SQL = f"""
WITH f AS ({LM_SHALLOW_FUSION_SQL}),
ok AS (SELECT * FROM f WHERE NOT isnan(score) AND NOT isnan(new_score)),
b AS (SELECT step_id, token AS best_token, new_score AS best_score FROM ok
      QUALIFY row_number() OVER (PARTITION BY step_id ORDER BY new_score DESC, token) = 1),
r AS (SELECT step_id, token AS raw_token FROM ok
      QUALIFY row_number() OVER (PARTITION BY step_id ORDER BY score DESC, token) = 1)
SELECT step_id, best_token, best_score, raw_token, best_token <> raw_token AS changed
FROM b JOIN r USING (step_id)
"""
