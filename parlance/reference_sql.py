"""Reference SQL (DuckDB dialect) stating what queries return.

Each statement reads the raw tables as views named after them and states the
result independently of the Spark code; tests compare the two. The
statements live beside the jobs they describe; this module only indexes
them by job name.
"""

from parlance.plans import crawl, downloads, inventory, lm, signal, streams, transcripts

ALL: dict[str, str] = {
    "crawl_requests": crawl.CRAWL_REQUESTS_SQL,
    "retry_outcome": downloads.RETRY_OUTCOME_SQL,
    "retry_sweep": downloads.RETRY_SWEEP_SQL,
    "stage_counts": inventory.STAGE_COUNTS_SQL,
    "file_scan_flat": inventory.FILE_SCAN_FLAT_SQL,
    "file_scan_recursive": inventory.FILE_SCAN_RECURSIVE_SQL,
    "glob_union_bag": inventory.GLOB_UNION_BAG_SQL,
    "glob_union_set": inventory.GLOB_UNION_SET_SQL,
    "path_parts": inventory.PATH_PARTS_SQL,
    "separation_todo": inventory.SEPARATION_TODO_SQL,
    "transcription_todo": inventory.TRANSCRIPTION_TODO_SQL,
    "duration_gate_halfopen": inventory.DURATION_GATE_HALFOPEN_SQL,
    "duration_gate_floor_any": inventory.DURATION_GATE_FLOOR_ANY_SQL,
    "duration_gate_floor_between": inventory.DURATION_GATE_FLOOR_BETWEEN_SQL,
    "corpus_hours": inventory.CORPUS_HOURS_SQL,
    "fixed_size_batches": inventory.FIXED_SIZE_BATCHES_SQL,
    "transcription_batches": inventory.TRANSCRIPTION_BATCHES_SQL,
    "channel_select": signal.CHANNEL_SELECT_SQL,
    "mono_mixdown": signal.MONO_MIXDOWN_SQL,
    "frame_energy": signal.FRAME_ENERGY_SQL,
    "speech_segments": signal.SPEECH_SEGMENTS_SQL,
    "segment_slice": signal.SEGMENT_SLICE_SQL,
    "resample_fixed_rate": signal.RESAMPLE_FIXED_RATE_SQL,
    "mono_16k_job": signal.MONO_16K_JOB_SQL,
    "duration_from_samples": signal.DURATION_FROM_SAMPLES_SQL,
    "flatten_estimate": signal.FLATTEN_ESTIMATE_SQL,
    "chunk_names": signal.CHUNK_NAMES_SQL,
    "chunk_duration_gate": signal.CHUNK_DURATION_GATE_SQL,
    "pad_to_batch": signal.PAD_TO_BATCH_SQL,
    "prompt_prefix_concat": signal.PROMPT_PREFIX_CONCAT_SQL,
    "results_upsert": transcripts.RESULTS_UPSERT_SQL,
    "lang_tag_priority": transcripts.LANG_TAG_PRIORITY_SQL,
    "strip_rich_tags": transcripts.STRIP_RICH_TAGS_SQL,
    "tagged_asr_results": transcripts.TAGGED_ASR_RESULTS_SQL,
    "detokenize": transcripts.DETOKENIZE_SQL,
    "token_quarantine": transcripts.TOKEN_QUARANTINE_SQL,
    "token_asr_results": transcripts.TOKEN_ASR_RESULTS_SQL,
    "transcripts_wide": transcripts.TRANSCRIPTS_WIDE_SQL,
    "checkpoint_marks": transcripts.CHECKPOINT_MARKS_SQL,
    "decoder_prompt_ids": transcripts.DECODER_PROMPT_IDS_SQL,
    "arpa_load": lm.ARPA_LOAD_SQL,
    "lm_topk_candidates": lm.LM_TOPK_CANDIDATES_SQL,
    "lm_start_gate": lm.LM_START_GATE_SQL,
    "ngram_backoff_score": lm.NGRAM_BACKOFF_SCORE_SQL,
    "ngram_prefix_score": lm.NGRAM_PREFIX_SCORE_SQL,
    "prefix_score_dedupe": lm.PREFIX_SCORE_DEDUPE_SQL,
    "lm_shallow_fusion": lm.LM_SHALLOW_FUSION_SQL,
    "fused_best_token": lm.FUSED_BEST_TOKEN_SQL,
    "results_ingest_stream": streams.RESULTS_INGEST_STREAM_SQL,
    "fetch_ledger_stream": streams.FETCH_LEDGER_STREAM_SQL,
}
