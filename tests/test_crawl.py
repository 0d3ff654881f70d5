"""Crawl and download jobs checked against a plain Python parse of the listings."""

import os
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from parlance.plans import downloads, inventory

from .compare import assert_same, duck
from .conftest import data_root

FIELDS = [("eid", "eid"), ("pid", "pid"), ("episodeTitle", "title"), ("episodeDate", "date"),
          ("cover", "cover"), ("duration", "duration"), ("mediafile", "mediafile")]


def brute_force(con):
    """Shred every page with ElementTree: (rows, unreadable page ids)."""
    rows, bad = [], []
    for page_id, fetched_at, body in con.sql(
        "SELECT page_id, fetched_at, body FROM listing_pages"
    ).fetchall():
        try:
            root = ET.fromstring(body)
        except ET.ParseError:
            bad.append(page_id)
            continue
        if root.tag != "episodeList":
            bad.append(page_id)
            continue
        for i, e in enumerate(root.findall("episode")):
            rec = {"page_id": page_id, "fetched_at": fetched_at, "position": i}
            for tag, col in FIELDS:
                el = e.find(tag)
                rec[col] = None if el is None or not el.text else el.text
            rows.append(rec)
    return rows, bad


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def world(request):
    root = data_root(request.param)
    con = duck(root)
    rows, bad = brute_force(con)
    shred_bf = pd.DataFrame(rows, columns=["page_id", "fetched_at", "position"] + [c for _, c in FIELDS])
    bad_bf = pd.DataFrame({"page_id": pd.Series(bad, dtype="int64")})
    con.register("shred_bf", shred_bf)
    con.register("bad_bf", bad_bf)
    con.execute("""CREATE VIEW episodes_bf AS
        SELECT eid, pid, title, date, cover, duration, mediafile FROM shred_bf WHERE eid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY eid ORDER BY fetched_at DESC, page_id DESC, position) = 1""")
    return root, con


_EXT = """CASE WHEN regexp_matches(string_split(mediafile, '/')[-1], '^\\.*[^.].*(\\.[^.]*)$')
           THEN regexp_extract(string_split(mediafile, '/')[-1], '^\\.*[^.].*(\\.[^.]*)$', 1) ELSE '' END"""


def test_media_name_parts(spark, world):
    root, con = world
    sql = f"SELECT eid, string_split(mediafile, '/')[-1] AS file_name, {_EXT} AS ext FROM episodes_bf WHERE mediafile IS NOT NULL"
    assert_same(downloads.media_name_parts(spark, root), con, sql)


def _paths_sql():
    return f"""WITH e AS (SELECT eid, pid, {_EXT} AS ext FROM episodes_bf WHERE mediafile IS NOT NULL),
      r AS (SELECT eid, ext, 'audios/' || pid || '-' || eid || ext AS raw_path FROM e)
      SELECT eid, raw_path,
        CASE WHEN ext = '' THEN replace(raw_path, 'audios/', 'audios_16k/') || '.mp3'
             ELSE replace(replace(raw_path, 'audios/', 'audios_16k/'), ext, '.mp3') END AS path_16k FROM r"""


def test_artifact_paths(spark, world):
    root, con = world
    assert_same(downloads.artifact_paths(spark, root), con, _paths_sql())


def _states_sql():
    return f"""WITH p AS ({_paths_sql()})
      SELECT p.eid, p.raw_path, m.length AS size, coalesce(d.duration_s, 0.0) AS duration,
        CASE WHEN m.length > 1000 AND coalesce(d.duration_s, 0) > 10 THEN 'valid'
             WHEN m.length IS NOT NULL AND m.length < 1000 THEN 'too_small' ELSE 'fetch' END AS state
      FROM p LEFT JOIN media_files m ON m.path = p.raw_path LEFT JOIN media_files d ON d.path = p.path_16k
      WHERE p.raw_path IS NOT NULL"""


def test_artifact_states(spark, world):
    root, con = world
    assert_same(downloads.artifact_states(spark, root), con, _states_sql())


def test_download_todo(spark, world):
    root, con = world
    sql = f"""WITH s AS ({_states_sql()}), o AS ({downloads.RETRY_OUTCOME_SQL})
      SELECT s.eid, e.mediafile AS url, s.raw_path, s.state, o.state AS prior_state
      FROM s JOIN episodes_bf e USING (eid) LEFT JOIN o ON o.episode_id = TRY_CAST(s.eid AS BIGINT)
      WHERE s.state IN ('fetch', 'too_small')"""
    assert_same(downloads.download_todo(spark, root), con, sql)


def test_corpus_progress(spark, world):
    root, con = world
    sql = f"""WITH p AS ({_paths_sql()}),
      e AS (SELECT p.*, b.pid || '-' || b.eid AS stem FROM p JOIN episodes_bf b USING (eid)
            WHERE p.raw_path IS NOT NULL AND p.path_16k IS NOT NULL),
      tagged AS (SELECT DISTINCT audio_file FROM asr_outputs WHERE model = 'asr-tagged')
      SELECT e.eid,
        EXISTS (SELECT 1 FROM media_files m WHERE m.path = e.raw_path) AS has_raw,
        EXISTS (SELECT 1 FROM media_files m WHERE m.path = e.path_16k) AS has_16k,
        EXISTS (SELECT 1 FROM media_files m WHERE m.path = 'vocals/' || e.stem || '.mp3') AS has_vocals,
        (SELECT count(*) FROM media_files m WHERE starts_with(m.path, 'chunks/' || e.stem || '/') AND suffix(m.path, '.mp3')) AS chunks,
        (SELECT count(*) FROM media_files m WHERE starts_with(m.path, 'enhanced/' || e.stem || '/') AND suffix(m.path, '.mp3')) AS enhanced,
        (SELECT count(*) FROM media_files m WHERE starts_with(m.path, 'enhanced/' || e.stem || '/') AND suffix(m.path, '.mp3')
            AND m.path IN (SELECT audio_file FROM tagged)) AS transcribed
      FROM e"""
    assert_same(inventory.corpus_progress(spark, root), con, sql)
