"""Fetch passes: attempts, the too-small rule and the sweep, on a small mirror."""

import os
import shutil
import tempfile

from parlance.operators import fetch


class MirrorFetcher:
    """Copies media from a folder that holds them under their URL's file name."""

    def __init__(self, mirror, out):
        self.mirror, self.out = mirror, out

    def fetch(self, url, dest):
        target = os.path.join(self.out, dest)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        shutil.copyfile(os.path.join(self.mirror, url.split("?")[0].rsplit("/", 1)[-1]), target)
        return os.path.getsize(target)

    def discard(self, dest):
        os.remove(os.path.join(self.out, dest))


class Flaky(MirrorFetcher):
    """Fails the first try of every URL in this process (made up for the test)."""

    def __init__(self, mirror, out):
        super().__init__(mirror, out)
        self.seen = set()

    def fetch(self, url, dest):
        if url not in self.seen:
            self.seen.add(url)
            raise ConnectionError("reset")
        return super().fetch(url, dest)


def mirror_with(files):
    folder = tempfile.mkdtemp(prefix="mirror-")
    for name, size in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(b"\0" * size)
    return folder


def work(spark):
    rows = [
        ("1", "https://media.test/a/big.mp3", "audios/1-1.mp3"),
        ("2", "https://media.test/a/tiny.mp3?x=1", "audios/1-2.mp3"),
        ("3", "https://media.test/a/edge.mp3", "audios/1-3.mp3"),
        ("4", "https://media.test/a/missing.mp3", "audios/1-4.mp3"),
        ("5", "https://media.test/a/", "audios/1-5"),
    ]
    return spark.createDataFrame(rows, "eid string, url string, raw_path string")


def test_one_pass(spark):
    mirror = mirror_with({"big.mp3": 5000, "tiny.mp3": 999, "edge.mp3": 1000})
    out = tempfile.mkdtemp(prefix="media-")
    attempts = fetch.fetch_pass(work(spark), lambda: MirrorFetcher(mirror, out), "mirror-t1", 1)
    res = {r["eid"]: r for r in fetch.pass_outcome(attempts).collect()}
    assert res["1"]["state"] == "downloaded" and res["1"]["attempts"] == 1 and res["1"]["bytes"] == 5000
    assert res["2"]["state"] == "too_small" and not os.path.exists(os.path.join(out, "audios/1-2.mp3"))
    assert res["3"]["state"] == "downloaded"
    assert res["4"]["state"] == "failed" and res["4"]["attempts"] == 3
    assert res["5"]["state"] == "failed" and res["5"]["attempts"] == 3
    assert os.path.getsize(os.path.join(out, "audios/1-1.mp3")) == 5000


def test_retry_inside_a_pass(spark):
    mirror = mirror_with({"big.mp3": 5000})
    out = tempfile.mkdtemp(prefix="media-")
    rows = work(spark).where("eid = '1'")
    attempts = fetch.fetch_pass(rows, lambda: Flaky(mirror, out), "flaky-t2", 1).collect()
    assert [(a["attempt_no"], a["error"] is None) for a in sorted(attempts, key=lambda a: a["attempt_no"])] == [
        (1, False), (2, True)
    ]


def test_a_small_work_list_goes_to_several_tasks(spark):
    rows = spark.range(200).selectExpr("cast(id as string) as eid", "'https://media.test/x' as url", "'x' as raw_path")
    attempts = fetch.fetch_pass(rows, lambda: MirrorFetcher("none", "none"), "mirror-t3", 1)
    assert attempts.selectExpr("spark_partition_id() as p").distinct().count() > 4
