"""Small invented recordings as tables, and the audio rules in plain Python."""

import math

import numpy as np

FRAMES = "audio_id long, channel int, frame_no long, samples array<float>"
RECORDINGS = "audio_id long, path string, sample_rate int, channels int, recorded_at timestamp_ntz"


def noise(seed, *parts):
    """Samples from (length, level) parts, as floats of 32 bits."""
    pick = np.random.default_rng(seed)
    return np.concatenate([pick.uniform(-level, level, length) for length, level in parts]).astype(np.float32)


def write_recordings(spark, root, recordings, **tables):
    """``recordings`` has (id, path, rate, one array a channel); further tables
    are DataFrames."""
    frames = [
        (i, c, at // 400, [None if math.isnan(v) else v for v in map(float, wave[at : at + 400])])
        for i, _, _, channels in recordings for c, wave in enumerate(channels) for at in range(0, len(wave), 400)
    ]
    spark.createDataFrame(frames + frames[:3], FRAMES).write.parquet(f"{root}/frames.parquet")
    rows = [(i, path, rate, len(channels), None) for i, path, rate, channels in recordings]
    spark.createDataFrame(rows, RECORDINGS).write.parquet(f"{root}/recordings.parquet")
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}.parquet")
    return str(root)


def mono_16k(rate, channels):
    mixed = np.mean([np.asarray(c, dtype=np.float64) for c in channels], axis=0)
    if rate == 16_000:
        return mixed
    out = []
    for j in range((len(mixed) - 1) * 16_000 // rate + 1):
        k, rest = divmod(j * rate, 16_000)
        out.append(mixed[k] if rest == 0 else mixed[k] + (mixed[k + 1] - mixed[k]) * (rest / 16_000))
    return np.array(out)


def segments(mono, min_speech=10, min_gap=1600):
    """Speech as [start, end) pairs: active frames to runs, then merged."""
    runs, active = [], []
    for at in range(0, len(mono), 400):
        frame = mono[at : at + 400]
        if math.sqrt(np.mean(frame * frame)) >= 0.02:
            active.append((at, at + len(frame)))
        if active and (active[-1][0] != at or at + 400 >= len(mono)):
            if len(active) >= min_speech:
                runs.append((active[0][0], active[-1][1]))
            active = []
    merged = []
    for start, end in runs:
        if merged and start - merged[-1][1] < min_gap:
            merged[-1] = (merged[-1][0], end)
        else:
            merged.append((start, end))
    return merged
