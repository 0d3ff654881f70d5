"""Plain signal-processing models with the interfaces the model hosts expect.

They let every hosted stage run end to end without trained weights, and give
tests known answers: a real deployment passes its own factories instead.

* ``PeakNormaliser`` (enhancement): waveform divided by its peak magnitude.
* ``MovingAverageSeparator`` (separation): background = centred moving
  average, vocals = input minus background, so the stems add up to the input.
* ``LoudSampleCounter`` (recognition): the number of loud samples as text, a
  deterministic stand-in for a transcript, with the checks that a recogniser
  makes of its input.
* ``LoudSeconds`` (recognition of windows): the loud samples of each second.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

# Of the samples of one recording, the largest share that may be clipped.
CLIPPED_SHARE = 1 / 16_000


class PeakNormaliser:
    def __call__(self, wave: np.ndarray) -> np.ndarray:
        peak = float(np.max(np.abs(wave))) if len(wave) else 0.0
        return wave / peak if peak > 0 else wave.copy()


class MovingAverageSeparator:
    def __init__(self, width: int = 3) -> None:
        self.width = width

    def __call__(self, wave: np.ndarray) -> dict[str, np.ndarray]:
        x = wave.astype(np.float64)
        if len(x) == 0:
            return {"background": x, "vocals": x}
        ones = np.ones(self.width)
        sums = np.convolve(x, ones, mode="same")
        counts = np.convolve(np.ones(len(x)), ones, mode="same")
        background = sums / counts
        return {"background": background, "vocals": x - background}


def check_audio(wave: np.ndarray) -> np.ndarray:
    """The samples as doubles; raises if one is missing or not finite, or if
    too many lie outside -1 to 1."""
    x = np.asarray(wave, dtype=np.float64)
    if not np.isfinite(x).all() or np.count_nonzero(np.abs(x) > 1) > CLIPPED_SHARE * len(x):
        raise ValueError("bad audio")
    return x


class LoudSampleCounter:
    def __init__(self, level: float = 0.1, prefix: str = "") -> None:
        self.level = level
        self.prefix = prefix

    def text(self, wave: np.ndarray) -> str:
        return f"{self.prefix}{np.count_nonzero(np.abs(check_audio(wave)) >= self.level)}"

    def __call__(self, batch: pd.DataFrame) -> pd.DataFrame:
        return batch.drop(columns=["samples"]).assign(text=[self.text(s) for s in batch["samples"]])


class LoudSeconds:
    """Loud samples of each started second of a window. With ``tokens`` they
    become token ids: the decoder's start ids are added, modulo ``tokens``."""

    def __init__(self, level: float = 0.1, tokens: int | None = None, start_ids: tuple[int, ...] = (), rate: int = 16_000) -> None:
        self.level, self.tokens, self.start, self.rate = level, tokens, sum(start_ids), rate

    def heard(self, x: np.ndarray) -> list[int]:
        if not np.isfinite(x).all():
            raise ValueError("bad audio")
        loud = np.add.reduceat((np.abs(x) >= self.level).astype(np.int64), np.arange(0, len(x), self.rate)) if len(x) else x
        return [int(n) if self.tokens is None else (int(n) + self.start) % self.tokens for n in loud]

    def __call__(self, batch: pd.DataFrame) -> pd.DataFrame:
        waves = [np.asarray(s, dtype=np.float64) for s in batch["samples"]]
        return batch.drop(columns=["samples"]).assign(
            heard=[self.heard(x) for x in waves], n=[len(x) for x in waves], clipped=[np.count_nonzero(np.abs(x) > 1) for x in waves]
        )


class SmoothedLevel:
    """Speech score of each frame: its RMS level smoothed over earlier frames,
    so that the score rises and falls with a delay. One object scores one
    stretch of audio from its start."""

    def __init__(self, keep: float = 0.75) -> None:
        self.keep = keep

    def __call__(self, frames: list[np.ndarray]) -> list[float]:
        scores, last = [], 0.0
        for frame in frames:
            x = np.asarray(frame, dtype=np.float64)
            last = self.keep * last + (1 - self.keep) * float(np.sqrt(np.mean(x * x)))
            scores.append(last)
        return scores
