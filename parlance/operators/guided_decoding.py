"""Recognition of recordings of any length, and decoding with a language model.

A recording is heard window by window, so its samples never meet in one task;
what is heard in each second, a number or a token, is small and is put
together for the whole recording. A decoder that needs all earlier tokens then
works on these numbers alone.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.operators.baseline_models import CLIPPED_SHARE
from parlance.operators.lm import ALPHA, BOS_ID, LN10, UNK_ID
from parlance.operators.signal import FRAME, TARGET_RATE

#: What a model reports of one window: a number for each started second, and
#: how many samples there were and were clipped.
HEARD = "heard array<int>, n long, clipped long"


def audio_windows(mono: DataFrame, seconds: int = 30) -> DataFrame:
    """``(audio_id, seg_no, samples)``: 16 kHz mono frames joined to windows of
    ``seconds``, numbered from 0; the last one may be shorter."""
    window = F.floor(F.col("frame_no") * FRAME / (TARGET_RATE * seconds)).alias("seg_no")
    parts = F.sort_array(F.collect_list(F.struct("frame_no", "samples")))
    return mono.groupBy("audio_id", window).agg(parts.alias("parts")).select("audio_id", "seg_no", F.flatten("parts.samples").alias("samples"))


def whole_recordings(found: DataFrame) -> DataFrame:
    """``(audio_id, heard, error)`` of every recording from its windows.

    A recording has an error if one of its windows has, or if too many of all
    its samples are clipped.
    """
    by_window = F.sort_array(F.collect_list(F.struct("seg_no", "heard")))
    whole = found.groupBy("audio_id").agg(
        by_window.alias("parts"), F.min("error").alias("error"), F.sum("n").alias("n"), F.sum("clipped").alias("clipped")
    )
    clipped = F.when(F.col("clipped") > F.lit(CLIPPED_SHARE) * F.col("n"), "bad audio")
    error = F.coalesce("error", clipped)
    return whole.select("audio_id", F.when(error.isNull(), F.flatten("parts.heard")).alias("heard"), error.alias("error"))


class NgramScorer:
    """Back-off scores of single words, for a decoder that asks while it runs.

    ``entries`` has the log10 probability and back-off weight of each tuple of
    word ids.
    """

    def __init__(self, entries: dict[tuple[int, ...], tuple[float, float]]) -> None:
        self.entries = entries
        self.order = max(map(len, entries), default=1)

    def known(self, word: int) -> int:
        return word if (word,) in self.entries else UNK_ID

    def score(self, context: tuple[int, ...], word: int) -> float:
        """log10 probability of a known word after known words; minus infinity
        if the model lacks even the unknown word."""
        total = 0.0
        while (*context, word) not in self.entries:
            if not context:
                return -math.inf
            total += self.entries.get(context, (0.0, 0.0))[1]
            context = context[1:]
        return total + self.entries[(*context, word)][0]


def load_scorer(model: DataFrame, most: int = 20_000_000) -> NgramScorer:
    """The model (``ids``, ``logprob``, ``backoff``) in memory, as every worker
    that decodes holds it. One of more than ``most`` entries is refused: prune
    it, or give the workers more memory and raise the limit."""
    if model.limit(most + 1).count() > most:
        raise ValueError(f"the language model has more than {most} entries")
    return NgramScorer({tuple(r.ids): (r.logprob, r.backoff or 0.0) for r in model.toLocalIterator()})


class GuidedDecoder:
    """Chooses one token a second, by its own score and the language model's.

    What was heard in a second gives ten candidates, each half a point below
    the one before. From the second token on the scaled language-model score
    after all chosen tokens is added. The best total wins, the earlier
    candidate if two are equal.
    """

    def __init__(self, scorer, tokens: int = 3000, alpha: float = ALPHA) -> None:
        # ``scorer`` is a broadcast value; each worker loads it once.
        self.scorer, self.tokens, self.alpha = scorer.value, tokens, alpha

    def candidates(self, heard: int) -> list[tuple[int, float]]:
        return [((heard + 37 * i) % self.tokens, -i / 2) for i in range(10)]

    def decode(self, heard: list[int]) -> list[int]:
        lm, chosen = self.scorer, []
        context = (BOS_ID,)[: lm.order - 1]
        for h in heard:
            options = self.candidates(int(h))
            if chosen:
                options = [(t, own + self.alpha * LN10 * lm.score(context, lm.known(t))) for t, own in options]
            chosen.append(max(options, key=lambda o: o[1])[0])
            context = (*context, lm.known(chosen[-1]))[-(lm.order - 1) :] if lm.order > 1 else ()
        return chosen

    def __call__(self, batch: pd.DataFrame) -> pd.DataFrame:
        return batch.drop(columns=["heard"]).assign(token_ids=[self.decode(h) for h in batch["heard"]])
