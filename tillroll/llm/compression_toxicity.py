"""Toxicity of texts by compression distance.

There are two zstandard dictionaries: one trained on ordinary text, one of the
words that are far more frequent in toxic texts than in ordinary ones. Each window of a text is compressed with
the ordinary dictionary alone and with both. A window with toxic wording gets
shorter with both; any other hardly changes. A small calibration turns a text's
savings into a score between 0 and 1.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.labels import pick_labels, with_texts
from tillroll.session import staged

WINDOW_WORDS = 12
ORDINARY_BYTES, TOXIC_BYTES = 110_000, 768
# A trained dictionary starts with coding tables, which end with the offsets 1, 4 and 8. Only the text behind them is used.
TABLES_END = b"".join(offset.to_bytes(4, "little") for offset in (1, 4, 8))
LEVEL = 9
CLEAR_SAVING = 2
# A telling word is in so many toxic texts at least, and so many times as frequent there as in ordinary ones.
LEAST_TEXTS, LEAST_RATIO = 3, 10.0
# Bounds of what is learned from: texts per class for the dictionaries, their length, and texts for the calibration.
TOXIC_TEXTS, ORDINARY_TEXTS, TEXT_CHARACTERS, CALIBRATION_TEXTS = 1_500, 4_000, 20_000, 20_000


def windows(text: str | None) -> list[bytes]:
    """The text's words, twelve at a time, white space made equal."""
    words = (text or "").encode().split()
    return [b" %b " % b" ".join(words[i : i + WINDOW_WORDS]) for i in range(0, len(words), WINDOW_WORDS)]


def _trained(size: int, samples: list[bytes], segment: int, match: int) -> bytes:
    """The text of a zstandard dictionary; all samples as they are if they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=segment, d=match).as_bytes().partition(TABLES_END)[2]
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _telling_words(size: int, toxic_texts: list[str], ordinary_texts: list[str]) -> bytes:
    """The words that tell toxic texts from ordinary ones best, up to ``size`` bytes, the best ones last.

    A word weighs more the more toxic texts hold it and the rarer it is in
    ordinary ones. Some ordinary uses lower its weight but don't exclude it.
    """
    toxic, ordinary = (Counter(w for t in texts for w in set(t.encode().split())) for texts in (toxic_texts, ordinary_texts))
    ratio = {w: n / len(toxic_texts) * (len(ordinary_texts) + 1) / (ordinary[w] + 0.5) for w, n in toxic.items() if n >= LEAST_TEXTS}
    telling = sorted((w for w in ratio if ratio[w] >= LEAST_RATIO), key=lambda w: (toxic[w] * np.log(ratio[w]), w))
    words = b"".join(b" " + w for w in telling) + b" "
    return words if len(words) <= size else words[words.find(b" ", len(words) - size) :]


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = ()

    def measure(self, texts: pd.Series) -> np.ndarray:
        """Per text: a constant, the mean saving per window, the share of clear savings and the largest saving."""
        settings = zstandard.ZstdCompressionParameters.from_level(LEVEL, min_match=4, write_content_size=0, write_checksum=0, write_dict_id=0)

        def compressor(content: bytes):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress

        alone, both = compressor(self.ordinary or b" " * 8), compressor((self.toxic + self.ordinary) or b" " * 8)
        measures = np.zeros((len(texts), 4))
        for i, text in enumerate(texts):
            savings = np.array([len(alone(w)) - len(both(w)) for w in windows(text)] or [0])
            measures[i] = 1.0, np.maximum(savings, 0).mean(), (savings >= CLEAR_SAVING).mean(), np.log1p(max(savings.max(), 0))
        return measures

    def score(self, texts: pd.Series) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.measure(texts) @ np.array(self.weights), -30, 30)))


def _logistic_fit(measures: np.ndarray, labels: np.ndarray, rounds: int = 30, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(measures.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(measures @ weights, -30, 30)))
        slope = measures.T @ (labels - chance) - ridge * weights
        curve = (measures * (chance * (1 - chance))[:, None]).T @ measures + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks as toxic (1) or ordinary (0).

    Null labels and texts are passed over. A hash of the id picks a bounded
    number of labels, half of them for the dictionaries and the others for the
    calibration, so no text serves both. Without labelled texts every text
    scores one half.
    """
    known = labels.select(id_col, (F.col(label_col) == 1).alias("toxic"), (F.pmod(F.xxhash64(id_col), F.lit(2)) == 0).alias("for_words")).filter("toxic is not null")
    parts = [("toxic and for_words", TOXIC_TEXTS), ("not toxic and for_words", ORDINARY_TEXTS), ("not for_words", CALIBRATION_TEXTS)]
    picked = reduce(DataFrame.union, [pick_labels(known.filter(part), id_col, rows) for part, rows in parts])
    labelled = staged(with_texts(picked, docs, id_col, text_col), "labelled-texts")
    short = labelled.filter((F.length("text") <= TEXT_CHARACTERS) & F.col("for_words")).orderBy(F.xxhash64(id_col), id_col).select("toxic", "text").collect()
    toxic_texts, ordinary_texts = ([r.text for r in short if r.toxic == toxic] for toxic in (True, False))
    toxic = _telling_words(TOXIC_BYTES, toxic_texts, ordinary_texts)
    telling = set(toxic.split())
    # Ordinary windows that hold a telling word would teach it to the ordinary dictionary, and it would save nothing.
    model = ToxicityModel(
        _trained(ORDINARY_BYTES, [w for t in ordinary_texts for w in windows(t) if telling.isdisjoint(w.split())], 64, 8),
        toxic,
    )

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "measures": list(model.measure(batch["text"]))})

    rows = labelled.filter("not for_words").select("text", "toxic").mapInPandas(measure, "toxic boolean, measures array<double>").toPandas()
    weights = _logistic_fit(np.array(rows["measures"].tolist()).reshape(-1, 4), rows["toxic"].to_numpy(float))
    return ToxicityModel(model.ordinary, model.toxic, tuple(map(float, weights)))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher: likelier toxic) of every whole text.

    Null and empty texts have no savings and get the score of a text without
    toxic wording. Other columns are ignored.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return docs.select(id_col, score(F.col(text_col)).alias("score"))
