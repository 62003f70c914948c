"""Language identification in two steps: family first, then close relatives.

A linear support vector machine per family tells the families apart by the letter
sequences of a text. Within the family that wins, one machine per pair of languages
votes, trained on these two alone, so that it can rest on what tells them apart.

Training uses a bounded sample of labelled texts; prediction reads every text whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotrade.session import ship_package

# Families of common languages by ISO 639-1 code; any other label is a family by itself.
FAMILIES = {
    "germanic": "af da de en fo is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv", "celtic": "br cy ga gd", "uralic": "et fi hu",
    "indic": "bn gu hi mr ne pa si ur", "turkic": "az kk ky tr tt uz",
    "semitic": "am ar he mt", "dravidian": "kn ml ta te", "sinitic": "zh yue",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

FEATURES = 1 << 13
SAMPLE_PER_LANGUAGE = 400
ROUNDS = 60
ROWS = 256
SPACES = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def letter_features(texts: list[bytes | None]) -> np.ndarray:
    """Per text, a unit vector of how often hashed runs of two and three bytes occur."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in enumerate(texts):
        a = np.frombuffer(b" " + (text or b"").lower().translate(SPACES) + b"  ", np.uint8).astype(np.uint32)
        pairs = a[:-2] | a[1:-1] << 8
        for codes, salt in ((pairs, 0x9E3779B1), (pairs | a[2:] << 16, 0x85EBCA77)):
            slots = codes * np.uint32(salt) >> np.uint32(19)
            out[row] += np.bincount(slots, minlength=FEATURES)
    np.sqrt(out, out=out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit_machine(x: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, both sides weighing the same."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = np.zeros(x.shape[1], np.float32)
    ahead = w
    for turn in range(ROUNDS):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        stepped = ahead - 0.45 * (1e-4 * ahead - 2 * x.T @ (share * slack * y))
        ahead, w = stepped + turn / (turn + 3) * (stepped - w), stepped
    return w


@dataclass(frozen=True)
class LanguageModel:
    """Weights by family and, within families, by pair of languages."""

    families: list[str]
    members: dict[str, list[str]]
    weights: np.ndarray  # a column for each family, then for each pair
    pairs: dict[tuple[str, str], int]

    @classmethod
    def fit(cls, x: np.ndarray, languages: list[str]) -> LanguageModel:
        labels = np.array(languages, dtype=object)
        family = np.array([FAMILY_OF.get(code, code) for code in languages], dtype=object)
        families = sorted(set(family))
        members = {f: sorted(set(labels[family == f])) for f in families}
        columns = [fit_machine(x, family == f) for f in families]
        pairs = {}
        for f in families:
            for a, b in combinations(members[f], 2):
                both = (labels == a) | (labels == b)
                pairs[a, b] = len(columns)
                columns.append(fit_machine(x[both], labels[both] == a))
        return cls(families, members, np.stack(columns, axis=1) if columns else np.zeros((FEATURES, 0)), pairs)

    def predict(self, x: np.ndarray) -> tuple[list[str], list[float]]:
        """Language of each row and a score: how clear the least clear decision for it was."""
        margins = x @ self.weights
        languages, scores = [], []
        for row in margins:
            order = np.argsort(-row[:len(self.families)], kind="stable")
            family = self.families[order[0]]
            members = self.members[family]
            margin = row[order[0]] - row[order[1]] if len(order) > 1 else np.inf
            votes = dict.fromkeys(members, 0)
            least = dict.fromkeys(members, np.inf)
            for a, b in combinations(members, 2):
                m = row[self.pairs[a, b]]
                votes[a if m > 0 else b] += 1
                least[a], least[b] = min(least[a], m), min(least[b], -m)
            best = max(members, key=lambda code: (votes[code], least[code]))
            languages.append(best)
            scores.append(float(1 / (1 + np.exp(-4 * np.clip(min(margin, least[best]), -9, 9)))))
        return languages, scores


def train(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
          per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit a model to at most ``per_language`` texts of each language, drawn by hashed key.

    Rows without a language or a letter are passed over. None without any labelled text.
    """
    ship_package(labelled.sparkSession)
    usable = labelled.filter(F.col(language).isNotNull())
    sizes = {r[0]: r[1] for r in usable.groupBy(language).count().collect()}
    if not sizes:
        return None
    chance = F.pmod(F.xxhash64(F.col(key), F.lit(3)), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*[F.lit(v) for code, n in sizes.items() for v in (code, min(1.0, 1.25 * per_language / n))])

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([letter_features([t])[0].astype(np.float16).tobytes() for t in texts], dtype=object)

    drawn = (usable.filter((chance < share[F.col(language)]) & has_letter(F.col(text)))
             .select(F.col(language), chance.alias("chance"), features(F.col(text).cast("binary")).alias("x")))
    rows = sorted(drawn.collect(), key=lambda r: (r[0], r[1]))
    taken = [r for i, r in enumerate(rows) if i < per_language or rows[i - per_language][0] != r[0]]
    if not taken:
        return None
    x = np.stack([np.frombuffer(r["x"], np.float16) for r in taken]).astype(np.float32)
    return LanguageModel.fit(x, [r[0] for r in taken])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def detect(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> Column:
    """Struct (``lang``, ``score``) for a text of ``docs``; 'und' and 0 without a letter."""
    spark = docs.sparkSession
    ship_package(spark)
    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        languages, scores = [], []
        for i in range(0, len(texts), ROWS):
            found = shared.value.predict(letter_features(texts.iloc[i:i + ROWS].tolist()))
            languages += found[0]
            scores += found[1]
        return pd.DataFrame({"lang": languages, "score": scores})

    return F.when(has_letter(F.col(text)), predict(F.col(text).cast("binary"))).otherwise(unknown)
