"""The language of whole texts: first its family, then the language within the family.

Texts become shares of hashed two- and three-byte sequences, letters in lower case and
everything else in ASCII as a blank. Families, and the related languages within each, are
separated by linear support vector machines for every pair, which vote. All machines are
fitted in one job, each in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.stored import stored

SLOTS = 1 << 12
PIECE = 1 << 20  # bytes looked at together
TEXTS_PER_SIDE = 500  # of each family or language, to fit a machine on
PENALTY = 0.02  # on squared weights, against the squared shortfalls of all texts
STEPS = 30
UNKNOWN = "und"

#: Families by ISO 639-1 code; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa si ur",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr uz",
    "semitic": "am ar he mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

_OTHER = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def sequence_shares(text: str | None) -> np.ndarray:
    """Hashed byte-sequence counts of the whole text, their roots scaled to unit length."""
    counts = np.zeros(SLOTS)
    data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8)
    for at in range(0, len(data), PIECE):
        b = _OTHER[data[at : at + PIECE + 2]].astype(np.uint32)
        twos = b[:-1] << np.uint32(8) | b[1:]
        for grams in (twos, twos[:-1] << np.uint32(8) | b[2:] | np.uint32(1 << 24)):
            counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=SLOTS)
    return np.sqrt(counts / max(1.0, counts.sum()))


def _chance(margin: float) -> float:
    return 1 / (1 + np.exp(-4 * np.clip(margin, -8, 8)))


def fit_machine(shares: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Weights and intercept of a linear support vector machine with squared hinge loss; ``side`` is 1 or -1.

    Texts short of the margin fix the weights by a linear system. It is solved again until the
    same texts are short.
    """
    alike = shares @ shares.T + 1
    short, factors = np.ones(len(side), bool), np.zeros(len(side))
    for _ in range(STEPS):
        factors[:] = 0
        factors[short] = np.linalg.solve(alike[np.ix_(short, short)] + PENALTY * np.eye(short.sum()), side[short])
        now = side * (alike @ factors) < 1
        if (now == short).all() or not now.any():
            break
        short = now
    return np.append(factors @ shares, factors.sum())


@dataclass
class PairwiseMachines:
    """Linear machines for all pairs of ``names``; a positive margin speaks for the first."""

    names: list[str]
    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def of(cls, names: list[str], fitted: dict[tuple[str, str], np.ndarray]) -> PairwiseMachines:
        """From the weights fitted for each pair of ``names``, the intercept last."""
        machines = np.array([fitted[pair] for pair in combinations(names, 2)]).reshape(-1, SLOTS + 1)
        return cls(names, machines[:, :-1], machines[:, -1])

    def choose(self, shares: np.ndarray) -> tuple[str, float]:
        """The name that wins most pairs, by margin among equals, and its weakest chance in a pair."""
        wins, weakest = dict.fromkeys(self.names, 0.0), dict.fromkeys(self.names, 1.0)
        for (first, second), margin in zip(combinations(self.names, 2), self.weights @ shares + self.intercepts):
            for name, chance in ((first, _chance(margin)), (second, _chance(-margin))):
                wins[name] += (chance > 0.5) + chance / len(self.names) ** 2
                weakest[name] = min(weakest[name], chance)
        best = max(self.names, key=wins.__getitem__)
        return best, float(weakest[best])


@dataclass
class LanguageModel:
    families: PairwiseMachines
    languages: dict[str, PairwiseMachines]

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, certainty from 0 to 1) of a whole text; ``und`` and 0 if it has no letter."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        shares = sequence_shares(text)
        family, sure = self.families.choose(shares)
        language, surer = self.languages[family].choose(shares)
        return language, sure * surer


def fit_languages(sample: DataFrame, text_col: str, lang_col: str, family_of: dict[str, str] = FAMILY_OF) -> LanguageModel:
    """Learn families and languages from a bounded ``sample`` of texts with known language.

    A model learnt from no rows finds every text undetermined.
    """
    sample = stored(sample.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")), "language-sample")
    codes = sorted(r[0] for r in sample.select("lang").distinct().collect())
    family = {code: family_of.get(code, code) for code in codes}
    members: dict[str, list[str]] = {}
    for code in codes:
        members.setdefault(family[code], []).append(code)

    pairs = [("family", *pair) for pair in combinations(sorted(members), 2)]
    pairs += [("language", *pair) for langs in members.values() for pair in combinations(langs, 2)]
    sides: dict[str, list[tuple[int, float]]] = {}
    for number, (kind, first, second) in enumerate(pairs):
        for name, side in ((first, 1.0), (second, -1.0)):
            for code in members[name] if kind == "family" else [name]:
                sides.setdefault(code, []).append((number, side))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each text for all machines that its language takes part in."""
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                packed = sequence_shares(text).astype(np.float32).tobytes()
                yield pd.DataFrame(sides.get(lang, []), columns=["machine", "side"]).assign(shares=packed)

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["side", "shares"]).groupby("side").sample(frac=1, random_state=0).groupby("side").head(TEXTS_PER_SIDE)
        shares = np.frombuffer(b"".join(rows["shares"]), np.float32).reshape(-1, SLOTS).astype(np.float64)
        return pd.DataFrame({"machine": [key[0]], "weights": [fit_machine(shares, rows["side"].to_numpy())]})

    dealt = sample.mapInPandas(deal, "machine int, side double, shares binary")
    fitted = dealt.groupBy("machine").applyInPandas(fit, "machine int, weights array<double>").collect() if pairs else []
    machines = {pairs[r.machine]: np.array(r.weights) for r in fitted}
    of = lambda kind, names: PairwiseMachines.of(names, {pair: machines[kind, *pair] for pair in combinations(names, 2)})
    return LanguageModel(of("family", sorted(members)), {name: of("language", langs) for name, langs in members.items()})


def language(text: Column, model: LanguageModel) -> Column:
    """struct(lang_pred, score) of each whole text."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)
