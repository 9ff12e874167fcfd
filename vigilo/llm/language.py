"""Language of a text in two steps: the language family, then the language within it.

Families are told apart by one linear model each. Inside a family, every pair of languages has
a linear support vector machine of its own, which only has to know what separates these two;
the language that wins most pairs is the prediction. Only text and language labels are used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilo.llm.linear import Features, Sample, calibrate, describe, fit, score_texts, text_features
from vigilo.llm.tables import text_or_empty
from vigilo.llm.words import slices, text_column

#: At most so many labelled documents of a language are used for fitting.
LABELLED = 600
UNDETERMINED = "und"

#: Families by ISO 639-1 code. A language that isn't listed forms a family of its own.
FAMILIES = {
    "Germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "Romance": "ca es fr gl it oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Uralic": "et fi hu se",
    "Turkic": "az kk ky tk tr tt ug uz",
    "Indo-Aryan": "bn gu hi mr ne pa si ur",
    "Celtic": "br cy ga gd kw",
    "Semitic": "am ar he mt",
}


def family_of(lang: str) -> str:
    code = lang.lower().replace("_", "-").split("-")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes.split()), f"only {lang}")


@dataclass
class Separator:
    """A calibrated linear model: the probability that a text is on the positive side."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, features: list[Features]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * score_texts(features, self.weights) + self.shift, -30, 30)))


@dataclass
class LanguageModel:
    families: dict[str, list[str]] = field(default_factory=dict)
    family_models: dict[str, Separator] = field(default_factory=dict)
    pair_models: dict[tuple[str, str], Separator] = field(default_factory=dict)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The language of each text and how sure the models are of it, 0 to 1."""
        if not self.families:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        features, names = text_features(texts), list(self.families)
        shares = np.ones((len(names), len(texts)))
        if len(names) == 2:
            shares[0] = self.family_models[names[0]].probability(features)
            shares[1] = 1 - shares[0]
        elif len(names) > 2:
            shares = np.stack([self.family_models[n].probability(features) for n in names]) + 1e-12
            shares /= shares.sum(axis=0)
        family, lang, sure = shares.argmax(axis=0), np.full(len(texts), UNDETERMINED, object), shares.max(axis=0)
        for number, name in enumerate(names):
            langs = self.families[name]
            wins, belief = np.zeros((len(langs), len(texts))), np.zeros((len(langs), len(texts)))
            for i, j in combinations(range(len(langs)), 2):
                first = self.pair_models[langs[i], langs[j]].probability(features)
                wins[i] += first >= 0.5
                wins[j] += first < 0.5
                belief[i] += first
                belief[j] += 1 - first
            best = (wins + belief / (len(langs) + 1)).argmax(axis=0)
            mine = family == number
            lang[mine] = np.array(langs, object)[best[mine]]
            if len(langs) > 1:
                sure[mine] *= belief[best, np.arange(len(texts))][mine] / (len(langs) - 1)
        return lang, sure


def train(docs: DataFrame, most: int = LABELLED) -> LanguageModel:
    """Fit on at most ``most`` documents of each language in ``docs`` (``doc_id, text, lang``).

    Rows with a null language, or whose text is null or blank, are not used.
    """
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    labelled = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL").where(F.trim("text") != "")
    few = labelled.select("doc_id", "lang").withColumn("rank", rank).where(F.col("rank") <= most).select("doc_id", F.col("lang").alias("label")).dropDuplicates(["doc_id"])
    rows = labelled.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(few), "doc_id")
    sample = Sample(describe(rows, text_features).collect())
    model = LanguageModel()
    for lang in sorted(set(sample.labels.tolist())):
        model.families.setdefault(family_of(lang), []).append(lang)
    aside = np.arange(len(sample.labels)) % 4 == 3

    def separate(used: np.ndarray, positive: np.ndarray) -> Separator:
        learn = used & ~aside
        if not (learn & positive).any() or not (learn & ~positive).any():
            learn = used
        weights = fit(sample, learn, positive, hinge=True)
        check = used & aside if (used & aside).any() else used
        return Separator(weights, *calibrate(sample.scores(weights, check), positive[check]))

    family = np.array([family_of(x) for x in sample.labels.tolist()])
    names = list(model.families)
    for name in names[:1] if len(names) == 2 else names if len(names) > 2 else []:
        model.family_models[name] = separate(np.ones(len(family), bool), family == name)
    for langs in model.families.values():
        for a, b in combinations(langs, 2):
            model.pair_models[a, b] = separate(np.isin(sample.labels, (a, b)), sample.labels == a)
    return model


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the model
    learned no language. Ties go to the language whose name comes first.
    """
    spread = docs.sparkSession.sparkContext.broadcast(model)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch, "text")
            for first, last in slices(texts):
                part = texts.slice(first, last - first)
                lang, sure = spread.value.predict(part)
                none = np.array([not has_letter(t.as_py()) for t in part]) | (lang == UNDETERMINED)
                lang[none], sure[none] = UNDETERMINED, 0.0
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), pa.array(lang, pa.string()), pa.array(np.clip(sure, 0, 1))], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(identified, "doc_id long, lang_pred string, score double")
