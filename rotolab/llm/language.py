"""Language identification in two steps: the family first, then the language within it.

Both steps vote with one-versus-one linear support vector machines on hashed
three-byte sequences of the whole text, in which everything but letters counts as one
space.  Closely related languages are thus only ever told from each other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolab.llm.linear import bounded_sample, fit_svm

CELLS = 2048
#: Families of common languages; a language not listed is a family of its own.
FAMILIES = {
    "de": "germanic", "en": "germanic", "nl": "germanic", "da": "germanic", "no": "germanic", "sv": "germanic",
    "es": "romance", "fr": "romance", "it": "romance", "pt": "romance", "ca": "romance", "ro": "romance",
    "cs": "slavic", "pl": "slavic", "ru": "slavic", "sk": "slavic", "uk": "slavic", "bg": "slavic",
}
_letters = np.full(256, 32, np.uint8)
_letters[128:] = np.arange(128, 256)
_letters[65:91] = _letters[97:123] = np.arange(97, 123)


def letter_features(text: bytes, cells: int = CELLS) -> np.ndarray:
    """Unit vector of the square-root counts of hashed three-byte sequences."""
    data = _letters[np.frombuffer(text, np.uint8)]
    data = np.concatenate([[32], data[np.r_[True, (data[1:] != 32) | (data[:-1] != 32)]] if len(data) else data, [32]]).astype(np.uint32)
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    counts = np.sqrt(np.bincount(codes >> np.uint32(32 - cells.bit_length() + 1), minlength=cells)).astype(np.float32)
    return counts / max(1e-9, float(np.sqrt(counts @ counts)))


def _votes(models: dict, names: list[str], x: np.ndarray) -> tuple[str, float]:
    """The name with most one-versus-one votes, ties by margin, and how sure its own duels are."""
    wins = dict.fromkeys(names, (0, 0.0))
    sure = dict.fromkeys(names, 1.0)
    for a, b in combinations(names, 2):
        margin = float(models[a, b] @ x)
        for name, m in ((a, margin), (b, -margin)):
            wins[name] = (wins[name][0] + (m > 0), wins[name][1] + m)
            sure[name] = min(sure[name], 1 / (1 + np.exp(-4 * m)))
    best = max(names, key=lambda n: wins[n])
    return best, sure[best]


def predict_languages(docs: DataFrame, learn, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", *, families: dict[str, str] = FAMILIES, sample: int = 1500) -> DataFrame:
    """The language of every whole text, learned from rows where ``learn`` holds and ``lang_col`` is not null.

    ``sample`` bounds the labelled rows of each language that the models are fitted on.
    Returns the id, ``learned``, ``lang_pred`` (a learned language, or ``und`` for texts that
    are null or have no letter, and for all if no language was learned) and ``score`` from
    0 to 1.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))

    def measure(batches):
        for batch in batches:
            found = [letter_features(t).tobytes() for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["lang", "features"])

    labelled = rows.where(F.col("learn") & F.col("lang").isNotNull() & F.col("text").isNotNull())
    known = bounded_sample(labelled, F.col("id"), "lang", sample).select("lang", "text").mapInArrow(measure, "lang string, features binary").toArrow()
    langs = np.array(known["lang"].to_pylist(), dtype=object)
    x = np.frombuffer(b"".join(known["features"].to_pylist()), np.float32).reshape(-1, CELLS)
    groups: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        groups.setdefault(families.get(lang, lang), []).append(lang)
    kinds = np.array([families.get(lang, lang) for lang in langs], dtype=object)

    def duels(names, marks):
        fitted = {}
        for a, b in combinations(names, 2):
            pick = (marks == a) | (marks == b)
            fitted[a, b] = fit_svm(x[pick], np.where(marks[pick] == a, 1.0, -1.0)).astype(np.float32)
        return fitted

    first = duels(sorted(groups), kinds)
    second = {family: duels(names, langs) for family, names in groups.items()}

    def predict(batches):
        for batch in batches:
            names, scores = [], []
            for text in batch.column(2).to_pylist():
                name, score = "und", 0.0
                if groups and text and any(map(str.isalpha, text)):
                    seen = letter_features(text.encode())
                    family, sure = _votes(first, sorted(groups), seen)
                    name, score = _votes(second[family], groups[family], seen)
                    score *= sure
                names.append(name)
                scores.append(float(score))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "learned", "lang_pred", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "learn", "text").mapInArrow(predict, f"id {kind}, learned boolean, lang_pred string, score double").withColumnRenamed("id", id_col)
