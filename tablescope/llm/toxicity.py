"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, accents joined with their letters, look-alike letters
of other alphabets and digits used as letters become plain letters, invisible characters
go, everything else becomes a space. An
Aho-Corasick automaton then finds all terms of the lexicon in one pass. A term
matches at the start of a word; terms inside an exception phrase don't count. The
weights found are summed and divided by a slowly growing function of the length.

The lexicon starts from common insults and learns further terms, or word stems, and
all weights from labelled documents.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.rows import without
from tablescope.sources.workspace import written

# Letters of other alphabets that look like a Latin letter, and that letter.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p", "ѕ": "s",
    "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "ı": "i",
}
# Digits and signs written for a letter. L, 1 and | are all read as I, since 1 stands for either.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "|": "i", "l": "i"}
# Common insults, in English, German, French and Spanish.
INSULTS = (
    "asshole", "bastard", "bitch", "clown", "disgusting", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless",
    "abschaum", "arschloch", "dummkopf", "schwachkopf", "trottel", "versager",
    "abruti", "connard", "crétin", "imbécile", "ordure", "salaud",
    "basura", "cabrón", "estúpido", "gilipollas", "imbécil", "payaso",
)
# Harmless phrases that hold a term.
EXCEPTIONS = ("clown fish", "idiot proof", "pathetic fallacy", "trash bag", "trash bin", "trash can")
BASE_WEIGHT = 3.0
STEMS = range(4, 9)
COVER = 3
# A task passes its counts on when it holds so many.
MOST_STEMS = 1 << 17


class _Letters(dict):
    """What each character is matched as, worked out when it first occurs."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = as_read = c if c.isalpha() else "" if unicodedata.category(c) in ("Mn", "Cf") else " "
        return as_read


_LETTERS = _Letters({ord(a): b for a, b in (LOOK_ALIKES | SUBSTITUTES).items()})


def fold(text: str) -> str:
    """``text`` as it is matched, with a space at either end."""
    return f" {unicodedata.normalize('NFKC', text).lower().translate(_LETTERS)} "


@dataclass(frozen=True)
class Lexicon:
    """Folded terms with their weights. A sum per length of ``cut`` scores 0.7."""

    weights: dict[str, float]
    cut: float = 1.0
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in [*self.weights.items(), *((fold(e), 0.0) for e in self.exceptions)]:
            found.add_word(term, (len(term), weight))
        found.make_automaton()
        return found


def _terms_in(folded: str, automaton: ahocorasick.Automaton) -> dict[int, tuple[int, float]]:
    """Length and weight of the longest term at each place that no exception phrase covers."""
    if not len(automaton):
        return {}
    terms = {end - value[0] + 1: value for end, value in automaton.iter(folded)}
    spans = [(at, at + size) for at, (size, weight) in terms.items() if not weight]
    return {at: v for at, v in terms.items() if v[1] and not any(a <= at < b for a, b in spans)} if spans else terms


def _strength(text: str | None, automaton: ahocorasick.Automaton) -> float:
    folded = fold(text or "")
    total = sum(weight for _, weight in _terms_in(folded, automaton).values())
    return max(0.0, total) / math.log(math.e + len(folded) / 500) if total else 0.0


def _score_texts(lexicon: Lexicon):
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton, scale = lexicon.automaton(), lexicon.cut * 3 / 7
        for texts in columns:
            strengths = np.array([_strength(t.as_py(), automaton) for t in texts])
            yield pa.array(strengths / (strengths + scale), pa.float64())
    return run


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with ``score``, 0 for a text without terms (also null or empty) and nearing 1 with more of them.

    An own column named ``score`` is replaced; all other columns and rows stay.
    """
    return without(docs, "score").withColumn("score", F.arrow_udf(_score_texts(lexicon), "double")(F.col("text")))


def _stems(text: str) -> set[str]:
    words = set(fold(text).split())
    return {f" {w[:n]}" for w in words for n in STEMS if n <= len(w)} | {f" {w} " for w in words if 2 < len(w) < STEMS[0]}


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted() -> pa.RecordBatch:
        terms = list(toxic | clean)
        return pa.record_batch({"term": pa.array(terms, pa.string()), "n_toxic": pa.array([toxic[t] for t in terms], pa.int64()), "n_clean": pa.array([clean[t] for t in terms], pa.int64())})

    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"].to_pylist()):
            (toxic if label else clean).update(_stems(text.as_py() or ""))
            if len(toxic) + len(clean) > MOST_STEMS:
                yield counted()
                toxic, clean = Counter(), Counter()
    yield counted()


def _find(terms: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for i, term in enumerate(terms):
            automaton.add_word(term, i)
        automaton.make_automaton()
        for batch in batches:
            found = [sorted({i for _, i in automaton.iter(fold(t.as_py() or ""))}) for t in batch["text"]]
            yield pa.record_batch({"toxic": batch["toxic"], "terms": pa.array(found, pa.list_(pa.int32()))})
    return run


def _related(a: str, b: str) -> bool:
    return a.startswith(b) or b.startswith(a)


def _choose(terms: list[str], rows: Iterable) -> list[str]:
    """Terms that together explain the toxic rows, each ``COVER`` times if it can be.

    Copies of one toxic document share hundreds of words that mean nothing. Once the
    terms shared with other toxic documents explain them, no such word is taken.
    """
    rows = list(rows)
    holds = np.zeros((len(rows), len(terms)), bool)
    for i, row in enumerate(rows):
        holds[i, row.terms] = True
    toxic = np.array([bool(r.toxic) for r in rows])
    harm = 5.0 * holds[~toxic].sum(axis=0)
    holds, cover, chosen = holds[toxic], np.zeros(toxic.sum()), []
    free = np.ones(len(terms), bool)
    least = max(2, len(holds) // 200)
    while free.any():
        gain = np.where(free, holds[cover < COVER].sum(axis=0) - harm, -1)
        best = int(gain.argmax())
        if gain[best] < least:
            break
        chosen.append(terms[best])
        cover += holds[:, best]
        free &= [not _related(t, terms[best]) for t in terms]
    return chosen


def _sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``text, toxic`` of about ``per_label`` distinct texts of each label, chosen by a hash of the text.

    Only ids and hashes are joined with the labels; texts are fetched for the chosen rows alone.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    docs = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("place"))
    places = written(docs.select("doc_id", "place").join(labels, "doc_id").groupBy("toxic", "place").agg(F.min("doc_id").alias("doc_id")), "labelled-texts")
    n = dict(places.groupBy("toxic").count().collect())
    share = F.when(F.col("toxic") == 1, per_label / n.get(1, 1)).otherwise(per_label / n.get(0, 1))
    chosen = places.where(F.pmod("place", F.lit(1 << 20)) < share * (1 << 20))
    return written(docs.join(F.broadcast(chosen), ["doc_id", "place"]).select("text", "toxic").distinct(), "labelled-sample")


def fit_lexicon(docs: DataFrame, labels: DataFrame, per_label: int = 5000, candidates: int = 2000) -> Lexicon:
    """Learn a lexicon from the ``text`` of ``docs`` and the ``toxic`` (0 or 1; other rows are left out) of ``labels``, joined on ``doc_id``.

    A sample of about ``per_label`` distinct texts of each label is used, chosen by a hash
    of the text, and the ``candidates`` stems most associated with toxic rows are looked
    at. A text counts once per label however often it occurs. Without toxic or without clean rows the lexicon has its common insults only.
    """
    base = {fold(w).rstrip(): BASE_WEIGHT for w in INSULTS}
    sample = _sample(docs, labels, per_label)
    n = dict(sample.groupBy("toxic").count().collect())
    if len(n) < 2:
        return Lexicon(base)

    odds = F.log((F.col("t") + 0.5) / (n[1] + 1.0)) - F.log((F.col("c") + 0.5) / (n[0] + 1.0))
    counts = sample.mapInArrow(_count_stems, "term string, n_toxic long, n_clean long").groupBy("term").agg(F.sum("n_toxic").alias("t"), F.sum("n_clean").alias("c"))
    likely = counts.where("t >= 3").withColumn("odds", odds).where("odds > 3").orderBy(F.desc(F.col("odds") * F.col("t")), F.length("term"), "term").limit(candidates).collect()
    weights = {r.term: r.odds for r in likely}
    terms = sorted(weights, key=lambda t: (len(t), t))
    chosen = _choose(terms, sample.mapInArrow(_find(terms), "toxic int, terms array<int>").collect()) if terms else []
    lexicon = Lexicon({t: w for t, w in base.items() if not any(_related(t, c) for c in chosen)} | {t: weights[t] for t in chosen})

    scored = score(sample, lexicon).select("toxic", "score").collect()
    return Lexicon(lexicon.weights, _cut(np.array([r.toxic for r in scored]), np.array([r.score for r in scored])))


def _cut(toxic: np.ndarray, scores: np.ndarray) -> float:
    """The strength that parts the labels best, from scores made with a cut of 1."""
    values = np.unique(np.r_[0.0, scores])
    if len(values) < 2:
        return 1.0
    above = lambda kept: 1 - np.searchsorted(np.sort(kept), values[1:]) / max(1, len(kept))
    parted = above(scores[toxic == 1]) - above(scores[toxic == 0])
    # The gap below each value that parts them as well as any; the middle of the widest.
    low, high = (v[np.isclose(parted, parted.max())] for v in (values[:-1], values[1:]))
    widest = np.argmax(high - low)
    best = (low[widest] + high[widest]) / 2
    return float(best / (1 - best) * 3 / 7)
