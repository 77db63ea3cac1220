"""Toxicity of whole texts: boosted trees over a few dense features, calibrated by isotonic regression.

The features are rates of abusive words, of such words near the second person,
of capitals, punctuation and disguised words. To a short list of insults, the
word beginnings are added that the labelled texts prove to be abusive, since
insults differ between languages and corpora.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, functions as F

from costlens.llm.storage import stored
from costlens.llm.textblock import byte_table, text_blocks

# Insults that are abusive whatever the corpus.
INSULTS = ("idiot", "moron", "loser", "scum", "stupid", "pathetic", "worthless", "disgusting", "trash", "clown",
           "imbecile", "dumbass", "bastard", "asshole", "idiota", "imbécil", "estúpido", "crétin", "abruti", "dummkopf",
           "trottel", "arschloch")
# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "tu", "toi", "te",
                 "ton", "vous", "votre", "ti", "usted", "ustedes")
FEATURES = ("lexicon_hits", "lexicon_rate", "lexicon_densest", "addressed_rate", "capital_rate", "punctuation_rate",
            "disguised_rate")
ABUSIVE, ADDRESS, DISGUISED = 1, 2, 4
STEMS = (3, 4, 5, 6)
EDGES = ".,;:!?\"'()[]{}<>«»¿¡…-"
DISGUISE = str.maketrans("013457@$!", "oleastasi")
SPAN_WORDS = 50


def word_stems(word: str) -> list[str]:
    """What the lexicon may hold of a word: the whole of it, and its beginnings marked by a star."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


class WordKinds(dict):
    """What a raw word tells, remembered for the last ``keep`` different words."""

    def __init__(self, lexicon: frozenset[str], keep: int = 300_000):
        super().__init__()
        self.lexicon, self.keep = lexicon, keep

    def __missing__(self, raw: bytes) -> int:
        word = raw.decode(errors="replace").lower().strip(EDGES)
        plain = word.translate(DISGUISE).replace(".", "").replace("*", "").replace("-", "")
        kind = ABUSIVE * (not self.lexicon.isdisjoint(word_stems(word))) | ADDRESS * (word in SECOND_PERSON)
        if plain != word and any(c.isalpha() for c in word) and not word.isalpha():
            kind |= DISGUISED | ABUSIVE * (plain in self.lexicon)
        if len(self) >= self.keep:
            self.clear()
        self[raw] = kind
        return kind


def with_features(docs: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """``docs`` with the column ``features``, an array of the numbers named in FEATURES; all 0 without words."""
    capitals, marks = byte_table(range(0x41, 0x5B)), byte_table(tuple(b"!?*#$%&@"))

    @F.arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds = WordKinds(lexicon)
        for texts in batches:
            rows = []
            for block in text_blocks(texts):
                raw, bounds = block.data.tobytes(), block.bounds.tolist()
                upper, punctuation = block.counts(capitals[block.data]), block.counts(marks[block.data])
                for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    words = raw[a:b].split()
                    if not words:
                        rows.append(np.zeros(len(FEATURES)))
                        continue
                    kind = np.fromiter(map(kinds.__getitem__, words), dtype=np.uint8, count=len(words))
                    hits, address = np.flatnonzero(kind & ABUSIVE), np.flatnonzero(kind & ADDRESS)
                    near = np.searchsorted(address, hits + 4) > np.searchsorted(address, hits - 3)
                    densest = (np.searchsorted(hits, hits + SPAN_WORDS) - np.arange(len(hits))).max(initial=0)
                    n = len(words)
                    rows.append(np.array([np.log1p(len(hits)), 1000 * len(hits) / n, densest, 1000 * near.sum() / n,
                                          upper[i] / (b - a), punctuation[i] / (b - a), (kind & DISGUISED > 0).mean()]))
            yield pa.array(rows, pa.list_(pa.float64()))

    return docs.withColumn("features", features(F.col("text")))


def abusive_stems(labelled: DataFrame, proof: float = 25.0, most: int = 2000) -> list[str]:
    """Word beginnings that far more toxic texts than others have, once or repeatedly, surest first.

    Insults are repeated: where they resemble harmless words, which any text
    may have once, only texts that have them at least twice tell them apart.
    ``proof`` is the least log-likelihood ratio (Dunning, 1993) of a beginning;
    at 25, chance brings in about one among a million of them.
    """
    def tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                times = Counter()
                for word, n in Counter(w.strip(EDGES) for w in (text or "").lower().split()).items():
                    for stem in word_stems(word) if word else ():
                        times[stem] += n
                found[toxic].update((stem, often) for stem, n in times.items() for often in (False, True)[: n])
        seen = list(found[1])  # what no toxic text has is no sign of one
        yield pa.RecordBatch.from_arrays([
            pa.array([stem for stem, _ in seen], pa.string()), pa.array([often for _, often in seen], pa.bool_()),
            pa.array([found[1][s] for s in seen], pa.int64()), pa.array([found[0][s] for s in seen], pa.int64())],
            ["stem", "often", "toxic", "clean"])

    n = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    # One task for each few thousand texts tallies before anything is shuffled.
    counts = (labelled.select("text", "toxic").coalesce(4).mapInArrow(tallied, "stem string, often boolean, toxic long, clean long")
              .groupBy("stem", "often").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    texts = n.get(0, 0) + n.get(1, 0)
    share = (F.col("toxic") + F.col("clean")) / F.lit(texts)

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    ratio = 2 * sum((part(F.col(c), share * n.get(v, 0)) + part(n.get(v, 0) - F.col(c), (1 - share) * n.get(v, 0))
                     for c, v in (("toxic", 1), ("clean", 0))), F.lit(0.0))
    sure = counts.where(F.col("toxic") * n.get(0, 0) > 20 * F.col("clean") * n.get(1, 0)).withColumn("ratio", ratio)
    surest = sure.where(F.col("ratio") >= proof).groupBy("stem").agg(F.max("ratio").alias("ratio"))
    return [r["stem"] for r in surest.orderBy(F.desc("ratio"), "stem").limit(most).collect()]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted scorer. Without both labels to learn from, ``trees`` is None and every text gets ``prior``."""

    lexicon: frozenset[str]
    trees: object
    calibration: object
    prior: float

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``score`` from 0 to 1 and ``predicted`` (1 from a score of 0.5 on); columns of these names are replaced.

        Null and empty texts are scored like any other, on features of 0.
        """
        kept = [c for c in docs.columns if c not in ("score", "predicted")]
        rest = F.struct(*[F.col(f"`{c}`") for c in kept]) if kept else F.struct(F.lit(1))
        if self.trees is None:
            return docs.withColumn("score", F.lit(self.prior)).withColumn("predicted", F.lit(int(self.prior >= 0.5)))
        rows = with_features(docs.select(rest.alias("row"), "text"), self.lexicon).drop("text")
        calibrated = self.calibration.transform(_raw_scores(self.trees, rows))
        score = F.least(F.greatest(F.col("calibrated"), F.lit(0.0)), F.lit(1.0))
        return calibrated.select("row.*", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def _raw_scores(trees, rows: DataFrame) -> DataFrame:
    """``rows`` with the trees' uncalibrated score as ``raw``, in place of ``features``."""
    scored = trees.transform(rows.withColumn("vector", array_to_vector("features")))
    return scored.withColumn("raw", vector_to_array("probability")[1]).drop(
        "features", "vector", "probability", "rawPrediction", "prediction")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> ToxicityModel:
    """Learn from the texts of ``labels`` (doc_id and toxic, 0 or 1).

    At most ``max_labelled`` of them are used, picked by a hash of the doc_id,
    so that training takes as long on any corpus. A quarter of them calibrates
    the trees' scores, so neither the lexicon nor the trees learn from it. Labels that are null,
    repeat a doc_id with another value's or have no document are passed over.
    """
    usable = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("toxic").cast("int").alias("toxic"), F.max("toxic").cast("int").alias("highest")).where("toxic = highest").drop("highest")
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    # The sample's size is bound by max_labelled, so it may go to every executor.
    held = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4)) == 0
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic", held.alias("held")), "labelled")
    count = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    prior = count.get(1, 0) / max(1, sum(count.values()))
    lexicon = frozenset([*INSULTS, *(abusive_stems(labelled.where("NOT held")) if len(count) > 1 else ())])
    if len(count) < 2 or min(count.values()) < 4:
        return ToxicityModel(lexicon, None, None, prior)
    rows = with_features(labelled, lexicon).select("features", F.col("toxic").cast("double").alias("label"), "held")
    rows = stored(rows, "features")
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(
        rows.where("NOT held").withColumn("vector", array_to_vector("features")))
    scored = _raw_scores(trees, rows.where("held"))
    if scored.select("label").distinct().count() < 2:
        scored = _raw_scores(trees, rows)
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(scored)
    return ToxicityModel(lexicon, trees, calibration, prior)
