"""Toxicity scores from a small convolutional text classifier.

A word is the sum of hashed embeddings: one for the word, and one for each of
its beginnings, so that compounds share what their first part tells. Filters of
several widths slide over the words of a text; the highest output of each filter
anywhere in the text enters a logistic layer. Training is plain numpy on a bounded
sample of labelled rows; scoring reads every whole text inside Arrow tasks.

The score at which a text counts as toxic is calibrated by language, on every labelled row
that the classifier wasn't fitted to. The language
is guessed from the text's own words, never taken from a column, and the score is
shifted so that 0.5 is the threshold in every language.

Defined results for odd rows: a null or blank text gets the score of an empty text;
rows with equal or null ids are scored one by one; without labels of both kinds
among the rows for training every score is the share of toxic labels (0 when there are none).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from linesmith.llm.storage import gathered, stored
from linesmith.llm.texts import TextBytes, crc_remainder, mix, slices, text_rows

#: Bounds on the labelled texts that are brought together for training: rows, and bytes of the texts.
TRAINING_ROWS = 8_000
TRAINING_BYTES = 64 << 20
BUCKETS = 1 << 20
PREFIX_BYTES = (4, 5, 6, 7, 8)
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 12
EPOCHS = 8
BATCH_ROWS = 32
RATE = 0.1
POSITIVE_WEIGHT = 2.0
LANGUAGE_BUCKETS = 1 << 16
#: Fewest rows in the training sample of a language that is told apart.
LANGUAGE_ROWS = 20
#: Fewer toxic or other rows of a language than this, and it takes the threshold of all languages.
CALIBRATION_ROWS = 8
#: Steps of the raw score in which calibration counts rows, for each unit.
SCORE_STEPS = 50


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of each word (one column for the word, one for each beginning), and words per text.

    Bucket 0 stands for a beginning that is the whole word already.
    """
    raw = TextBytes(texts)
    words, counts = raw.words(fold=True)
    columns = np.zeros((1 + len(PREFIX_BYTES), len(words)), np.int32)
    columns[0] = words % np.uint64(BUCKETS - 1) + np.uint64(1)
    if len(words):
        starts, lengths, data = raw.word_places()
        head = np.zeros(len(words), np.uint64)
        for k in range(max(PREFIX_BYTES)):
            byte = data[np.minimum(starts + k, len(data) - 1)].astype(np.uint64)
            head |= byte << np.uint64(8 * k)
            if k + 1 in PREFIX_BYTES:
                hashed = mix(head + np.uint64(k)) % np.uint64(BUCKETS - 1) + np.uint64(1)
                columns[1 + PREFIX_BYTES.index(k + 1)] = np.where(lengths > k + 1, hashed, 0)
    return columns, counts


@dataclass
class Classifier:
    """Embeddings, filters and output weights, and the languages' word weights."""

    base: float = 0.0
    embeddings: np.ndarray | None = None
    filters: list[np.ndarray] = field(default_factory=list)
    shifts: np.ndarray | None = None
    weights: np.ndarray | None = None
    bias: float = 0.0
    language_weights: np.ndarray | None = None

    def pooled(self, columns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Highest output of each filter in each text, the embedded words, and each text's first row there."""
        gap = max(WIDTHS)
        starts = np.cumsum(counts + gap) - counts - gap
        place = np.arange(columns.shape[1]) + np.repeat(np.arange(len(counts)) * gap, counts)
        words = np.zeros((int(counts.sum()) + gap * len(counts), SIZE), np.float32)
        total = self.embeddings[columns[0]]
        for column in columns[1:]:
            total += self.embeddings[column]
        words[place] = total
        return np.concatenate([np.maximum.reduceat(self._outputs(words, k), starts) for k in range(len(WIDTHS))],
                              axis=1), words, starts

    def _outputs(self, words: np.ndarray, which: int) -> np.ndarray:
        """One filter width over all words; rows near the end reach into the empty rows between texts."""
        out = words @ self.filters[which][0]
        for k in range(1, WIDTHS[which]):
            out[:-k] += words[k:] @ self.filters[which][k]
        return out

    def logits(self, columns: np.ndarray, counts: np.ndarray) -> np.ndarray:
        pooled, _, _ = self.pooled(columns, counts)
        return np.tanh(pooled + self.shifts) @ self.weights + self.bias

    def languages(self, columns: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The language number whose common words fit each text best."""
        weights = self.language_weights[columns[0] % LANGUAGE_BUCKETS]
        sums = np.concatenate([np.zeros((1, weights.shape[1])), np.cumsum(weights, axis=0, dtype=np.float64)])
        ends = np.cumsum(counts)
        return np.argmax(sums[ends] - sums[ends - counts], axis=1)


def train(texts: pa.Array, toxic: np.ndarray, languages: np.ndarray, seed: int = 11) -> Classifier:
    """Fit to all of the rows."""
    if len(toxic) == 0 or toxic.min() == toxic.max():
        return Classifier(base=float(toxic.mean()) if len(toxic) else 0.0)
    rng = np.random.default_rng(seed)
    model = Classifier(embeddings=np.zeros((BUCKETS, SIZE), np.float32),
                       filters=[rng.normal(0, 0.5, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
                       shifts=np.zeros(FILTERS * len(WIDTHS), np.float32),
                       weights=rng.normal(0, 0.3, FILTERS * len(WIDTHS)).astype(np.float32),
                       bias=float(np.log(toxic.mean() / (1 - toxic.mean()))))
    parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")  # the features of all texts at once take much memory
    columns, counts = (np.concatenate(c, axis=-1) for c in zip(*(word_features(p.column("text")) for p in parts)))
    ends = np.cumsum(counts)
    names = np.unique(languages)
    model.language_weights = _language_weights(columns[0], np.repeat(np.searchsorted(names, languages), counts), len(names))
    steps = {name: np.full(getattr(model, name).shape, 1e-2, np.float32) for name in ("shifts", "weights")}
    steps["filters"] = [np.full(f.shape, 1e-2, np.float32) for f in model.filters]
    steps["embeddings"] = np.full(BUCKETS, 1e-2, np.float32)
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(len(toxic)), max(1, len(toxic) // BATCH_ROWS)):
            picked = np.concatenate([np.arange(ends[r] - counts[r], ends[r]) for r in rows])
            _step(model, steps, columns[:, picked], counts[rows], toxic[rows])
    return model


def _language_weights(buckets: np.ndarray, owner: np.ndarray, languages: int) -> np.ndarray:
    """Log share of each word bucket in each language, compared with its mean over languages."""
    seen = np.bincount((buckets % LANGUAGE_BUCKETS) * languages + owner, minlength=LANGUAGE_BUCKETS * languages)
    share = (seen.reshape(-1, languages) + 0.1) / (seen.reshape(-1, languages).sum(0) + 0.1 * LANGUAGE_BUCKETS)
    return (np.log(share) - np.log(share).mean(1, keepdims=True)).astype(np.float32)


def _step(model: Classifier, steps: dict, columns: np.ndarray, counts: np.ndarray, toxic: np.ndarray) -> None:
    """One gradient step; only the word at which a filter was highest has a gradient."""
    pooled, words, starts = model.pooled(columns, counts)
    hidden = np.tanh(pooled + model.shifts)
    logits = hidden @ model.weights + model.bias
    error = (1 / (1 + np.exp(-logits)) - toxic) * np.where(toxic == 1, POSITIVE_WEIGHT, 1) / len(toxic)
    inner = (error[:, None] * model.weights * (1 - hidden ** 2)).astype(np.float32)
    _adjust(model.weights, steps["weights"], hidden.T @ error)
    _adjust(model.shifts, steps["shifts"], inner.sum(0))
    model.bias -= RATE * float(error.sum())
    slope = np.zeros_like(words)
    lengths = np.diff(starts, append=len(words))
    for which, width in enumerate(WIDTHS):
        outputs = model._outputs(words, which)
        span = slice(which * FILTERS, (which + 1) * FILTERS)
        at, number = np.nonzero(outputs == np.repeat(pooled[:, span], lengths, axis=0))
        text = np.searchsorted(starts, at, side="right") - 1
        _, first = np.unique(text * FILTERS + number, return_index=True)
        at, number, text = at[first], number[first], text[first]
        given = inner[text, which * FILTERS + number]
        change = np.zeros_like(model.filters[which])
        for k in range(width):
            inside = at + k < len(words)
            np.add.at(slope, at[inside] + k, given[inside, None] * model.filters[which][k].T[number[inside]])
            np.add.at(change[k].T, number[inside], given[inside, None] * words[at[inside] + k])
        _adjust(model.filters[which], steps["filters"][which], change)
    place = np.arange(columns.shape[1]) + np.repeat(np.arange(len(counts)) * max(WIDTHS), counts)
    moved = np.flatnonzero(np.abs(slope[place]).sum(1) > 0)
    for column in columns:
        buckets, inverse = np.unique(column[moved], return_inverse=True)
        change = np.zeros((len(buckets), SIZE), np.float32)
        np.add.at(change, inverse, slope[place[moved]])
        change[buckets == 0] = 0
        steps["embeddings"][buckets] += (change ** 2).sum(1)
        model.embeddings[buckets] -= RATE * change / np.sqrt(steps["embeddings"][buckets])[:, None]


def _adjust(values: np.ndarray, squares: np.ndarray, change: np.ndarray) -> None:
    squares += change ** 2
    values -= (RATE / 2 * change / np.sqrt(squares)).astype(np.float32)


def _best_threshold(steps: np.ndarray, toxic: np.ndarray, rows: np.ndarray) -> float:
    """The middle of the gap between two score steps where the F1 measure is highest, from the toxic and all rows of each."""
    steps, inverse = np.unique(-steps, return_inverse=True)
    hits, taken = (np.cumsum(np.bincount(inverse, n)) for n in (toxic, rows))
    best = int(np.argmax(2 * hits / (taken + hits[-1])))
    below = steps[best + 1] if best + 1 < len(steps) else steps[best] + SCORE_STEPS
    return float(1 - steps[best] - below) / 2 / SCORE_STEPS


def thresholds(counts: np.ndarray, languages: int) -> np.ndarray:
    """A threshold for each language that has enough toxic and other rows.

    ``counts`` has a row for each language number, score step and label, with the number of texts.
    """
    spoken, steps, label, rows = counts.reshape(-1, 4).T
    toxic = rows * label
    if not 0 < toxic.sum() < rows.sum():
        return np.zeros(languages)
    found = np.full(languages, _best_threshold(steps, toxic, rows))
    for language in range(languages):
        own = spoken == language
        if min(toxic[own].sum(), (rows - toxic)[own].sum()) >= CALIBRATION_ROWS:
            found[language] = _best_threshold(steps[own], toxic[own], rows[own])
    return found


def training_sample(docs: DataFrame, labelled: DataFrame) -> tuple[pa.Table, int]:
    """Texts, languages and labels for training, and the highest key among them.

    ``labelled`` has no texts. Of each different text one row counts; those with the lowest keys are taken, and only
    their texts are read.
    """
    place = F.struct("doc_id", "size", "lang", "toxic").alias("row")
    rows = (labelled.where(_for_fitting()).groupBy("key").agg(F.min(place).alias("row")).select("key", "row.*")
            .orderBy("key").limit(TRAINING_ROWS).toPandas())
    rows = rows[rows["size"].cumsum() - rows["size"] < TRAINING_BYTES]
    if not len(rows):
        return pa.table({"text": pa.array([], pa.string()), "lang": [], "toxic": []}), -2**63
    wanted = docs.sparkSession.createDataFrame(rows[["key", "doc_id", "lang", "toxic"]])  # at most TRAINING_ROWS
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("key")).join(F.broadcast(wanted), ["doc_id", "key"])
    return texts.dropDuplicates(["key"]).orderBy("key").select("text", "lang", "toxic").toArrow(), int(rows["key"].max())


def _for_fitting() -> Column:
    """One text in five is never fitted to, so that small tables have rows for the thresholds too."""
    return F.pmod("key", F.lit(5)) != 4


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document (``doc_id``, ``text``, ``lang``).

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). A bounded sample of the labelled texts trains the
    classifier; all others set the thresholds. Each text is scored once, and no text is shuffled but the sample's.
    """
    docs = text_rows(docs, "doc_id", "text", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"))
    keys = docs.select("doc_id", "lang", F.xxhash64("text").alias("key"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("long")).alias("toxic"))
    labelled = stored(keys.join(labels, "doc_id"), "labelled-texts")
    sample, highest = training_sample(docs, labelled)
    languages = np.asarray(sample["lang"].to_pylist(), dtype=object).astype(str)
    names, counts = np.unique(languages, return_counts=True)
    model = train(pa.concat_arrays([pa.array([], pa.string()), *sample["text"].chunks]), np.asarray(sample["toxic"].to_pylist(), dtype=np.int64),
                  np.where(np.isin(languages, names[counts >= LANGUAGE_ROWS]), languages, ""))
    if model.embeddings is None:
        return docs.select("doc_id", F.lit(model.base).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = word_features(part.column("text"))
                own = [np.clip(shared.value.logits(*words), -30, 30).astype(np.float64), shared.value.languages(*words).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, own), part.column("key")],
                                                 ["doc_id", "logit", "language", "key"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("logit", T.DoubleType()), T.StructField("language", T.LongType()),
                           T.StructField("key", T.LongType())])
    scored = stored(docs.select("doc_id", "text", F.xxhash64("text").alias("key")).mapInArrow(score, schema), "raw-toxicity")
    others = labelled.where(~_for_fitting() | (F.col("key") > highest)).select("doc_id", "key", "toxic")
    counted = gathered(scored.join(others, ["doc_id", "key"])
                       .groupBy("language", F.floor(F.col("logit") * SCORE_STEPS).alias("step"), "toxic").agg(F.count("*")))
    found = thresholds(np.array(counted, np.int64).reshape(-1, 4), model.language_weights.shape[1])
    shift = F.get(F.lit(found.tolist()), F.col("language").cast("int"))
    return scored.select("doc_id", (1 / (1 + F.exp(shift - F.col("logit")))).alias("score"))


def toxicity_scores(spark, base_dir: str) -> DataFrame:
    """Toxicity of every document; rows whose id hashes to remainder 0 of 5 are kept out of training."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = crc_remainder("doc_id", 5) == 0
    return (score_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out))
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
