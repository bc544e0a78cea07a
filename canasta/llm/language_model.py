"""Scoring texts with a log-bilinear model trained by noise contrast.

The model predicts a word from the two before it: position-weighted word
vectors add up to a query vector, whose products with all output vectors
are normalised into probabilities. Its vocabulary has a fixed size: the
most frequent words, the end of a text, and classes that share out all
other words by their last two bytes. Within its class, a word has the
probability of its smoothed count, and words never seen share one more
count, so every token has a proper probability.

Word counts cover all training texts. Rare words are never gathered
anywhere: their counts meet the texts that use them in a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canasta.llm.text_arrays import LOWER, Words, row_chunks, split_words
from canasta.session import materialize

FREQUENT_WORDS = 1000  # with an output vector of their own
CLASSES = 128  # of all other words
KNOWN_WORDS = 60_000  # whose counts every task holds; the others are joined
END, START = FREQUENT_WORDS + CLASSES, FREQUENT_WORDS + CLASSES + 1
SIZE = FREQUENT_WORDS + CLASSES + 1  # outputs: all ids but START
WIDTH, CONTEXT = 16, 2
NOISE, BATCH, RATE = 128, 512, 0.07
ROUNDS = 2  # each trains on its share of the texts and averages the tasks' models
_MERGE = 32  # models that one task averages


class Counts(NamedTuple):
    """What tasks know of the training corpus."""

    words: np.ndarray  # hashes of the known words, sorted
    n: np.ndarray  # their counts
    ids: np.ndarray  # their ids in the model
    class_norm: np.ndarray  # log10 of each class's smoothed total
    tokens: int
    distinct: int
    texts: int  # training texts, which is the count of the end token


class Weights(NamedTuple):
    inputs: np.ndarray
    position: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


def word_classes(words: Words) -> np.ndarray:
    last = LOWER[words.data[words.ends - 1]].astype(np.uint32)
    before = LOWER[words.data[np.maximum(words.ends - 2, words.starts)]].astype(np.uint32)
    return (((last * np.uint32(256) + before) * np.uint32(2654435761)) >> np.uint32(25)).astype(np.int64) % CLASSES


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, data, offsets in row_chunks(batches, "text"):
        words = split_words(data, offsets)
        found, at, n = np.unique(words.hashes, return_index=True, return_counts=True)
        yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(word_classes(words)[at]), pa.array(n)],
                              ["word", "class", "n"])


def count_words(training: DataFrame) -> DataFrame:
    """Count of every distinct word of all texts: word (hash), class, n."""
    return training.select("text").mapInArrow(_word_counts, "word long, class long, n long").groupBy(
        "word", "class").agg(F.sum("n").alias("n"))


def summarise(counts: DataFrame, texts: int) -> Counts:
    """The bounded part of the counts that every task gets."""
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow()
    words, n, kind = (top[c].to_numpy().copy() for c in ("word", "n", "class"))
    ids = np.where(np.arange(len(n)) < FREQUENT_WORDS, np.arange(len(n)), FREQUENT_WORDS + kind)
    totals = np.zeros((CLASSES, 2))
    for row in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        totals[row["class"]] = row["n"], row["v"]
    tokens, distinct = int(totals[:, 0].sum()), int(totals[:, 1].sum())
    np.subtract.at(totals, kind[:FREQUENT_WORDS], np.stack([n, np.ones_like(n)], 1)[:FREQUENT_WORDS])
    order = np.argsort(words.view(np.uint64))
    return Counts(words.view(np.uint64)[order], n[order], ids[order],
                  np.log10(totals[:, 0] + 0.5 * (totals[:, 1] + 1)), tokens + texts, distinct + (texts > 0), texts)


def token_ids(words: Words, counts: Counts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of the words: place among the known ones (-1: none) and id. Of all
    tokens, ends included: id, and the ids of the tokens before each."""
    if len(counts.words):
        place = np.minimum(np.searchsorted(counts.words, words.hashes), len(counts.words) - 1)
        place = np.where(counts.words[place] == words.hashes, place, -1)
        ids = np.where(place >= 0, counts.ids[place], FREQUENT_WORDS + word_classes(words))
    else:
        place, ids = np.full(len(words.hashes), -1), FREQUENT_WORDS + word_classes(words)
    n_texts = len(words.first) - 1
    tokens = np.insert(ids, words.first[1:], END)
    begin = words.first[:-1] + np.arange(n_texts)
    age = np.arange(len(tokens)) - np.repeat(begin, np.diff(words.first) + 1)
    before = np.stack([np.where(age > i, np.roll(tokens, i + 1), START) for i in range(CONTEXT)], 1)
    return place, ids, tokens, before


def start_weights(counts: DataFrame, known: Counts) -> tuple[Weights, np.ndarray]:
    """Small random vectors, with biases that give the word frequencies,
    and those frequencies, which the noise words follow."""
    seen = np.full(SIZE, 0.5)
    np.add.at(seen, known.ids[known.ids < FREQUENT_WORDS], known.n[known.ids < FREQUENT_WORDS])
    seen[FREQUENT_WORDS:END] += 10 ** known.class_norm
    seen[END] += known.texts
    share = seen / seen.sum()
    rng = np.random.default_rng(5)
    draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    return Weights(draw(SIZE + 1, WIDTH), np.ones((CONTEXT, WIDTH), np.float32), draw(SIZE, WIDTH),
                   np.log(share).astype(np.float32)), share


def _summed(ids: list[np.ndarray], rows: list[np.ndarray], size: int) -> np.ndarray:
    """Sums of the rows that have each id."""
    places = np.concatenate(ids)[:, None] * WIDTH + np.arange(WIDTH)
    return np.bincount(places.ravel(), np.concatenate(rows).ravel(), size * WIDTH).reshape(size, WIDTH)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(weights: Weights, share: np.ndarray, tokens: np.ndarray, before: np.ndarray, state: list, rng) -> Weights:
    """One pass of noise-contrastive steps over the tokens. Each batch is
    told apart from noise words drawn by frequency; ``state`` keeps the
    squared gradients that scale the steps. Changes ``weights``."""
    inputs, position, outputs, bias = weights
    noise_score = np.log(NOISE * share).astype(np.float32)
    cumulated = np.cumsum(share)
    for at in range(0, len(tokens), BATCH):
        word, context = tokens[at:at + BATCH], before[at:at + BATCH].T
        noise = np.minimum(np.searchsorted(cumulated, rng.random(NOISE)), SIZE - 1)
        vectors = [inputs[ids] for ids in context]
        query = sum(v * p for v, p in zip(vectors, position))
        own, other, offset = outputs[word], outputs[noise], bias - noise_score
        true = 1 - _sigmoid((query * own).sum(1) + offset[word])
        false = -_sigmoid(query @ other.T + offset[noise])
        to_query = true[:, None] * own + false @ other
        steps = (
            _summed(context, [to_query * p for p in position], SIZE + 1),
            np.stack([(to_query * v).sum(0) for v in vectors]),
            _summed([word, noise], [true[:, None] * query, false.T @ query], SIZE),
            np.bincount(np.concatenate([word, noise]), np.concatenate([true, false.sum(0)]), SIZE))
        for weight, step, squares in zip(weights, steps, state):
            step = (step / len(word)).astype(np.float32)
            squares += step * step
            weight += RATE * step / np.sqrt(squares)
    return weights


def _pack(weights: Weights) -> bytes:
    return np.concatenate([w.ravel() for w in weights]).astype(np.float32).tobytes()


def _unpack(flat: np.ndarray) -> Weights:
    shapes = (SIZE + 1, WIDTH), (CONTEXT, WIDTH), (SIZE, WIDTH), (SIZE,)
    ends = np.cumsum([math.prod(s) for s in shapes])[:-1]
    return Weights(*(p.reshape(s).copy() for p, s in zip(np.split(flat.astype(np.float32), ends), shapes)))


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = 0.0, 0
    for batch in batches:
        for model, tokens in zip(batch.column("model").to_pylist(), batch.column("tokens").to_pylist()):
            total, n = total + np.frombuffer(model, np.float32).astype(np.float64) * tokens, n + tokens
    if n:
        yield pa.record_batch([pa.array([(total / n).astype(np.float32).tobytes()], pa.binary()), pa.array([n])],
                              ["model", "tokens"])


def learn(training: DataFrame, counts: DataFrame, known: Counts) -> Weights:
    """Train on every text: in each round, tasks go through their share of
    the texts from the same start, and their models are averaged, a few in
    each task until one is left."""
    context = training.sparkSession.sparkContext
    weights, share = start_weights(counts, known)
    for turn in range(ROUNDS):
        shared = context.broadcast((weights, share, known))

        def train_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, frequencies, corpus = shared.value
            own = Weights(*(w.copy() for w in own))
            state, rng, n = [np.full(w.shape, 1e-6, np.float32) for w in own], np.random.default_rng(9), 0
            for _, data, offsets in row_chunks(batches, "text"):
                _, _, tokens, before = token_ids(split_words(data, offsets), corpus)
                own, n = train(own, frequencies, tokens, before, state, rng), n + len(tokens)
            if n:
                yield pa.record_batch([pa.array([_pack(own)], pa.binary()), pa.array([n])], ["model", "tokens"])

        part = training.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text")
        models = materialize(part.mapInArrow(train_task, "model binary, tokens long"), "models")
        while (n := models.count()) > 1:
            models = materialize(models.repartition(math.ceil(n / _MERGE)).mapInArrow(
                _average, "model binary, tokens long"), "models")
        for row in models.collect():
            weights = _unpack(np.frombuffer(row["model"], np.float32))
    return weights


class Scorer:
    """log10 probabilities of tokens after the ones before them. What all
    outputs add up to is worked out once for each context and kept; a task
    meets far fewer contexts than tokens."""

    def __init__(self, weights: Weights) -> None:
        self.weights = weights
        self.norms = np.full((SIZE + 1) ** CONTEXT, np.nan, np.float32)

    def __call__(self, tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
        inputs, position, outputs, bias = self.weights
        code = before @ (SIZE + 1) ** np.arange(CONTEXT)
        new = np.unique(code[np.isnan(self.norms[code])])
        for at in range(0, len(new), 256):  # blocks that stay in a processor's cache
            part = new[at:at + 256]
            context = part[:, None] // (SIZE + 1) ** np.arange(CONTEXT) % (SIZE + 1)
            scores = (inputs[context] * position).sum(1) @ outputs.T
            scores += bias
            top = scores.max(1)
            scores -= top[:, None]
            self.norms[part] = np.log(np.exp(scores, out=scores).sum(1)) + top
        own = bias[tokens] - self.norms[code]
        for i in range(CONTEXT):
            own += np.einsum("ij,ij->i", (inputs * position[i])[before[:, i]], outputs[tokens])
        return own / math.log(10)


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score all texts of ``documents`` with a model of ``training``'s texts.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that the
    training texts have), train_tokens, base_score (smoothed single-token
    frequencies) and score, both log10 probabilities of the whole text. A
    null text is empty: only its end is scored. No training text leaves
    all counts at zero. Every row gets its own result, repeated ids too.
    """
    training = training.select(F.coalesce("text", F.lit("")).alias("text"))
    counts = materialize(count_words(training), "word-counts")
    known = summarise(counts, training.count())
    shared = documents.sparkSession.sparkContext.broadcast((learn(training, counts, known), known))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, corpus = shared.value
        log_probabilities = Scorer(weights)
        row_id = TaskContext.get().partitionId() << 40
        log_n = np.log10(corpus.n + 0.5)
        log_end = math.log10(corpus.texts + 0.5)
        norm = math.log10(corpus.tokens + 0.5 * (corpus.distinct + 1))
        for rows, data, offsets in row_chunks(batches, "text"):
            words = split_words(data, offsets)
            place, ids, tokens, before = token_ids(words, corpus)
            n_words, n_texts = np.diff(words.first), rows.num_rows
            text = np.repeat(np.arange(n_texts), n_words)
            per_text = lambda x: np.bincount(text, x, n_texts)
            count = np.where(place >= 0, log_n[place] if len(log_n) else 0.0, 0.0)
            classed = ids >= FREQUENT_WORDS
            model = np.bincount(np.repeat(np.arange(n_texts), n_words + 1), log_probabilities(tokens, before), n_texts)
            model += per_text(np.where(classed, count - corpus.class_norm[np.where(classed, ids - FREQUENT_WORDS, 0)], 0))
            base = per_text(count) + log_end - (n_words + 1) * norm
            rare = place < 0
            ends = np.concatenate([[0], np.cumsum(np.bincount(text[rare], minlength=n_texts))]).astype(np.int32)
            yield pa.record_batch(
                [pa.array(np.arange(n_texts) + row_id), rows.column("doc_id"), pa.array(n_words + 1),
                 pa.array(per_text(place >= 0).astype(np.int64) + (corpus.texts > 0)), pa.array(base), pa.array(model),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(words.hashes[rare].view(np.int64)))],
                ["row", "doc_id", "n_tokens", "n_known", "base", "model", "rare"])
            row_id += n_texts

    id_type = documents.schema["doc_id"].dataType.simpleString()
    scored = materialize(documents.select("doc_id", "text").mapInArrow(
        score, f"row long, doc_id {id_type}, n_tokens long, n_known long, base double, model double, rare array<long>"),
        "scored-texts")
    uses = scored.select("row", F.explode("rare").alias("word"))
    rest = uses.join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.count("n").alias("found"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest"))
    rest_score = F.coalesce("rest", F.lit(0.0))
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + rest_score).alias("base_score"), (F.col("model") + rest_score).alias("score"))
