"""Document quality from overlapping weak labellers.

Several labellers, human and heuristic, each give an opinion on some documents.
Expectation-maximization estimates how reliable each one is from how they agree,
and so the likely class of every combination of opinions.  These posterior labels
train a linear scorer on hashed words, which then judges every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cormorant.llm.hash_exchange import row_key
from cormorant.llm.words import Words, hash_spans, mix, slices, split_words
from cormorant.session import shared_dir

CLASSES = ["clean", "junk", "toxic"]
#: First guess of how often each labeller gives each vote (rows) to documents of each class (columns).
LABELLERS = {
    "reviewer": [[0.998, 0.001, 0.001], [0.001, 0.998, 0.001], [0.001, 0.001, 0.998]],
    "repetition": [[0.999, 0.7, 0.999], [0.001, 0.3, 0.001]],
    "signs": [[0.999, 0.7, 0.999], [0.001, 0.3, 0.001]],
    "capitals": [[0.999, 0.7, 0.999], [0.001, 0.3, 0.001]],
    "separators": [[0.999, 0.7, 0.999], [0.001, 0.3, 0.001]],
    "insults": [[0.999, 0.999, 0.5], [0.001, 0.001, 0.5]],
}
#: English insults and belittling words.
INSULTS = ["dumb", "garbage", "idiot", "idiots", "loser", "losers", "moron", "morons", "pathetic", "scum", "stupid",
           "trash", "useless", "vermin", "worthless"]
NO_VOTE = -1
SURE = 0.96
FEATURE_BITS = 18
#: Documents that one task learns from, about.
SHARD_DOCUMENTS = 9_000
#: Steps between 0 and 1 in which held-out probabilities are counted.
_BINS = 10_000
STEM_BYTES = (4, 6)
ENDING_BYTES = 3

_UPPER, _LETTER, _SIGN, _BAR = (np.isin(np.arange(256), list(chars.encode("latin-1"))) for chars in (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "!#$%&*+/<=>@\\^_`{|}~", "|"))


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _shares(words: Words) -> dict[str, np.ndarray]:
    """Per document: shares of words that repeat the one before, of signs, capitals and column separators."""
    documents, n_words = words.document_of(), np.diff(words.first)
    same = (words.hashes[1:] == words.hashes[:-1]) & (documents[1:] == documents[:-1])
    echoes = np.bincount(documents[1:][same], minlength=len(n_words))

    some = np.flatnonzero(n_words)
    spans = list(zip(some.tolist(), words.starts[words.first[some]].tolist(), words.ends[words.first[some + 1] - 1].tolist()))

    def count(kind: np.ndarray) -> np.ndarray:
        found, total = kind[words.data], np.zeros(len(n_words))
        for i, start, end in spans:
            total[i] = np.count_nonzero(found[start:end])
        return total

    letters = count(_LETTER)
    return {"repetition": _share(echoes, n_words), "signs": _share(count(_SIGN), n_words),
            "capitals": _share(count(_UPPER), letters), "separators": _share(count(_BAR), n_words)}


def heuristic_votes(texts: pa.Array, words: Words) -> np.ndarray:
    """One row per document, one column per labeller after the first; no vote where the text is unclear."""
    shares, n_words = _shares(words), np.diff(words.first)
    votes = []
    for name, fine, junk in (("repetition", 0.03, 0.15), ("signs", 0.1, 0.4), ("capitals", 0.2, 0.5),
                             ("separators", 0.05, 0.2)):
        votes.append(np.where(shares[name] >= junk, 1, np.where(shares[name] <= fine, 0, NO_VOTE)))
    plain = split_words(texts, lower=True, signs=False)
    insults = split_words(pa.array(INSULTS)).hashes
    rude = np.bincount(plain.document_of(), weights=np.isin(plain.hashes, insults), minlength=len(n_words))
    votes.append(np.where(rude > 0, 1, 0))
    out = np.stack(votes, axis=1)
    out[n_words == 0] = NO_VOTE
    return out


def estimate_posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Class probabilities of each combination of votes.

    ``votes`` has a row per combination and a column per labeller.  Labellers are
    taken to err independently within a class.  The first guess in ``LABELLERS``
    settles what each class means.  It stays in force with the weight of as many
    more votes for reviewers, and of three tenths as many for the heuristics.
    """
    guess = [np.array(table) for table in LABELLERS.values()]
    strength = [counts[votes[:, k] != NO_VOTE].sum() * (0.3 if k else 1) + 1 for k in range(len(guess))]
    chance, prior = list(guess), np.array([0.8, 0.1, 0.1])
    for _ in range(rounds):
        logs = np.tile(np.log(prior), (len(votes), 1))
        for k, table in enumerate(chance):
            given = votes[:, k] != NO_VOTE
            logs[given] += np.log(table[votes[given, k]])
        posterior = np.exp(logs - logs.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)
        weight = posterior * counts[:, None]
        prior = (weight.sum(axis=0) + 1) / (weight.sum() + len(CLASSES))
        for k, table in enumerate(chance):
            seen = np.stack([weight[votes[:, k] == v].sum(axis=0) for v in range(len(table))])
            seen += strength[k] * prior * guess[k]
            chance[k] = seen / seen.sum(axis=0)
    return posterior


def hashed_features(texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each document, and where each document's begin.

    Features are lower-case words without punctuation, their first bytes (inflected
    forms of a word mostly begin alike), the last bytes of words with their
    punctuation, and the shares of repetitions, signs, capitals and separators,
    in steps that are finer for small shares.
    """
    plain = split_words(texts, lower=True, signs=False)
    n = len(words.first) - 1
    parts, documents = [plain.hashes], [plain.document_of()] * (1 + len(STEM_BYTES))
    for size in STEM_BYTES:
        stems = hash_spans(plain.data, plain.starts, np.minimum(plain.ends, plain.starts + size))
        parts.append(mix(stems + np.uint64(size)))
    parts.append(mix(hash_spans(words.data, np.maximum(words.starts, words.ends - ENDING_BYTES), words.ends)))
    documents.append(words.document_of())
    for k, share in enumerate(_shares(words).values()):
        parts.append(mix((np.sqrt(np.minimum(share, 2)) * 10).astype(np.uint64) + np.uint64(1000 * (k + 1))))
        documents.append(np.arange(n))
    slots = (np.concatenate(parts) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    both = np.sort(np.concatenate(documents) << FEATURE_BITS | slots)
    both = both[np.diff(both, prepend=-1) != 0]
    return both & ((1 << FEATURE_BITS) - 1), np.searchsorted(both >> FEATURE_BITS, np.arange(n + 1))


def _pack(features: np.ndarray, first: np.ndarray) -> pa.Array:
    """Each document's sorted features in two bytes each, after the places where their upper bits grow."""
    low = (features & 0xFFFF).astype("<u2")
    steps = np.arange(1, 1 << FEATURE_BITS >> 16) << 16
    return pa.array([np.searchsorted(features[a:b], steps).astype("<u4").tobytes() + low[a:b].tobytes()
                     for a, b in zip(first.tolist(), first[1:].tolist())], pa.binary())


def _unpack(packed: bytes) -> np.ndarray:
    """The features that :func:`_pack` has packed."""
    steps = (1 << FEATURE_BITS >> 16) - 1
    features = np.frombuffer(packed, "<u2", offset=4 * steps).astype("<i4")
    for place in np.frombuffer(packed, "<u4", steps).tolist():
        features[place:] += 1 << 16
    return features


def _sums(weights: np.ndarray, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per document (rows) and class (columns), the sum of its features' weights; ``weights`` has a row per class."""
    out, some = np.zeros((len(first) - 1, len(weights))), np.flatnonzero(np.diff(first))
    if len(some):
        for k, own in enumerate(weights):
            out[some, k] = np.add.reduceat(own[features], first[some])
    return out


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


@dataclass
class LinearScorer:
    """Weights of hashed features for each class, and the least probability of being clean to be accepted."""

    weights: np.ndarray
    bias: np.ndarray
    least_clean: float = 0.5

    def probabilities(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return _softmax(_sums(self.weights.T, features, first) + self.bias)


def train_scorer(rows: list[np.ndarray], labels: np.ndarray, steps: int = 600, batch: int = 200,
                 least_documents: int = 4, penalty: float = 1e-3) -> LinearScorer:
    """Softmax regression on soft labels, with step sizes that shrink per weight.

    ``penalty`` pulls weights to zero, which leaves the few features that tell
    classes apart even in long documents.  Features of fewer than
    ``least_documents`` training documents are left out.
    """
    order = np.random.default_rng(0).permutation(len(rows))
    labels, size = labels[order], np.array([len(rows[i]) for i in order], dtype=np.int64)
    features = np.concatenate([*(rows[i] for i in order), np.empty(0, np.int32)])
    common = np.bincount(features, minlength=1 << FEATURE_BITS) >= least_documents
    kept = common[features]
    first = np.append(0, np.cumsum(kept))[np.append(0, np.cumsum(size))]
    features = (np.cumsum(common) - 1)[features[kept]]
    weights = np.zeros((len(CLASSES), np.count_nonzero(common)))
    squares, bias = np.full(weights.shape, 1e-4), np.log(labels.sum(axis=0) + 1)
    step, rate = np.empty(weights.shape), np.empty(weights.shape)
    for at in range(steps if rows else 0):
        chosen = np.arange(at * batch, (at + 1) * batch) % len(rows)
        runs = np.split(chosen, np.flatnonzero(np.diff(chosen) < 0) + 1)
        used = [features[first[r[0]]:first[r[-1] + 1]] for r in runs]
        used = used[0] if len(used) == 1 else np.concatenate(used)
        length = first[chosen + 1] - first[chosen]
        error = _softmax(_sums(weights, used, np.append(0, np.cumsum(length))) + bias) - labels[chosen]
        error /= len(chosen)
        for k in range(len(CLASSES) - 1):
            step[k] = np.bincount(used, np.repeat(error[:, k], length), weights.shape[1])
        np.negative(step[:-1].sum(axis=0), out=step[-1])  # a document's errors add up to zero
        np.multiply(step, step, out=rate)
        squares += rate
        np.divide(0.1, np.sqrt(squares, out=rate), out=rate)
        step *= rate
        weights -= step
        rate *= penalty
        weights -= np.clip(weights, -rate, rate, out=step)
        bias -= 0.1 * error.sum(axis=0)
    out = np.zeros((1 << FEATURE_BITS, len(CLASSES)))
    out[common] = weights.T
    return LinearScorer(out, bias)


def _votes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's votes (row_key, reviewer, votes), stored once."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                votes = heuristic_votes(texts, split_words(texts)).astype(np.int8)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([v.tobytes() for v in votes], pa.binary())],
                    ["doc_id", "row_key", "votes"])

    voted = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), row_key().alias("row_key"), "text").mapInArrow(
        vote, "doc_id bigint, row_key bigint, votes binary")
    said = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    said = said.select("doc_id", F.when(F.col("quality") == 0, 1).when(F.col("toxic") == 1, 2)
                       .when(F.col("quality") == 1, 0).alias("reviewer"))
    return voted.join(said, "doc_id", "left").select(
        "row_key", F.coalesce("reviewer", F.lit(NO_VOTE)).alias("reviewer"), "votes").checkpoint()


def _training_features(docs: DataFrame, chosen: DataFrame, shards: int) -> DataFrame:
    """Packed features of the chosen rows (row_key, pattern), with the shard of each.

    Both tables are dealt by shard together, and a window brings each row its
    pattern, so that the features travel once, and the texts not at all.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                packed = _pack(*hashed_features(texts, split_words(texts)))
                yield pa.RecordBatch.from_arrays([part.column(0), packed], ["row_key", "features"])

    shard = F.pmod(F.xxhash64("row_key"), F.lit(shards))
    rows = docs.select(row_key().alias("row_key"), "text").mapInArrow(pack, "row_key bigint, features binary")
    both = rows.withColumn("pattern", F.lit(None).cast("int")).unionByName(chosen, allowMissingColumns=True)
    both = both.withColumn("shard", shard).repartition(2 * shards, "shard")
    known = both.withColumn("pattern", F.max("pattern").over(Window.partitionBy("shard", "row_key")))
    return known.where("features IS NOT NULL AND pattern IS NOT NULL")


def _learn_halves(posterior: np.ndarray, shift: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """A function that trains one scorer on each half of a shard and tries it on the other half.

    It returns the scorers' weights that are not zero, their biases (with ``shift`` added), and how many clean
    documents of the other half got which probability of being clean.  Equal texts are in the same half.
    """

    def learn(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("row_key")
        labels = posterior[shard["pattern"].to_numpy()]
        rows = [_unpack(x.as_py()) for x in shard["features"]]
        half = np.array([zlib.crc32(x) & 1 for x in rows])
        found = []
        for own in np.unique(half):
            scorer = train_scorer([r for r, h in zip(rows, half) if h == own], labels[half == own])
            scorer.bias += shift
            used = np.flatnonzero(scorer.weights.any(axis=1))
            found += [("weight", used, scorer.weights[used]), ("bias", np.zeros(1, int), scorer.bias[None])]
            clean = [rows[i] for i in np.flatnonzero((half != own) & (labels[:, 0] > 0.5))]
            if clean:
                p = scorer.probabilities(np.concatenate(clean), np.cumsum([0, *map(len, clean)]))[:, 0]
                bins, n = np.unique((p * _BINS).astype(int), return_counts=True)
                found.append(("held out", bins, np.repeat(n[:, None], len(CLASSES), axis=1)))
        kinds = np.repeat([kind for kind, _, _ in found], [len(slots) for _, slots, _ in found])
        values = np.concatenate([v for _, _, v in found]).astype(float)
        return pa.table([pa.array(kinds.tolist(), pa.string()), pa.array(np.concatenate([x for _, x, _ in found]), pa.int32()),
                         *map(pa.array, values.T.copy())], ["kind", "slot", *CLASSES])

    return learn


def fit_scorer(docs: DataFrame, labels: DataFrame, may_lose: float = 0.01) -> LinearScorer:
    """Fit the scorer on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality, toxic; 1 or 0).

    Votes are counted over all documents.  Linear models learn from every document
    whose class is sure (from all, if no document is surely clean): these are dealt
    by a hash into shards of bounded size, each half of a shard trains a model, and
    the scorer is the mean of all models.  The bias makes up for the classes'
    different shares among these documents and among all.

    Each of these documents is also judged by the model of its shard's other half.
    Documents are accepted from the probability on that all but ``may_lose`` of the
    clean ones reach, and never below one half.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    voted = _votes(docs, labels)
    patterns = voted.groupBy("reviewer", "votes").count().orderBy("reviewer", "votes").collect()
    counts = np.array([r["count"] for r in patterns], dtype=np.int64)
    table = np.array([[r.reviewer, *np.frombuffer(r.votes, np.int8)] for r in patterns], dtype=np.int64)
    posterior = estimate_posteriors(table.reshape(-1, len(LABELLERS)), counts)
    likely, sure = posterior.argmax(axis=1), posterior.max(axis=1, initial=0) >= SURE
    if not (sure & (likely == 0)).any():
        sure[:] = True
    overall, learned = posterior.T @ counts, posterior[sure].T @ counts[sure]
    shift = np.log((overall + 1) / (overall.sum() + 3)) - np.log((learned + 1) / (learned.sum() + 3))
    known = spark.createDataFrame([(r.reviewer, r.votes, k) for k, r in enumerate(patterns) if sure[k]],
                                  "reviewer int, votes binary, pattern int")
    chosen = voted.join(F.broadcast(known), ["reviewer", "votes"]).select("row_key", "pattern").dropDuplicates(["row_key"])
    shards = -(-int(counts[sure].sum()) // SHARD_DOCUMENTS)
    learnt = _training_features(docs, chosen, max(shards, 1)).groupBy("shard").applyInArrow(
        _learn_halves(posterior, shift), "kind string, slot int, clean double, junk double, toxic double")
    total = learnt.groupBy("kind", "slot").agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in CLASSES)).toArrow()
    kind, slot = np.array(total["kind"].to_pylist(), dtype=object), total["slot"].to_numpy()
    values = np.stack([total[c].to_numpy() for c in CLASSES], axis=1)
    scorer = LinearScorer(np.zeros((1 << FEATURE_BITS, len(CLASSES))), shift)
    if len(kind):
        models = total["n"].to_numpy()[kind == "bias"][0]
        scorer.weights[slot[kind == "weight"]] = values[kind == "weight"] / models
        scorer.bias = values[kind == "bias"][0] / models
    held = np.bincount(slot[kind == "held out"], values[kind == "held out", 0], _BINS + 1)
    if held.any():
        scorer.least_clean = max(scorer.least_clean, float(np.argmax(np.cumsum(held) > may_lose * held.sum()) / _BINS))
    return scorer


def _judge(scorer: LinearScorer, output: Callable) -> Callable:
    """A batch function that passes rows and their class probabilities to ``output``."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                yield output(part, scorer.probabilities(*hashed_features(texts, split_words(texts))))

    return judge


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Class probabilities of each document, and whether it is accepted.

    ``docs`` needs ``doc_id`` (bigint) and ``text``, ``labels`` needs ``doc_id``,
    ``quality`` and ``toxic``; other columns are ignored.  Returns one row per row
    of ``docs``: doc_id, clean, junk, toxic, accepted.  Without any labels the
    heuristic labellers decide.  Null and empty texts are judged by their lack of
    features, null and repeated ids like any others.  An empty table gives an
    empty result.
    """
    names = ["doc_id", *CLASSES, "accepted"]
    scorer = fit_scorer(docs, labels)

    def rows(part: pa.RecordBatch, p: np.ndarray) -> pa.RecordBatch:
        accepted = pa.array(p[:, 0] >= scorer.least_clean)
        return pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, p.T.copy()), accepted], names)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _judge(scorer, rows),
        "doc_id bigint, clean double, junk double, toxic double, accepted boolean")


def keep_clean(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that :func:`score_documents` accepts, with all columns."""
    scorer = fit_scorer(docs, labels)
    return docs.mapInArrow(_judge(scorer, lambda part, p: part.filter(pa.array(p[:, 0] >= scorer.least_clean))), docs.schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from ``labels`` and heuristics."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                           spark.read.parquet(f"{sf_dir}/labels.parquet"))
