"""Toxicity of whole texts, learned from voters instead of hand-made labels.

Each voter is a word list or a pattern and either fires on a text or does not. Some
word lists are written down here; others hold word stems that a bounded sample of
labelled texts shows to be telling, so that insults of any language count. A
generative model explains how often voters fire together over the whole corpus by
a hidden class: it estimates how often each voter fires on toxic and on other
texts, and how much voters repeat one another beyond that. Its posterior
probabilities then train a linear classifier over words, which also knows the
company that the listed words keep.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlens.llm.sampling import labelled_sample, without_copies
from navlens.llm.words import Words, find_words, slices
from navlens.session import stage_table

# Insults by what they attack, in English, German, French and Spanish. Words that
# are harmless in another of these languages are left out.
LEXICONS = {
    "wits": "idiot idiots moron morons imbecile imbeciles cretin dimwit halfwit trottel depp crétin imbécile imbécil",
    "folly": "stupid dumb dumbass brainless stupidity dumm blöd bescheuert stupide débile abruti estúpido estúpida tonto",
    "failure": "loser losers failure wimp coward versager verlierer raté lâche perdedor fracasado cobarde",
    "mockery": "clown clowns buffoon joke witzfigur bouffon guignol payaso bufón",
    "worth": "worthless useless nobody wertlos nutzlos nichtsnutz inutile inútil despreciable",
    "waste": "trash garbage rubbish junk abschaum müll dreck ordure déchet basura",
    "scum": "scum vermin parasite parasites filth pest ungeziefer parasit racaille vermine escoria",
    "disgust": "disgusting revolting repulsive vile gross ekelhaft widerlich abstoßend dégoûtant répugnant asqueroso repugnante",
    "pity": "pathetic pitiful laughable ridiculous erbärmlich lächerlich jämmerlich pathétique minable patético ridículo",
    "abuse": "bastard bitch asshole shit fuck fucking arschloch scheiße hurensohn connard merde salaud putain cabrón mierda puta",
    "threat": "kill murder stab strangle töten verrecke crève étrangler matar apuñalar",
}
# Pattern voters: several insults in one text, two close together, and a dense share of them.
PATTERNS = ("several", "close", "dense")
# Stems found in labelled texts are dealt to this many voters.
STEM_VOTERS = 4
STEM_BYTES = (5, 8)
VOTERS = (*LEXICONS, *(f"stems {i + 1}" for i in range(STEM_VOTERS)), *PATTERNS)
LABELLED_ROWS = 2000
TRAINING_TEXTS = 2000
TRAINING_CHARS = 10_000


def _hash_words(words: list[str]) -> np.ndarray:
    data = [w.encode() for w in words]
    offsets = np.concatenate([[0], np.cumsum([len(d) for d in data])])
    return find_words(np.frombuffer(b"".join(data), np.uint8), offsets).hashes


def terms(words: Words) -> np.ndarray:
    """Hashes of all words, then of the stems of all words, size by size."""
    return np.concatenate([words.hashes, *(words.stems(size) ^ np.uint64(size) for size in STEM_BYTES)])


@dataclass
class Lookup:
    """Finds a fixed set of terms in texts; gives the text, the word and the term's number of each occurrence."""

    hashes: np.ndarray
    numbers: np.ndarray

    def __post_init__(self):
        order = np.argsort(self.hashes)
        self.hashes, self.numbers = self.hashes[order], self.numbers[order]
        self.maybe = np.zeros(1 << 18, bool)
        self.maybe[self.hashes >> np.uint64(46)] = True

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not len(self.hashes):
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        hashes = terms(words)
        near = np.flatnonzero(self.maybe[hashes >> np.uint64(46)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[near]), len(self.hashes) - 1)
        hit = self.hashes[place] == hashes[near]
        at = near[hit] % max(1, len(words.hashes))
        return np.searchsorted(words.first, at, "right") - 1, at, self.numbers[place[hit]]


def telling_stems(texts: pa.Array, toxic: np.ndarray, ratio: float = 15.0) -> np.ndarray:
    """Hashes of stems that toxic texts hold far more often than others, the commonest first."""
    pairs = _term_pairs(texts, stems_only=True)
    known, stem = np.unique(pairs[0], return_inverse=True)
    bad = np.bincount(stem, toxic[pairs[1]], len(known))
    good = np.bincount(stem, 1 - toxic[pairs[1]], len(known))
    lift = (bad / max(1, toxic.sum())) / ((good + 0.5) / max(1, (1 - toxic).sum()))
    chosen = np.flatnonzero((bad >= max(3, 0.01 * toxic.sum())) & (lift >= ratio))
    return known[chosen[np.argsort(-bad[chosen], kind="stable")]]


def _term_pairs(texts: pa.Array, stems_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Each term of each text once: term hash and text number."""
    hashes, rows, done = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    for _, _, data, offsets in slices(texts):
        words = find_words(data, offsets)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first)) + done
        hashes.append(terms(words)[len(row) if stems_only else 0:])
        rows.append(np.tile(row, len(STEM_BYTES) + (not stems_only)))
        done += len(offsets) - 1
    known, term = np.unique(np.concatenate(hashes), return_inverse=True)
    pairs = np.unique(term * max(1, done) + np.concatenate(rows))
    return known[pairs // max(1, done)], pairs % max(1, done)


def voter_lookup(stems: np.ndarray) -> Lookup:
    """The terms of all word-list voters."""
    lists = [_hash_words(words.split()) for words in LEXICONS.values()]
    numbers = np.repeat(np.arange(len(lists)), [len(h) for h in lists])
    dealt = len(lists) + np.arange(len(stems)) % STEM_VOTERS
    return Lookup(np.concatenate([*lists, stems]), np.concatenate([numbers, dealt]))


def votes(words: Words, lexicon: Lookup) -> np.ndarray:
    """One number per text whose bits are the voters that fire."""
    texts = len(words.first) - 1
    text_of, at, voter = lexicon.find(words)
    fired = np.zeros(texts, np.int64)
    np.bitwise_or.at(fired, text_of, np.int64(1) << voter)
    at = np.unique(at)
    text_of = np.searchsorted(words.first, at, "right") - 1
    count = np.bincount(text_of, minlength=texts)
    close = np.zeros(texts, bool)
    near = (np.diff(at) <= 60) & (np.diff(text_of) == 0)
    close[text_of[1:][near]] = True
    dense = (count > 0) & (count * 100 >= np.diff(words.first))
    for i, pattern in enumerate((count >= 3, close, dense)):
        fired |= pattern.astype(np.int64) << (len(LEXICONS) + STEM_VOTERS + i)
    return fired


def _bits(masks: np.ndarray) -> np.ndarray:
    return ((masks[:, None] >> np.arange(len(VOTERS))) & 1).astype(float)


@dataclass
class LabelModel:
    """How often each voter fires on either class, its independent weight, and the class prior."""

    fires: np.ndarray  # class by voter
    weight: np.ndarray
    prior: float

    def posterior(self, masks: np.ndarray) -> np.ndarray:
        x = _bits(masks)
        gain = x * np.log(self.fires[1] / self.fires[0]) + (1 - x) * np.log((1 - self.fires[1]) / (1 - self.fires[0]))
        odds = np.log(self.prior / (1 - self.prior)) + gain @ self.weight
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_label_model(masks: np.ndarray, counts: np.ndarray, known: np.ndarray, labels: np.ndarray,
                    weight: np.ndarray, rounds: int = 50) -> LabelModel:
    """Expectation-maximisation over vote patterns and their counts.

    ``known`` are the patterns of texts whose label is known; with their weights they
    count in their own class throughout, which keeps the hidden class the wanted one.

    Voters that go together more than the class explains share their weight: each
    one's log odds are divided by one plus its correlations with the others within
    the classes.
    """
    free = len(masks)
    x = _bits(np.concatenate([masks, known]))
    n = np.concatenate([counts, weight]).astype(float)
    toxic = np.concatenate([np.where(masks != 0, 0.9, 0.01), labels])
    model = LabelModel(np.full((2, len(VOTERS)), 0.5), np.ones(len(VOTERS)), 0.1)
    for _ in range(rounds):
        shares = np.stack([(1 - toxic) * n, toxic * n])
        total = shares.sum(axis=1, keepdims=True)
        fires = (shares @ x + [[0.01], [0.5]]) / (total + [[1.0], [1.0]])
        fires = np.clip(fires, 1e-6, 1 - 1e-6)
        fires[1] = np.maximum(fires[1], fires[0] * 1.01)  # a voter never speaks for the other class
        within = sum((x - fires[c]).T @ ((x - fires[c]) * shares[c][:, None]) for c in (0, 1))
        spread = np.sqrt(np.maximum(np.diag(within), 1e-12))
        related = np.abs(within / np.outer(spread, spread))
        np.fill_diagonal(related, 0)
        model = LabelModel(fires, 1 / (1 + related.sum(axis=1)), float(np.clip(total[1, 0] / total.sum(), 1e-4, 0.5)))
        toxic[:free] = model.posterior(masks)
    return model


@dataclass
class WordClassifier:
    """A linear model over the words and stems that occur in a text."""

    terms: Lookup
    weights: np.ndarray
    bias: float

    def predict(self, words: Words) -> np.ndarray:
        texts, size = len(words.first) - 1, max(1, len(self.weights))
        text_of, _, number = self.terms.find(words)
        pairs = np.unique(text_of * size + number)
        odds = self.bias + np.bincount(pairs // size, self.weights[pairs % size], texts)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_classifier(texts: pa.Array, target: np.ndarray, weight: np.ndarray, steps: int = 400,
                   penalty: float = 1e-4) -> WordClassifier:
    """Logistic regression on the probabilities ``target``.

    Its features are the terms that texts on the toxic side hold at least three
    times as often as others; a penalty then keeps the telling ones.
    """
    count = len(target)
    hashes, row = _term_pairs(texts)
    known, column = np.unique(hashes, return_inverse=True)
    bad = np.bincount(column, target[row], len(known))
    good = np.bincount(column, 1 - target[row], len(known))
    useful = (bad >= 3) & (bad * max(1.0, (1 - target).sum()) >= 3 * (good + 0.5) * target.sum())
    column, row, known = (np.cumsum(useful) - 1)[column[useful[column]]], row[useful[column]], known[useful]
    weight = weight / max(1e-9, weight.sum())
    beta, bias = np.zeros(len(known)), -3.0
    step, step_bias = np.full(len(known), 1e-8), 1e-8
    for _ in range(steps if count else 0):  # each weight has its own step size, by its past gradients
        odds = bias + np.bincount(row, beta[column], count)
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target) * weight
        slope = np.bincount(column, error[row], len(known))
        step += slope ** 2
        step_bias += error.sum() ** 2
        rate = 0.3 / np.sqrt(step)
        moved = beta - rate * slope
        beta = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty * 0.1, 0)
        bias -= 0.3 / np.sqrt(step_bias) * error.sum()
    used = np.flatnonzero(beta)
    return WordClassifier(Lookup(known[used], np.arange(len(used))), beta[used], float(bias))


def _map_words(docs: DataFrame, key: str, text: str, name: str, kind: str, model: object, work) -> DataFrame:
    """Apply ``work(words, model)`` to whole texts: one value per row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [work(find_words(data, offsets), shared.value) for _, _, data, offsets in slices(batch.column(1))]
            values = pa.array(np.concatenate(parts)) if parts else pa.array([], pa.int64() if kind == "bigint" else pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), values], names=[key, name])

    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(
        mapped, f"`{key}` {docs.schema[key].dataType.simpleString()}, {name} {kind}")


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id",
          text: str = "text") -> WordClassifier:
    """Fit voters, label model and classifier.

    ``labels`` (key, ``label`` 0 or 1) only serves to find telling stems, in at most
    ``LABELLED_ROWS`` texts of each label. The label model is fitted to the votes on
    all of ``docs``; the classifier to at most ``TRAINING_TEXTS`` texts on either side
    of its posterior.
    """
    known = without_copies(labelled_sample(docs, labels.where(F.col(label).isin(0, 1)), label, LABELLED_ROWS,
                                           TRAINING_CHARS, key, text))
    stems = telling_stems(pa.array(known["text"], pa.string()), known["label"].to_numpy(float))
    lexicon = voter_lookup(stems)
    cast = stage_table(_map_words(docs, key, text, "votes", "bigint", lexicon, votes), "votes")
    patterns = cast.groupBy("votes").count().toPandas()  # at most one row per combination of voters
    model = fit_label_model(patterns["votes"].to_numpy(np.int64), patterns["count"].to_numpy(),
                            _votes_on(known["text"], lexicon), known["label"].to_numpy(float), known["weight"].to_numpy(float))
    patterns["toxic"] = model.posterior(patterns["votes"].to_numpy(np.int64))
    bad = [int(v) for v in patterns.loc[patterns["toxic"] >= 0.5, "votes"]]
    judged = cast.select(key, F.col("votes").isin(bad).cast("int").alias("side"))
    sample = without_copies(labelled_sample(docs, judged, "side", TRAINING_TEXTS, TRAINING_CHARS, key, text))
    return fit_classifier(pa.array(sample["text"], pa.string()), model.posterior(_votes_on(sample["text"], lexicon)),
                          sample["weight"].to_numpy(float))


def _votes_on(texts: pd.Series, lexicon: Lookup) -> np.ndarray:
    masks = [votes(find_words(data, offsets), lexicon) for _, _, data, offsets in slices(pa.array(texts, pa.string()))]
    return np.concatenate([np.empty(0, np.int64), *masks])


def score(docs: DataFrame, classifier: WordClassifier, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key and ``score``, the probability that the whole text is toxic.

    Null texts score as empty ones. Rows that repeat give repeated results; other
    columns play no part.
    """
    return _map_words(docs, key, text, "score", "double", classifier, lambda words, model: model.predict(words))
