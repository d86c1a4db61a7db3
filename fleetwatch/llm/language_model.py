"""Log-bilinear language model, trained by noise-contrastive estimation.

Frequent words have vectors of their own, and their number grows with the
training texts; the others share one vector for each group of endings.  The
vectors of the two preceding words, each through its own matrix, add up to a
query.  It predicts a class, which is one of the most frequent words or a
group, and then the word within the group.  Both steps are normalised, at the
cost of the classes and one group instead of all words.  Words without a vector
share the probability left to them in their group by their counts.

All training documents are learned from.  In each round tasks improve the model
on their shares of the texts, and the results are averaged.

Defined results for odd rows: NULL and empty texts consist of the end token
alone; repeated rows are each scored and each counted in training; without
training documents every token has probability one in the base score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import by_group, stored

# Classes that stand for one word each (the first for the end of a text), and groups of words.
# Units are what has a vector: the classes, a group's standing for its words without one, then
# the other words with their own.
SINGLES, GROUPS = 96, 96
CLASSES = SINGLES + GROUPS
DIMENSIONS = 32
# Most frequent words whose counts every task holds; the others are joined.
HELD_WORDS = 200_000
# Rounds of training, tokens learned from at least (small tables are repeated), tokens dealt to a
# round at a time, and tokens that one version of the model learns from in a round at least.
ROUNDS, LEAST_TOKENS, PIECE_TOKENS, SHARE_TOKENS = 8, 4_000_000, 10_000, 250_000
# Tokens that a task reads in a round at least for each unit of the model that it sends back, so
# that what is shuffled grows with the texts and not with texts times vocabulary.
TOKENS_PER_UNIT = 64
# Texts learned from at a time, and texts whose words are held apart at a time.
LESSON_TEXTS, SPLIT_TEXTS = 10_000, 2_000
# Numbers of the model that are averaged together.
BLOCK = 1 << 16


def _identify(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the group of each word; a group shares its last two bytes."""
    words = words.cast(pa.binary())
    hashes = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    endings = pc.binary_slice(words, -2).dictionary_encode()
    groups = np.array([zlib.crc32(ending) % GROUPS for ending in endings.dictionary.to_pylist()], dtype=np.int16)
    return np.fromiter(hashes, np.uint64, len(words)).view(np.int64), groups[endings.indices.to_numpy()]


def number_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of all texts as numbers, where texts end, and the distinct words by number.

    The end token, an empty word, closes each text.
    """
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # Splitting leaves an empty word behind a last space, and of an empty text.
    closed = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(texts, "", " "))
    split = pc.ascii_split_whitespace(closed)
    coded = split.flatten().dictionary_encode()
    return coded.indices.to_numpy(), np.cumsum(pc.list_value_length(split).to_numpy(), dtype=np.int64), coded.dictionary


@dataclass(frozen=True)
class Vocabulary:
    """Counts of the training tokens that every task needs."""

    tokens: int
    distinct: int
    held: np.ndarray
    held_counts: np.ndarray
    own: np.ndarray
    group_mass: np.ndarray
    unit_classes: np.ndarray
    unit_mass: np.ndarray

    def units(self, hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """The unit of each word, from its hash and its group."""
        order = np.argsort(self.own)
        at = order[np.minimum(np.searchsorted(self.own, hashes, sorter=order), len(order) - 1)]
        return np.where(self.own[at] == hashes, np.where(at < SINGLES, at, at + GROUPS), SINGLES + groups)


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each word (by hash) of ``text``, end tokens included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, _, words = number_words(batch["text"])
            yield pa.RecordBatch.from_arrays([*map(pa.array, (*_identify(words), np.bincount(numbers)))],
                                             names=["word", "group", "n"])

    counted = texts.select("text").mapInArrow(run, "word long, group short, n long")
    return stored(counted.groupBy("word", "group").agg(F.sum("n").alias("n")), "word-counts")


def summarise_words(counts: DataFrame) -> Vocabulary:
    """Totals, and the counts of at most ``HELD_WORDS`` frequent words."""
    # How many words are at least so frequent, in steps of a tenth.
    steps = counts.groupBy(F.floor(F.log("n") / F.log(F.lit(1.1))).alias("step")).count()
    least, held = float("inf"), 0
    for row in sorted(steps.collect(), reverse=True):
        held += row["count"]
        if held > HELD_WORDS:
            break
        least = row["step"]
    frequent = counts.where(F.floor(F.log("n") / F.log(F.lit(1.1))) >= least).toPandas()
    frequent = frequent.sort_values(["n", "word"], ascending=[False, True])
    end_hash, end_group = _identify(pa.array([""]))
    groups = counts.groupBy("group").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    tokens = int(groups["n"].sum())
    own = pd.concat([pd.DataFrame({"word": end_hash, "group": end_group, "n": 0}), frequent])
    own = own.groupby("word", sort=False).agg({"group": "first", "n": "sum"}).reset_index()
    own = own[:SINGLES + int(tokens ** 0.5)]
    own_groups, own_mass = own["group"].to_numpy(dtype=np.int64), own["n"].to_numpy() + 0.5
    mass = np.full(GROUPS, 0.5)
    mass[groups["group"]] += groups["n"] + 0.5 * groups["words"]
    np.subtract.at(mass, own_groups[own["n"] > 0], own_mass[own["n"] > 0])
    # Without a training text the end token is the only single.
    single_mass = np.full(SINGLES, 0.5)
    single_mass[:len(own_mass)] = own_mass[:SINGLES]
    frequent = frequent.sort_values("word")
    return Vocabulary(tokens, int(groups["words"].sum()),
                      frequent["word"].to_numpy(dtype=np.int64), frequent["n"].to_numpy(dtype=np.int64),
                      own["word"].to_numpy(dtype=np.int64), mass,
                      np.concatenate([np.arange(CLASSES), SINGLES + own_groups[SINGLES:]]),
                      np.concatenate([single_mass, mass, own_mass[SINGLES:]]))


def _contexts(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The unit before each token and the one before that; texts start after end tokens."""
    near, far = np.zeros_like(units), np.zeros_like(units)
    near[1:], far[2:] = units[:-1], units[:-2]
    # The token after a start would otherwise see the last word of the text before.
    far[near == 0] = 0
    return near, far


def number_texts(texts: DataFrame, vocabulary: Vocabulary, keys: list[str] | None = None) -> DataFrame:
    """Per text: ``keys``, its ``units``, the ``turn`` to learn from it, and what its counts add to scores.

    Frequent words are looked up in place.  The others leave as hashes in
    ``rare``, to be joined with their counts.
    """
    keys = keys or []
    fields = ("n_tokens long, held_known long, held_sum double, held_grouped double, rare array<long>, "
              "turn int, units binary")
    names = [field.split()[0] for field in fields.split(", ")]
    source = texts.select(*keys, "text")
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "text"]
    unit_type = np.min_scalar_type(len(vocabulary.unit_mass))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt, log_mass = 0, np.log10(vocabulary.group_mass)
        for batch in (batch.slice(i, SPLIT_TEXTS) for batch in batches for i in range(0, len(batch), SPLIT_TEXTS)):
            numbers, ends, words = number_words(batch["text"])
            hashes, groups = _identify(words)
            at = np.minimum(np.searchsorted(vocabulary.held, hashes), max(0, len(vocabulary.held) - 1))
            is_held = vocabulary.held[at] == hashes if len(vocabulary.held) else np.zeros(len(hashes), bool)
            log_count = np.zeros(len(hashes))
            log_count[is_held] = np.log10(vocabulary.held_counts[at[is_held]] + 0.5)
            by_word = vocabulary.units(hashes, groups.astype(np.int64))
            shared = (by_word >= SINGLES) & (by_word < CLASSES)
            starts = np.concatenate([[0], ends[:-1]])
            total = lambda values: np.add.reduceat(values[numbers], starts)
            rare = np.flatnonzero(~is_held[numbers])
            offsets = np.concatenate([[0], np.searchsorted(rare, ends)]).astype(np.int32)
            units = by_word.astype(unit_type)[numbers]
            values = [ends - starts, ends - starts - np.diff(offsets), total(log_count),
                      total(np.where(shared, log_count - log_mass[groups], 0.0)),
                      pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[numbers[rare]])),
                      ((dealt + starts) // PIECE_TOKENS % ROUNDS).astype(np.int32),
                      pa.array([units[start:end].tobytes() for start, end in zip(starts, ends)], pa.binary())]
            dealt += len(numbers)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keys)], *map(pa.array, values)],
                                             names=[*keys, *names])

    return stored(source.mapInArrow(run, ", ".join([*kinds, fields]))
                  .withColumn("row", F.monotonically_increasing_id()), "numbered-texts")


def _joined_units(texts: Iterable[bytes], vocabulary: Vocabulary) -> np.ndarray:
    """The units of several texts, one after the other."""
    return np.frombuffer(b"".join(texts), dtype=np.min_scalar_type(len(vocabulary.unit_mass)))


def untrained(vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """A model that predicts by frequency alone; the last column of a target is its bias."""
    rng = np.random.default_rng(11)
    units = len(vocabulary.unit_mass)
    class_mass = np.bincount(vocabulary.unit_classes, vocabulary.unit_mass, CLASSES)

    def targets(mass: np.ndarray) -> np.ndarray:
        return np.column_stack([rng.normal(0, 0.1, (len(mass), DIMENSIONS)), np.log(mass / mass.sum())])

    model = {"context": rng.normal(0, 0.1, (units, DIMENSIONS)), "word": targets(vocabulary.unit_mass),
             "class": targets(class_mass), "near": np.eye(DIMENSIONS), "far": np.eye(DIMENSIONS) * 0.5}
    # Squared slopes so far of each row, by which its steps get shorter.
    model |= {f"{name} slopes": np.full(len(value), 1e-2) for name, value in model.items()}
    return {name: value.astype(np.float32) for name, value in model.items()}


def _move(model: dict[str, np.ndarray], name: str, rows: np.ndarray, slopes: np.ndarray, rate: float) -> None:
    """Take one step down the slopes, which are summed for each row."""
    # Short integers sort several times faster.
    order = np.argsort(rows.astype(np.min_scalar_type(len(model[name]))), kind="stable")
    rows = rows[order]
    starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    rows, slopes = rows[starts], np.add.reduceat(slopes.take(order, axis=0), starts, axis=0)
    past = model[f"{name} slopes"]
    past[rows] += (slopes * slopes).mean(axis=1)
    model[name][rows] -= rate * slopes / np.sqrt(past[rows])[:, None]


def learn(model: dict[str, np.ndarray], vocabulary: Vocabulary, units: np.ndarray, rng: np.random.Generator,
          rate: float, batch: int = 4096, noise: int = 128) -> None:
    """Improve ``model`` by telling the tokens of ``units`` from noise drawn by frequency.

    The noise of a step is shared by its batch, so that all scores are matrix products.
    """
    near, far = _contexts(units)
    levels = []
    for name, mass in (("class", np.bincount(vocabulary.unit_classes, vocabulary.unit_mass, CLASSES)),
                       ("word", np.where(np.arange(len(vocabulary.unit_mass)) < SINGLES, 0, vocabulary.unit_mass))):
        share = mass / mass.sum()
        levels.append((name, np.cumsum(share), np.log(noise * np.maximum(share, 1e-30)).astype(np.float32)))
    order = rng.permutation(len(units))
    for start in range(0, len(order), batch):
        at = order[start:start + batch]
        before, earlier = (model["context"].take(side[at], axis=0) for side in (near, far))
        query = np.ones((len(at), DIMENSIONS + 1), dtype=np.float32)
        query[:, :-1] = before @ model["near"] + earlier @ model["far"]
        slope = np.zeros((len(at), DIMENSIONS), dtype=np.float32)
        for name, cumulated, log_noise in levels:
            true = units[at]
            chosen = np.flatnonzero(true >= SINGLES) if name == "word" else np.arange(len(at))
            if not len(chosen):
                continue
            true = true[chosen] if name == "word" else vocabulary.unit_classes[true]
            drawn = np.minimum(np.searchsorted(cumulated, rng.random(noise), side="right"), len(cumulated) - 1)
            # What is drawn several times is scored once and counts as often.
            false, times = np.unique(drawn, return_counts=True)
            times = times.astype(np.float32)[:, None]
            asked = query if len(chosen) == len(at) else query[chosen]
            right, wrong = model[name].take(true, axis=0), model[name].take(false, axis=0)
            true_score = np.einsum("ij,ij->i", asked, right) - log_noise[true]
            true_error = -1 / (1 + np.exp(np.clip(true_score, -30, 30)))
            # The noise scores are by far the most numbers here, so they change in place; where
            # the exponential overflows, the error is zero.
            opposed = -wrong
            opposed[:, -1] += log_noise[false]
            false_error = asked @ opposed.T
            with np.errstate(over="ignore"):
                np.exp(false_error, out=false_error)
            false_error += 1
            np.reciprocal(false_error, out=false_error)
            back = false_error @ (wrong * times)
            back += true_error[:, None] * right
            if len(chosen) == len(at):
                slope += back[:, :-1]
            else:
                slope[chosen] += back[:, :-1]
            _move(model, name, np.concatenate([true, false]),
                  np.concatenate([true_error[:, None] * asked, false_error.T @ asked * times]), rate)
        back = np.concatenate([slope @ model["near"].T, slope @ model["far"].T])
        for name, vectors in (("near", before), ("far", earlier)):
            _move(model, name, np.arange(DIMENSIONS), vectors.T @ slope, rate / 10)
        _move(model, "context", np.concatenate([near[at], far[at]]), back, rate)


def train(pieces: DataFrame, vocabulary: Vocabulary, rate: float = 0.1) -> dict[str, np.ndarray]:
    """Fit the model to all ``pieces``, in rounds.

    In a round each share of the texts improves a version of its own, and the
    versions are averaged: first those of one task, then those of all tasks.
    """
    model = untrained(vocabulary)
    if not vocabulary.tokens:
        return model
    passes = max(1.0, LEAST_TOKENS / vocabulary.tokens)
    # Small tables are taken whole in every round, large ones in as many parts as there are rounds.
    parts = max(1, int(ROUNDS / passes))
    repeats = max(1, round(passes / ROUNDS))
    shares = max(1, vocabulary.tokens // parts // SHARE_TOKENS)
    tasks = max(1, vocabulary.tokens // parts // (TOKENS_PER_UNIT * len(vocabulary.unit_mass)))
    for turn in range(ROUNDS):
        pace = rate * (1 - turn / ROUNDS)

        def run(batches: Iterator[pa.RecordBatch], model=model, turn=turn, pace=pace) -> Iterator[pa.RecordBatch]:
            total, tokens = 0.0, 0
            for texts in _by_share(batches):
                rng, learned, read = np.random.default_rng(turn), {k: v.copy() for k, v in model.items()}, 0
                for lesson in batched(texts, LESSON_TEXTS):
                    units = _joined_units(lesson, vocabulary)
                    read += len(units)
                    for _ in range(repeats):
                        learn(learned, vocabulary, units, rng, pace)
                total = total + np.float64(read) * np.concatenate([value.ravel() for value in learned.values()])
                tokens += read
            if tokens:
                flat = (total / tokens).astype(np.float32)
                blocks = [flat[i:i + BLOCK].tobytes() for i in range(0, len(flat), BLOCK)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(blocks)), pa.int32()), pa.array([float(tokens)] * len(blocks)),
                     pa.array(blocks, pa.binary())], names=["block", "tokens", "numbers"])

        found = by_group(_dealt(pieces.where(F.col("turn") % parts == turn % parts), shares, tasks)
                         .mapInArrow(run, "block int, tokens double, numbers binary"), ["block"], _average,
                         "block int, numbers binary").toArrow().sort_by("block")
        if len(found):
            flat, at = np.frombuffer(b"".join(found["numbers"].to_pylist()), dtype=np.float32), 0
            for name, value in model.items():
                model = model | {name: flat[at:at + value.size].reshape(value.shape)}
                at += value.size
    return model


def _dealt(pieces: DataFrame, shares: int, tasks: int) -> DataFrame:
    """The ``share`` and the ``units`` of each text; a task has one share after another."""
    return (pieces.select("units").coalesce(shares)
            .select(F.spark_partition_id().alias("share"), "units").coalesce(tasks))


def _by_share(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[bytes]]:
    """The units of each text, share by share."""
    rows = (row for batch in batches for row in zip(batch["share"].to_pylist(), batch["units"].to_pylist()))
    for _, texts in groupby(rows, key=itemgetter(0)):
        yield map(itemgetter(1), texts)


def _average(block: np.ndarray, tokens: np.ndarray, numbers: np.ndarray) -> dict:
    """The mean of several versions of one block, weighted by the tokens behind each."""
    total = sum(weight * np.frombuffer(one, dtype=np.float32) for weight, one in zip(tokens, numbers))
    mean = np.empty(1, dtype=object)
    mean[0] = (total / tokens.sum()).astype(np.float32).tobytes()
    return {"block": block[:1], "numbers": mean}


class Predictor:
    """Normalised log10 probabilities of units after two others."""

    def __init__(self, model: dict[str, np.ndarray], vocabulary: Vocabulary):
        near, far = model["context"] @ model["near"], model["context"] @ model["far"]
        # A last column of ones in every query adds the targets' biases.
        self.near = np.column_stack([near, np.ones(len(near), dtype=np.float32)])
        self.far = np.column_stack([far, np.zeros(len(far), dtype=np.float32)])
        self.word, self.top, self.classes = model["word"], model["class"], vocabulary.unit_classes
        self.members = [np.flatnonzero(self.classes == group) for group in range(CLASSES)]
        # A unit's score is that of its class and, in a group of several, its own.
        several = np.bincount(self.classes, minlength=CLASSES)[self.classes] > 1
        self.both = self.top[self.classes] + self.word * several[:, None]

    def __call__(self, far: np.ndarray, near: np.ndarray, units: np.ndarray) -> np.ndarray:
        # In slices, so that what is held besides the tokens does not grow with them.
        slices = [slice(i, i + 4_000_000) for i in range(0, len(units), 4_000_000)]
        return np.concatenate([self._predict(far[s], near[s], units[s]) for s in slices])

    def _predict(self, far: np.ndarray, near: np.ndarray, units: np.ndarray, chunk: int = 4096) -> np.ndarray:
        # Tokens of one class lie together.
        classes = self.classes.astype(np.min_scalar_type(CLASSES))[units]
        order = np.argsort(classes, kind="stable")
        far, near, units = far[order], near[order], units[order]
        scores = -self._log_total(far, near, self.top)
        for start in range(0, len(order), chunk):
            at = slice(start, start + chunk)
            query = self.near.take(near[at], axis=0) + self.far.take(far[at], axis=0)
            scores[at] += np.einsum("ij,ij->i", query, self.both.take(units[at], axis=0))
        bounds = np.concatenate([[0], np.cumsum(np.bincount(classes, minlength=CLASSES))])
        for group in range(SINGLES, CLASSES):
            at = slice(bounds[group], bounds[group + 1])
            if len(self.members[group]) > 1 and at.stop > at.start:
                scores[at] -= self._log_total(far[at], near[at], self.word[self.members[group]])
        result = np.empty_like(scores)
        result[order] = scores / np.float32(np.log(10))
        return result

    def _log_total(self, far: np.ndarray, near: np.ndarray, targets: np.ndarray,
                   width: int = 64, chunk: int = 2048) -> np.ndarray:
        """Logarithm of the summed exponentials of all ``targets``' scores, per token.

        A score is the sum of a part for each of the two units before, so its
        exponential is a product.  The factors are found once for each unit.
        """
        sides = []
        for vectors, side in ((self.far, far), (self.near, near)):
            seen = np.zeros(len(vectors), dtype=bool)
            seen[side] = True
            sides.append((vectors[seen], (np.cumsum(seen) - 1)[side], np.zeros(np.count_nonzero(seen), dtype=bool)))
        total = np.zeros(len(near), dtype=np.float32)
        for first in range(0, len(targets), width):
            factors = []
            for vectors, _, large in sides:
                parts = vectors @ targets[first:first + width].T
                # Products of larger ones could leave the range of their type.
                large |= np.abs(parts).max(axis=1) > 40
                factors.append(np.exp(np.clip(parts, -40, 40, out=parts), out=parts))
            for start in range(0, len(total), chunk):
                at = slice(start, start + chunk)
                total[at] += np.einsum("ij,ij->i", *(factor.take(place[at], axis=0)
                                                     for factor, (_, place, _) in zip(factors, sides)))
        result = np.log(total)
        rest = np.flatnonzero(sides[0][2][sides[0][1]] | sides[1][2][sides[1][1]])
        for start in range(0, len(rest), chunk):
            at = rest[start:start + chunk]
            scores = (self.near[near[at]] + self.far[far[at]]) @ targets.T
            most = scores.max(axis=1)
            result[at] = most + np.log(np.exp(scores - most[:, None]).sum(axis=1))
        return result


def score_texts(numbered: DataFrame, keys: list[str], counts: DataFrame, vocabulary: Vocabulary,
                model: dict[str, np.ndarray]) -> DataFrame:
    """Per row: ``keys``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``numbered`` comes from ``number_texts``.  Its rare words are joined with
    their counts, and come back as one sum per text.
    """
    source = numbered.select(*keys, "row", "n_tokens", "held_known", "held_sum", "held_grouped", "units")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "units")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = Predictor(model, vocabulary)
        for batch in batches:
            if not len(batch):
                continue
            units = _joined_units(batch["units"].to_pylist(), vocabulary)
            near, far = _contexts(units)
            starts = np.cumsum(batch["n_tokens"].to_numpy()) - batch["n_tokens"].to_numpy()
            sums = np.add.reduceat(predict(far, near, units).astype(np.float64), starts)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums)],
                                             names=[*batch.schema.names[:-1], "class_sum"])

    scored = stored(source.mapInArrow(run, f"{kinds}, class_sum double"), "text-scores")
    rare = (numbered.select("row", F.explode("rare").alias("word"))
            .join(counts.select("word", "n"), "word", "left").groupBy("row")
            .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_sum"),
                 F.count("n").alias("rare_known")))
    rare_sum = F.coalesce("rare_sum", F.lit(0.0))
    outcomes = vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)
    return scored.join(rare, "row", "left").select(
        *keys, "n_tokens", (F.col("held_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("held_sum") + rare_sum - F.col("n_tokens") * float(np.log10(outcomes))).alias("base_score"),
        (F.col("class_sum") + F.col("held_grouped") + rare_sum).alias("score"))


def fit_and_score(docs: DataFrame, keys: list[str], training: DataFrame | Column) -> DataFrame:
    """Learn from the texts of ``training`` and score every row of ``docs``.

    ``training`` is a table of its own, or a condition on the ``keys`` of
    ``docs``, which saves reading the same texts twice.
    """
    within = isinstance(training, Column)
    counts = count_words(docs.where(training) if within else training)
    vocabulary = summarise_words(counts)
    numbered = number_texts(docs, vocabulary, keys)
    model = train(numbered.where(training) if within else number_texts(training, vocabulary), vocabulary)
    return score_texts(numbered, keys, counts, vocabulary, model)
