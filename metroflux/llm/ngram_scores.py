"""Language-model scores of texts, from n-gram counts in a log-frequency Bloom filter.

Every pair of words that occurs twice or more has its count in the model. Workers hold
a filter of fixed size with the most frequent pairs; the counts of all other pairs stay
in a table that the texts are joined with. Where a pair is kept does not change a score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.llm.text import map_texts, words
from metroflux.session import checkpoint_root

#: Stands for the end of a text, and before its first word.
END = xxhash.xxh64_intdigest(b" ") - (1 << 63)

#: Bits of a token's place among the frequent ones; a pair is two places.
PLACE_BITS = 20

#: Most frequent tokens: every worker holds their counts, and the filter their pairs. All others are joined.
HEAD_TOKENS = 1 << PLACE_BITS

#: 64-bit words of the filter: 32 MB, however large the corpus is.
FILTER_WORDS = 1 << 22

#: Bits of the filter for each stored event, at least. Where the pairs need more, the rarest are joined instead.
BITS_AN_EVENT = 10

#: Bits that an event sets, all in one word, so that a probe reads one place.
HASHES = 5

#: Counts are stored as the largest of these levels that they reach.
LEVELS = np.unique((2 * 1.5 ** np.arange(60)).astype(np.int64))

#: Share of the pair estimate in a probability; the single-word estimate has the rest.
PAIR_SHARE = 0.5

#: Taken off every stored pair count, and dealt to all words by their single-word estimates.
DISCOUNT = 1.0


class Model(NamedTuple):
    """What the workers hold."""

    tokens: np.ndarray  #: frequent tokens, in order
    counts: np.ndarray  #: their counts
    total: int  #: tokens in all
    vocabulary: int  #: different tokens
    left: np.ndarray  #: share of each one's followers that no stored pair accounts for
    bits: np.ndarray  #: the filter
    full: bool  #: whether some pairs of frequent tokens had no room in the filter


def look_up(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of the wanted values in sorted keys; -1 for those that are not there."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def token_ids(text: bytes) -> np.ndarray:
    """A 64-bit id for each word and for the end."""
    tokens = words(text)
    ids = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    return np.append((ids ^ np.uint64(1 << 63)).view(np.int64), END)


def pair_ids(at: np.ndarray) -> np.ndarray:
    """Number of each word with the one before it, from their places among the frequent tokens; -1 if one has none."""
    return np.where((at[:-1] >= 0) & (at[1:] >= 0), (at[:-1] << PLACE_BITS) + at[1:], -1)


def joined_key(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One key for each pair of token ids, by which it is joined."""
    return (context << 1) ^ (context < 0) ^ word


def events(pairs: np.ndarray, level: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The events "this pair reaches this level": the word of the filter that each falls in, and the bits that it sets there."""
    seed = pairs.view(np.uint64) + np.asarray(level, np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    seed = (seed ^ seed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    seed ^= seed >> np.uint64(32)
    places = seed * np.uint64(0x9E3779B97F4A7C15)
    bits = np.zeros(len(pairs), np.uint64)
    for n in range(HASHES):
        bits |= np.uint64(1) << (places >> np.uint64(58 - 6 * n) & np.uint64(63))
    return seed >> np.uint64(64 - FILTER_WORDS.bit_length() + 1), bits


def stored_counts(pairs: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The level of each pair's count, by asking for one level after the other until one is missing; 0 below the first."""
    found, left = np.zeros(len(pairs), np.int64), np.arange(len(pairs))
    for n, level in enumerate(LEVELS):
        word, wanted = events(pairs[left], n)
        left = left[bits[word] & wanted == wanted]
        if not left.size:
            break
        found[left] = level
    return found


def counted(docs: DataFrame, id_col: str, text_col: str, names: list[str], count) -> DataFrame:
    """Return ``names`` and ``n``, added up over all documents.

    ``count(ids)`` gets the token ids of many texts in a row, each with its end, and returns an array for each name and one of numbers.
    """

    def rows(_, texts):
        found = count(np.concatenate([token_ids(t) for t in texts]))
        for at in range(0, len(found[0]), 50_000):
            yield tuple(x[at : at + 50_000] for x in found)

    columns = [*names, "n"]
    parts = map_texts(docs, id_col, text_col, ", ".join(f"{c} array<long>" for c in columns), rows, size=10_000)
    return parts.select(F.explode(F.arrays_zip(*columns)).alias("x")).select("x.*").groupBy(*names).agg(F.sum("n").alias("n"))


def least_count(counts: DataFrame, size: Column, most: int) -> int:
    """The smallest count for which all keys with that count or more have a total ``size`` of ``most`` or less."""
    table = counts.groupBy("n").agg(F.sum(size).alias("size")).toArrow()
    order = np.argsort(-table["n"].to_numpy())
    fit = np.cumsum(table["size"].to_numpy()[order]) <= most
    return int(table["n"].to_numpy()[order][fit][-1]) if fit.any() else 1 << 62


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[Model, DataFrame]:
    """Count all documents; return the model for the workers, and the table of all tokens and repeated pairs that it does not hold.

    The table has ``key, known, base, score``: what a token or pair adds to the number of known tokens and to both scores of a text.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    tokens = counted(docs, id_col, text_col, ["key"], lambda ids: np.unique(ids, return_counts=True)).checkpoint()
    total, vocabulary = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # A token that occurs once is in no repeated pair.
    often = max(2, least_count(tokens, F.lit(1), HEAD_TOKENS))
    head = tokens.where(F.col("n") >= often).toArrow()
    order = np.argsort(head["key"].to_numpy())
    ids, counts = head["key"].to_numpy()[order], head["n"].to_numpy()[order]
    shared = spark.sparkContext.broadcast(ids)

    def pairs(text_ids):
        """Pairs of frequent tokens by their number, with 0 as the word; others by the ids of both tokens."""
        text_ids = np.append(END, text_ids)
        numbers = pair_ids(look_up(shared.value, text_ids))
        other = np.flatnonzero(numbers < 0)
        number, n = np.unique(numbers[numbers >= 0], return_counts=True)
        _, first, more = np.unique(joined_key(text_ids[other], text_ids[other + 1]), return_index=True, return_counts=True)
        first = other[first]
        return np.append(number, text_ids[first]), np.append(np.zeros_like(number), text_ids[first + 1]), np.append(n, more)

    reached = F.filter(F.array(*map(F.lit, LEVELS.tolist())), lambda level: level <= F.col("n"))
    found = counted(docs, id_col, text_col, ["key", "word"], pairs).where(F.col("n") >= int(LEVELS[0]))
    found = found.select("key", "word", "n", F.size(reached).alias("levels"), F.array_max(reached).alias("stored")).checkpoint()
    numbered, taken = F.col("word") == 0, F.sum(F.col("stored") - DISCOUNT).alias("taken")
    least = least_count(found.where(numbered), F.col("levels"), FILTER_WORDS * 64 // BITS_AN_EVENT)
    by_number = found.where(numbered).groupBy(F.shiftright("key", PLACE_BITS).alias("context")).agg(taken, F.min("n").alias("n")).toArrow()
    by_id = tokens.join(found.where(~numbered).groupBy("key").agg(taken), "key", "left")
    more = by_id.where((F.col("n") >= often) & F.col("taken").isNotNull()).select("key", "taken").toArrow()
    left = np.ones(len(ids))
    for at, part in ((by_number["context"].to_numpy(), by_number), (look_up(ids, more["key"].to_numpy()), more)):
        left[at] -= part["taken"].to_numpy() / counts[at]

    def places(batches):
        for batch in batches:
            keys, top = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for level in range(int(top.max(initial=0))):
                word, bits = events(keys[top > level], level)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(bits.view(np.int64))], names=["word", "bits"])

    stored = found.where(numbered & (F.col("n") >= least)).select("key", "levels").mapInArrow(places, "word long, bits long")
    table = stored.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(FILTER_WORDS, np.int64)
    bits[table["word"].to_numpy()] = table["bits"].to_numpy()
    full = bool((by_number["n"].to_numpy() < least).any())
    model = Model(ids, counts, total, vocabulary, left, bits.view(np.uint64), full)

    rare = by_id.where(F.col("n") < often).select("key", "n", kept_share(1 - F.coalesce("taken", F.lit(0.0)) / F.col("n")).alias("left"))
    singles = rare.select("key", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("base"), F.log10((F.col("n") + 1) * F.col("left")).alias("score"))
    others = found.where(~numbered | (F.col("n") < least)).select("key", "word", "stored")
    return model, singles.union(pair_gains(others, rare, model))


def kept_share(left):
    """The factor of a word's single-token estimate after a context of which stored pairs leave the share ``left``."""
    return 1 - PAIR_SHARE + PAIR_SHARE * left


def pair_gains(pairs: DataFrame, rare: DataFrame, model: Model) -> DataFrame:
    """Return ``key, known, base, score`` for pairs that the filter does not hold (``key, word, stored``).

    ``score`` is what the pair adds to the estimate by single tokens. Counts of frequent
    tokens come from the model, and those of the others from ``rare`` (``key, n, left``).
    """
    shared = pairs.sparkSession.sparkContext.broadcast((model.tokens, model.counts, kept_share(model.left)))

    def known(batches):
        ids, counts, left = shared.value
        for batch in batches:
            context, word, stored = (c.to_numpy().copy() for c in batch.columns)
            numbered = np.flatnonzero(word == 0)
            number = context[numbered]
            context[numbered], word[numbered] = ids[number >> PLACE_BITS], ids[number & (1 << PLACE_BITS) - 1]
            key, (a, b) = joined_key(context, word), (look_up(ids, x) for x in (context, word))
            # A frequent token needs no join: the pair's own key stands for it, so that its pairs are spread.
            columns = [key, stored, np.where(a < 0, context, key), np.where(b < 0, word, key)]
            columns += [pa.array(np.append(x, 0)[at], mask=at < 0) for x, at in ((counts, a), (left, a), (counts, b))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    schema = "key long, stored long, context long, word long, context_n long, context_left double, word_n long"
    names = [c.split(" ")[0] for c in schema.split(", ")]
    both = pairs.mapInArrow(known, schema)
    for side in ("context", "word"):
        both = both.join(rare.select(F.col("key").alias(side), F.col("n").alias(f"{side}_rare"), F.col("left").alias(f"{side}_rare_left")), side, "left")
    context_n, word_n = (F.coalesce(f"{side}_n", f"{side}_rare") for side in ("context", "word"))
    single = (word_n + 1) / F.lit(float(model.total + model.vocabulary + 1))
    given = F.least((F.col("stored") - DISCOUNT) / context_n, F.lit(1.0))
    gain = F.log10(1 + PAIR_SHARE * given / (F.coalesce("context_left", "context_rare_left") * single))
    return both.select("key", F.lit(0).alias("known"), F.lit(0.0).alias("base"), gain.alias("score"))


def score_texts(docs: DataFrame, model: Model, others: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id, n_tokens, n_known, base_score, score`` for every document.

    ``base_score`` is the log10 probability by single tokens with add-one smoothing, from
    exact counts. ``score`` also takes the word before: the level that the pair's count
    reaches, and what the context's stored pairs leave, dealt by the single-token
    estimate. The probabilities of all next words add up to 1, but for the filter's rare
    false hits.

    Workers hold the counts of frequent tokens and pairs; the others of each text are joined
    with ``others``, the table from ``learn``. Null and empty texts are only an end. Repeated
    rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    size = float(np.log10(model.total + model.vocabulary + 1))

    def rows(ids, texts):
        m, parts = shared.value, [token_ids(t) for t in texts]
        found = np.concatenate(parts)  # each text's end stands before the next one's first word
        at = look_up(m.tokens, found)
        rare = at < 0
        single = np.log10(np.append(m.counts, 0)[at] + 1) - size
        context = np.append(look_up(m.tokens, np.array([END])), at[:-1])
        pairs = pair_ids(np.append(context[0], at))
        asked, place = np.unique(pairs, return_inverse=True)
        counts = np.where(asked >= 0, np.maximum(stored_counts(asked, m.bits) - DISCOUNT, 0), 0)[place]
        given = counts / np.append(m.counts, 1)[context]
        left = kept_share(np.append(m.left, 1.0)[context])
        # What a rare token or a pair outside the filter changes is a factor, which is added once it is known.
        mixed = np.log10(PAIR_SHARE * np.minimum(given, 1) + left * 10.0**single)
        sizes = np.array(list(map(len, parts)))
        ends = np.cumsum(sizes)
        sums = [np.add.reduceat(x, ends - sizes).tolist() for x in (~rare * 1, single, mixed)]
        open_pairs = (counts == 0) & (m.full | (pairs < 0))
        keys = np.stack([found, joined_key(np.append(END, found[:-1]), found)], axis=1)
        wanted = np.stack([rare, open_pairs], axis=1)
        return zip(ids, sizes.tolist(), *sums, np.split(keys[wanted], np.cumsum(wanted.sum(axis=1))[ends - 1][:-1]))

    schema = "id long, n_tokens long, n_known long, base_score double, score double, keys array<long>"
    seen = map_texts(docs, id_col, text_col, schema, rows).checkpoint().withColumn("row", F.monotonically_increasing_id())
    sums = ["known", "base", "score"]
    rest = seen.select("row", F.explode("keys").alias("key")).join(others, "key")
    rest = rest.groupBy("row").agg(*[F.sum(c).alias(f"more_{c}") for c in sums])
    n_known, base, score = (F.col(c) + F.coalesce(f"more_{m}", F.lit(0)) for c, m in zip(["n_known", "base_score", "score"], sums))
    return seen.join(rest, "row", "left").select("id", "n_tokens", n_known.alias("n_known"), base.alias("base_score"), score.alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The seventh of all documents that the counts leave out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document, by counts of all but the held-out ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model, others = learn(docs.where(~held_out()))
    return score_texts(docs, model, others).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score"
    )
