"""Score texts with a language model of up to three words, learned from the corpus itself.

Documents are worked on in bundles of a few million words. A bundle asks for each
different sequence of one, two and three words in it once, and says how often its
own training texts hold it. Sequences are dealt into shards by their hash. A shard
adds up what all bundles say of its sequences, stores them as a trie, and answers
each bundle from it; with all answers a bundle computes its texts' probabilities.

So what moves grows with the texts alone: not with the number of shards, and not
with how often a word occurs, since even the most frequent sequence comes once
from each bundle. No task or driver ever holds the whole model.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.ngram_trie import COUNTS, WORD_BITS, Store, TrieLevel, quantise
from larder.llm.tokens import mix, slices, word_hashes
from larder.sources.storage import ensure_checkpoint_dir

#: The token that ends every text, and also stands before its first word.
END = np.uint64(0x5D0C5E4D5D0C)
#: Tokens in a bundle, and tokens whose sequences a shard is meant to hold.
BUNDLE_TOKENS, SHARD_TOKENS, LEAST_SHARDS = 2_000_000, 1_000_000, 64
#: The estimate by shorter sequences weighs as much as this many occurrences of the context, by its length.
PRIOR = {1: 1000.0, 2: 5.0}


def held_out(ids: list, folds: int, fold: int) -> np.ndarray:
    """Whether the CRC-32 of the id, written as text, falls into the fold."""
    return np.array([i is not None and zlib.crc32(str(i).encode()) % folds == fold for i in ids], dtype=bool)


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Each text's word hashes, of 48 bits, with END after them, and the number of tokens of each text."""
    hashes, words = word_hashes(part.column("text"))
    return np.insert(hashes >> np.uint64(16), words[1:], END), np.diff(words) + 1


def _count(folds: int, fold: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (word, n): tokens of the training texts, summed by batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for part in slices(batch):
                tokens, sizes = _tokens(part)
                train = ~held_out(part.column("doc_id").to_pylist(), folds, fold)
                kept.append(tokens[np.repeat(train, sizes)])
            if kept:
                words, counts = np.unique(np.concatenate(kept), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    return run


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes together, then all second ones, and so on."""
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes()) if len(values) else b""


def _unpack(data: bytes | None, kind: type) -> np.ndarray:
    """The numbers that ``_pack`` made into bytes."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data) if data else b"", dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind)[:, 0]


def _pack_rising(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _unpack_rising(data: bytes | None) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


class Sequences:
    """The different words, pairs and triples of a bundle's tokens, and how they are dealt into shards.

    Words have a key of 48 bits. A pair's key is made of 24 bits of each word's
    hash. A triple is a pair and 24 bits of the word before it, and goes with its
    pair, so that there its pair needs no repeating.
    """

    def __init__(self, tokens: np.ndarray, shards: int) -> None:
        before = np.concatenate([[END], tokens[:-1]])
        earlier = np.concatenate([[END], before[:-1]])
        short = lambda words, salt: mix(words, salt) >> np.uint64(64 - WORD_BITS)
        bits = np.uint64(WORD_BITS)
        self.words, word = np.unique(tokens, return_inverse=True)
        self.pairs, pair = np.unique(short(before, 5) << bits | short(tokens, 6), return_inverse=True)
        triples, triple = np.unique(pair.astype(np.uint64) << bits | short(earlier, 7), return_inverse=True)
        self.parent, self.earlier = (triples >> bits).astype(np.int64), triples.astype(np.uint32) & np.uint32((1 << WORD_BITS) - 1)
        #: For each length, which of its sequences ends at each token.
        self.place = word, pair, triple
        shard = [((mix(keys, 8) >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.uint32) for keys in (self.words, self.pairs)]
        shard.append(shard[1][self.parent])
        #: For each length, the order that puts sequences side by side by shard, and where each shard's start.
        self.order = [np.argsort(s.astype(np.uint16) if shards < 1 << 16 else s, kind="stable") for s in shard]
        self.bounds = [np.searchsorted(s[order], np.arange(shards + 1)) for s, order in zip(shard, self.order, strict=True)]


#: What a bundle asks a shard, and what it is answered. One row of each bundle also carries its documents.
CARRIED = [("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("tokens", pa.binary())]
NAMED = [("shard", pa.int32()), ("bundle", pa.int64()), ("words", pa.binary())]
ASKED = pa.schema(NAMED + [(name, pa.binary()) for name in ("pairs", "triples", "earlier", "own1", "own2", "own3")] + CARRIED)
ANSWERED = pa.schema(NAMED + [(name, pa.binary()) for name in ("own1", "known1", "known2", "known3")] + CARRIED)


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary", pa.list_(pa.int64()): "array<long>"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def _by_frequency(own: np.ndarray) -> np.ndarray:
    """Places of a bundle's words, most frequent first in its training texts."""
    return np.argsort(-own.astype(np.int64), kind="stable")


def ask_bundle(parts: list[pa.RecordBatch], name: int, shards: int, folds: int, fold: int) -> pa.RecordBatch:
    """What a bundle of documents asks the shards that hold any of its sequences, one row for each shard."""
    tokens, sizes = (np.concatenate(x) for x in zip(*map(_tokens, parts), strict=True))
    ids = [i for part in parts for i in part.column("doc_id").to_pylist()]
    train = np.repeat(~held_out(ids, folds, fold), sizes)
    found = Sequences(tokens, shards)
    sequences = found.words, found.pairs, found.earlier
    own = [np.bincount(at[train], minlength=len(keys)).astype(np.uint32) for at, keys in zip(found.place, sequences, strict=True)]
    # The most frequent words get the lowest numbers, which take the fewest bytes.
    number = np.argsort(_by_frequency(own[0])).astype(np.uint32)
    own = [counts[order] for counts, order in zip(own, found.order, strict=True)]
    words, pairs, earlier = (keys[order] for keys, order in zip(sequences, found.order, strict=True))
    triples = np.bincount(found.parent, minlength=len(pairs)).astype(np.uint32)[found.order[1]]
    carrier, rows = name % shards, []
    for shard in range(shards):
        one, two, three = (slice(bounds[shard], bounds[shard + 1]) for bounds in found.bounds)
        if one.start < one.stop or two.start < two.stop or shard == carrier:
            row = {"shard": shard, "bundle": name, "words": _pack_rising(words[one]), "pairs": _pack_rising(pairs[two])}
            row |= {"triples": _pack(triples[two]), "earlier": _pack(earlier[three])}
            rows.append(row | {f"own{n}": _pack(counts[part]) for n, (counts, part) in enumerate(zip(own, (one, two, three), strict=True), 1)})
            if shard == carrier:
                rows[-1] |= {"ids": ids, "sizes": sizes.tolist(), "tokens": _pack(number[found.place[0]])}
    return pa.RecordBatch.from_pylist(rows, schema=ASKED)


def _ask(shards: int, folds: int, fold: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut documents into bundles and let each ask."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A repeated task numbers its bundles alike.
        name, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for part in slices(batch):
                held.append(part)
                size += part.column("text").nbytes // 6 + len(part)
                if size >= BUNDLE_TOKENS:
                    yield ask_bundle(held, name, shards, folds, fold)
                    name, held, size = name + 1, [], 0
        if held:
            yield ask_bundle(held, name, shards, folds, fold)

    return run


def _totals(keys: np.ndarray, own: np.ndarray, store: Store) -> np.ndarray:
    """The code of each sequence's count over all bundles.

    Sequences that a bundle has learned from are told the sum that they went into;
    those of held-out texts are looked up in the trie level of all sums.
    """
    learned = own > 0
    known, place = np.unique(keys[learned], return_inverse=True)
    counts = np.bincount(place, own[learned], len(known))
    codes = np.empty(len(keys), dtype=np.uint16)
    codes[learned] = quantise(counts)[place]
    codes[~learned] = TrieLevel(known, counts, store).find(keys[~learned])
    return codes


def _answer(table: pa.Table) -> pa.Table:
    """Add up what all bundles say of one shard's sequences, and tell each bundle the sums."""
    read = lambda name, unpack=_unpack_rising: [unpack(x) for x in table[name].to_pylist()]
    numbers = lambda name: read(name, lambda x: _unpack(x, np.uint32))
    words, pairs, earlier = read("words"), read("pairs"), numbers("earlier")
    own = [np.concatenate(numbers(f"own{n}")) for n in (1, 2, 3)]
    every, place = np.unique(np.concatenate(words), return_inverse=True)
    known = [np.bincount(place, own[0], len(every)).astype(np.int64)[place]]  # exact, for the scores by single words
    store, pair = Store(), np.concatenate(pairs)
    known.append(_totals(pair, own[1], store))
    parent = np.repeat(np.unique(pair, return_inverse=True)[1], np.concatenate(numbers("triples"))).astype(np.uint64)
    known.append(_totals(parent << np.uint64(WORD_BITS) | np.concatenate(earlier), own[2], store))
    answers = {}
    for n, (codes, asked) in enumerate(zip(known, (words, pairs, earlier), strict=True), 1):
        ends = np.cumsum([len(keys) for keys in asked])
        answers[f"known{n}"] = pa.array([_pack(part) for part in np.split(codes, ends[:-1])], pa.binary())
    return pa.table([answers[f.name] if f.name in answers else table[f.name] for f in ANSWERED], schema=ANSWERED)


def _score(shards: int, total: int, words: int) -> Callable[[pa.Table], pa.Table]:
    """The documents of one bundle, scored with the answers of all shards."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("shard")
        own = table.filter(table["ids"].is_valid())
        ids, sizes = own["ids"][0].as_py(), np.array(own["sizes"][0].as_py())
        vocabulary = np.concatenate([_unpack_rising(x) for x in table["words"].to_pylist()])
        frequency = np.concatenate([_unpack(x, np.uint32) for x in table["own1"].to_pylist()])
        order = np.argsort(vocabulary)
        vocabulary = vocabulary[order][_by_frequency(frequency[order])]
        found, counts = Sequences(vocabulary[_unpack(own["tokens"][0].as_py(), np.uint32)], shards), []
        for n, (place, order) in enumerate(zip(found.place, found.order, strict=True), 1):
            told = np.concatenate([_unpack(x, np.int64 if n == 1 else np.uint16) for x in table[f"known{n}"].to_pylist()])
            known = np.empty(len(order))
            known[order] = told if n == 1 else COUNTS[told]
            counts.append(known[place])
        one, two, three = counts

        first = np.cumsum(sizes) - sizes
        before = np.arange(-1, len(one) - 1)
        before[first] = first + sizes - 1  # the text's own END occurs as often as texts begin
        base = (one + 0.5) / (total + 0.5 * (words + 1))
        pair = (two + PRIOR[1] * base) / (one[before] + PRIOR[1])
        triple = (three + PRIOR[2] * pair) / (two[before] + PRIOR[2])
        triple[first] = pair[first]
        sums = {"n_known": one > 0, "base_score": np.log10(base), "score": np.log10(triple)}
        columns = {"doc_id": pa.array(ids, pa.int64()), "n_tokens": pa.array(sizes, pa.int64())}
        columns |= {name: np.add.reduceat(values.astype(np.float64), first) for name, values in sums.items()}
        return pa.table(columns)

    return run


def score_texts(documents: DataFrame, folds: int = 5, fold: int = 1) -> DataFrame:
    """Log10 probability of each document's text, alone by word counts and by the model.

    Takes doc_id and text of documents; a null text is empty. The model learns
    from all documents but those held out: CRC-32 of the id's text modulo
    ``folds`` equal to ``fold``. Tokens are the lower-cased words, and one end.

    The probability of a word after the two before it is
    (c(u v w) + PRIOR[2] * p(w | v)) / (c(u v) + PRIOR[2]), where c counts training
    texts; p(w | v) is formed alike from p(w), which has half a count added to each
    word and to one unknown word. A text's first word has only its beginning
    before it.

    Returns doc_id, held_out, n_tokens, n_known (tokens that occur in training
    texts), train_tokens, base_score (by p(w) alone) and score. Counts of pairs and
    triples are exact to 0.03%, but for the few that share a key with another one.
    Rows that repeat a doc_id are scored each.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = texts.mapInArrow(_count(folds, fold), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    total, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shards = max(LEAST_SHARDS, total // SHARD_TOKENS)
    asked = texts.mapInArrow(_ask(shards, folds, fold), _ddl(ASKED))
    answered = asked.groupBy("shard").applyInArrow(_answer, _ddl(ANSWERED))
    scored = answered.groupBy("bundle").applyInArrow(
        _score(shards, total, words), "doc_id long, n_tokens long, n_known double, base_score double, score double"
    )
    fold_of = F.crc32(F.col("doc_id").cast("string")) % folds
    return scored.select(
        "doc_id",
        F.coalesce(fold_of == fold, F.lit(False)).alias("held_out"),
        "n_tokens",
        F.col("n_known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
