"""How far the words of each source stray from those of its language, and of the other sources.

Word counts of a source are the leaves of a segment tree over the language's
terms. Subtrees that hold equal counts are one node, whichever source they come
from, so two trees are compared by walking both at once and pricing each pair of
nodes a single time. Most of a source's vocabulary is rare there, hence most of
its tree is a few nodes.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.tokens import SLICE_BYTES, slices
from larder.sources.storage import ensure_checkpoint_dir

#: Shares are whole numbers: billionths of a source's words, each term counted this often more.
SCALE, ADDED = 10**9, 5
#: Counts that one task compares: terms of a block times sources of the language.
BLOCK_COUNTS = 1 << 18
#: Different words that a task holds before it passes their counts on.
HELD_TERMS = 1_000_000

_TERM = re.compile(rb"[a-z\x80-\xff]+")
_GAP = re.compile(rb"[^a-z\x80-\xff]")


def reference_sql() -> str:
    """What ``source_divergence`` returns for the view ``documents``, in DuckDB SQL."""
    return (Path(__file__).parent / "sql" / "source_divergence.sql").read_text(encoding="utf-8")


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased terms of a text, a few million bytes at a time."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + SLICE_BYTES)
        end = gap.start() if gap else len(text)
        yield _TERM.findall(text[start:end].lower())
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, source, term, n, docs), and one without a term for each source met."""
    words: dict[tuple, Counter] = defaultdict(Counter)
    documents: dict[tuple, Counter] = defaultdict(Counter)

    def counted() -> pa.RecordBatch:
        rows = [(*group, term, n, documents[group][term]) for group, terms in words.items() for term, n in terms.items()]
        rows += [(*group, None, 0, 0) for group in words]
        lang, source, term, n, docs = zip(*rows, strict=True)
        columns = [pa.array(lang), pa.array(source), pa.array(term, pa.binary()).cast(pa.string())]
        columns += [pa.array(n, pa.int64()), pa.array(docs, pa.int64())]
        words.clear()
        documents.clear()
        return pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for part in slices(batch):
            text = part.column("text").cast(pa.large_binary()).to_pylist()
            for lang, source, data in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), text, strict=True):
                count, distinct = words[lang, source], set()
                for terms in _terms(data):
                    count.update(terms)
                    distinct.update(terms)
                documents[lang, source].update(distinct)
            if sum(map(len, words.values())) > HELD_TERMS:
                yield counted()
    if words:
        yield counted()


def shares(counts: np.ndarray, words: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(SCALE * (count + ADDED) / (words + ADDED * terms)), exactly; 0 for a count of -1.

    The division goes by three digits at a time, so that nothing outgrows 64 bits.
    """
    whole = np.maximum(words + ADDED * terms, 1)
    share, rest = np.divmod(counts + ADDED, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return np.where(counts < 0, 0, share + 1)


class CountTrees:
    """Segment trees over rows of counts, in which equal subtrees are one node."""

    def __init__(self, counts: np.ndarray) -> None:
        width = 1 << max(0, counts.shape[1] - 1).bit_length()
        padded = np.full((len(counts), width), -1, dtype=np.int64)
        padded[:, : counts.shape[1]] = counts
        self.counts, nodes = np.unique(padded, return_inverse=True)
        nodes = nodes.reshape(padded.shape)
        #: From the leaves up: the left and the right child of each node.
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while nodes.shape[1] > 1:
            size = int(nodes.max()) + 1
            pairs, above = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            nodes = above.reshape(len(nodes), -1)
            self.levels.append(np.divmod(pairs, size))
        self.roots = nodes[:, 0]

    def distances(self, one: int, others: np.ndarray, words: np.ndarray, terms: int) -> np.ndarray:
        """Sums of differences in share between a row and others; equal pairs of nodes are priced once."""
        pair, x, y = np.arange(len(others)), np.repeat(self.roots[one], len(others)), self.roots[others]
        met = []
        for left, right in reversed(self.levels):
            size = max(int(left.max()), int(right.max())) + 1
            below = np.concatenate([(pair * size + c[x]) * size + c[y] for c in (left, right)])
            below, place = np.unique(below, return_inverse=True)
            met.append(place)
            below, y = np.divmod(below, size)
            pair, x = np.divmod(below, size)
        price = np.abs(shares(self.counts[x], words[one], terms) - shares(self.counts[y], words[others[pair]], terms))
        for place in reversed(met):
            left, right = np.split(price[place], 2)
            price = left + right
        return price


def _compare(table: pa.Table) -> pa.Table:
    """Rows (lang, source, item, value): the part of two sources' distance that a block of terms adds."""
    count = table.filter(table["place"].is_valid())
    group = table.filter(table["place"].is_null())
    names = group["source"].to_pylist()
    row = {name: k for k, name in enumerate(names)}
    place = count["place"].to_numpy()
    counts = np.zeros((len(names), int(place.max()) + 1 if len(place) else 0), dtype=np.int64)
    counts[[row[s] for s in count["source"].to_pylist()], place] = count["n"].to_numpy()
    trees, words, terms = CountTrees(counts), group["words"].to_numpy(), group["terms"][0].as_py()
    found = [trees.distances(k, np.arange(k + 1, len(names)), words, terms) for k in range(len(names) - 1)]
    one = [name for k, name in enumerate(names) for _ in names[k + 1 :]]
    other = [name for k in range(len(names)) for name in names[k + 1 :]]
    value = np.concatenate([*found, np.zeros(0, dtype=np.int64)])
    lang = pa.array([table["lang"][0].as_py()] * len(one), pa.string())
    return pa.table({"lang": lang, "source": pa.array(one, pa.string()), "item": pa.array(other, pa.string()), "value": value})


def source_divergence(documents: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """How each source of a language differs from the others, and by which terms from the language.

    Takes text, lang and source of ``documents``; nulls count as ''. Terms are
    runs of ASCII letters, lower-cased, and of all characters beyond ASCII. A
    language keeps those in at least ``least_documents`` of its documents. Each
    source, and the language as a whole, gives each kept term a share (see
    ``shares``), so a term that it lacks has one too.

    Returns lang, source, part, item, value and rank. Part ``pair`` has a row for
    every other source of the language, with the summed differences in share,
    largest first; without kept terms they are 0. Part ``term`` has the
    ``top_terms`` terms that the source uses more than its language does, with
    the difference. Ties go by the item's bytes. An empty table gives no rows.

    Counts are added up where documents lie. Terms are dealt into blocks, and
    a task compares all sources of a language over one block, so its size depends
    on neither the vocabulary nor the number of sources.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    # Dealt by language and term, the counts need no more moving to find and join the kept terms.
    counts = counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).checkpoint()
    kept = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    kept = kept.where(F.col("docs") >= least_documents).drop("docs").checkpoint()

    most = counts.where("term is null").groupBy("lang").count().agg(F.coalesce(F.max("count"), F.lit(1))).first()[0]
    blocks = max(1, -(-kept.count() * most // BLOCK_COUNTS))
    # Frequent terms first: rare ones, whose counts are alike, lie side by side.
    order = Window.partitionBy("lang", "block").orderBy(F.desc("lang_n"), "term")
    placed = kept.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int"))
    placed = placed.withColumn("place", F.row_number().over(order) - 1)
    used = counts.where("term is not null").join(placed, ["lang", "term"])
    used = used.select("lang", "source", "term", "n", "lang_n", "block", "place").checkpoint()

    whole = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_words"))
    words = used.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    sources = counts.where("term is null").select("lang", "source").join(words, ["lang", "source"], "left")
    sources = sources.join(whole, "lang", "left").fillna(0, ["words", "terms", "lang_words"]).checkpoint()

    rows = sources.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    rows = rows.select("lang", "source", "block", "words", "terms").unionByName(
        used.select("lang", "source", "block", "place", "n"), allowMissingColumns=True
    )
    pairs = rows.groupBy("lang", "block").applyInArrow(_compare, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    pairs = pairs.select("lang", F.inline(both), "value").withColumn("part", F.lit("pair"))

    def share(count: str, words: str) -> str:
        return f"1 + ({SCALE} * cast({count} + {ADDED} as decimal(20, 0))) div ({words} + {ADDED} * terms)"

    above = F.expr(f"({share('n', 'words')}) - ({share('lang_n', 'lang_words')})").alias("value")
    terms = used.join(sources, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above)
    largest = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = terms.where("value > 0").withColumn("rank", F.row_number().over(largest)).where(F.col("rank") <= top_terms)
    found = pairs.withColumn("rank", F.row_number().over(largest)).unionByName(terms)
    return found.select("lang", "source", "part", "item", "value", "rank")
