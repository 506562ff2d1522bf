"""Exact BM25 search for the best documents, with an inverted index and block maxima.

Each shard of the corpus has its own inverted index, which keeps, for each frequent term and
each small block of documents, the largest score that the term gives there. A query adds these
maxima to what its rare terms give, and then scores only blocks that can still reach its best
results (block-max WAND). The maxima are added up as matrix products, many queries at once.
Scores use document frequencies and lengths of the whole corpus, so that the shards' results
merge exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinari.llm.textbytes import NOT_ALPHANUMERIC, flat, mix, slices, text_rows, words
from opinari.session import shared_folder, with_setting

K1, B = 1.2, 0.75
#: Documents in a block.
BLOCK = 2
#: Terms in more than one of so many documents count as frequent.
FREQUENT = 16
#: Postings in a shard's index, and terms of all queries that are searched for at a time.
SHARD_POSTINGS, QUERY_TERMS = 1_000_000, 1_000_000


def term_counts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) for every distinct term of every text, and the texts' lengths."""
    h, ends = words(*flat(batch.column("text")), NOT_ALPHANUMERIC)
    doc = np.repeat(np.arange(batch.num_rows), np.diff(ends))
    order = np.lexsort((h, doc))
    doc, h = doc[order], h[order]
    first = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (h[1:] != h[:-1])][:len(h)])
    return doc[first], h[first], np.diff(np.r_[first, len(h)]), np.diff(ends)


class Shard:
    """The inverted index of some documents.

    Rare terms have lists of documents. Frequent terms have a matrix of their scores in every
    document, and one of their largest scores in every block. Documents with the same least
    hash stand side by side, so that blocks hold similar texts and their maxima tell more.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, docs: np.ndarray,
                 counts: np.ndarray, mean_length: float, k: int) -> None:
        first = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]])
        ids, lengths = ids[docs[first]], lengths[docs[first]]
        ends = np.r_[first[1:], len(docs)]
        marks = (np.minimum.reduceat(mix(terms), first),
                 np.add.reduceat(mix(mix(terms) + counts.astype(np.uint64)), first), lengths)
        order = np.lexsort((ids, *marks[::-1]))
        fresh = np.r_[True, np.any([m[order][1:] != m[order][:-1] for m in marks], axis=0)]
        copy = np.arange(len(order)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
        order = order[copy < k]  # of equal texts, only those with the k smallest ids can be found

        posting, doc = _ranges(first[order], ends[order], np.arange(len(order), dtype=np.int32))
        terms, self.counts = terms[posting], counts[posting]
        del posting
        self.ids, self.n_blocks = ids[order], -(-len(order) // BLOCK)
        self.ends = np.r_[0, np.cumsum((ends - first)[order])]
        self.damping = K1 * (1 - B + B * lengths[order] / max(mean_length, 1e-9))

        by_term = np.argsort(terms)
        terms = terms[by_term]
        fresh = np.r_[True, terms[1:] != terms[:-1]]
        self.starts = np.r_[np.flatnonzero(fresh), len(terms)]
        self.terms = terms[fresh]
        self.term = np.empty(len(terms), np.int32)
        self.term[by_term] = np.cumsum(fresh, dtype=np.int32) - 1
        del terms
        self.listed, listed_counts = doc[by_term], self.counts[by_term].astype(np.float32)
        del by_term, doc
        self.scores = listed_counts * np.float32(K1 + 1) / (
            listed_counts + self.damping.astype(np.float32)[self.listed])
        frequent = np.diff(self.starts) * FREQUENT > len(order)
        self.row = np.where(frequent, np.cumsum(frequent) - 1, -1)
        self.single = np.zeros((self.n_blocks * BLOCK, frequent.sum()), np.float32)
        for row, term in enumerate(np.flatnonzero(frequent)):
            inside = slice(self.starts[term], self.starts[term + 1])
            self.single[self.listed[inside], row] = self.scores[inside]
        self.most = np.maximum.reduceat(self.single, np.arange(0, len(self.single), BLOCK)).T.copy()

    def search(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int, least: np.ndarray
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query's terms and weights the ``k`` best documents, by score and then id,
        and their scores. Those below the query's entry in ``least`` may be left out."""
        # Each distinct term of all queries is looked up once; -1 stands for those not here.
        distinct, which = np.unique(np.concatenate([terms for terms, _ in queries]), return_inverse=True)
        place = np.minimum(np.searchsorted(self.terms, distinct), len(self.terms) - 1)
        place = np.where(self.terms[place] == distinct, place, -1).astype(np.int32)[which]
        ends = np.cumsum([len(terms) for terms, _ in queries])
        for start in range(0, len(queries), 64):
            block = queries[start:start + 64]
            known, factors = [], np.zeros((len(block), len(self.most)), np.float32)
            for factor, end, (_, weights) in zip(factors, ends[start:], block):
                at = place[end - len(weights):end]
                at, weights = at[at >= 0], weights[at >= 0]
                row = self.row[at]
                factor[row[row >= 0]] = weights[row >= 0]
                known.append((at, weights, row < 0))
            for (at, weights, rare), factor, most, enough in zip(
                    known, factors, factors @ self.most, least[start:start + 64]):
                yield self.best(at, weights, rare, factor, most, k, enough)

    def best(self, at: np.ndarray, weights: np.ndarray, rare: np.ndarray, factor: np.ndarray,
             most: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """One query's result. ``factor`` has the weights of the frequent terms, ``most`` what
        these can give in each block."""
        posting, weight = _ranges(self.starts[at[rare]], self.starts[at[rare] + 1], weights[rare])
        total = np.bincount(self.listed.take(posting), self.scores.take(posting) * weight,
                            self.n_blocks * BLOCK)
        bound = most + reduce(np.maximum, (total[i::BLOCK] for i in range(BLOCK)))
        # A little less in comparisons, as single precision rounds sums.
        docs, sums, size, least = np.zeros(0, np.int64), np.zeros(0), k, least * (1 - 1e-3)
        while True:  # the most promising blocks first, then more and more of the others
            left = np.flatnonzero(bound >= least if least > 0 else bound > 0)
            if not len(left):
                break
            if len(left) > size:
                left = left[np.argpartition(-bound[left], size)[:size]]
            doc = (left[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            docs = np.concatenate([docs, doc])
            sums = np.concatenate([sums, total[doc] + self.sums(doc, factor)])
            bound[left], size = -1, size * 4
            if len(sums) > k:
                least = max(least, np.partition(sums, -k)[-k] * (1 - 1e-3))
        docs = docs[(sums > 0) & (sums >= least)]
        if not len(docs):
            return self.ids[:0], sums[:0]

        # What is left is summed up once more in full precision.
        exact = np.zeros(len(docs))
        for i, (doc, start, end) in enumerate(zip(docs, self.ends[docs], self.ends[docs + 1])):
            own = self.term[start:end]
            posting = np.minimum(own.searchsorted(at), len(own) - 1)
            shared = own[posting] == at
            n = self.counts[start + posting[shared]]
            exact[i] = np.add.reduce(n * (K1 + 1) / (n + self.damping[doc]) * weights[shared])
        order = np.lexsort((self.ids[docs], -exact))[:k]
        return self.ids[docs[order]], exact[order]

    def sums(self, docs: np.ndarray, factor: np.ndarray) -> np.ndarray:
        """What the frequent terms give in single documents."""
        return self.single[docs] @ factor


def _ranges(starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges one after another, each with its range's value."""
    sizes = ends - starts
    return (np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()),
            np.repeat(values, sizes))


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id",
           text_col: str = "text", query_id_col: str = "query_id") -> DataFrame:
    """The ``k`` best documents for each query text: query id, ``rank``, document id, ``score``.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower
    case; a query's repeated terms count once. Equal scores are ordered by id. Documents that
    share no term with a query aren't results, so that null and empty texts on either side give
    none. Ids are whole numbers; rows with a null id are left out, and repeated rows are each
    found. Other columns are dropped.
    """
    shared_folder(docs.sparkSession)
    texts = text_rows(docs, id_col, text_col).withColumn("id", F.col("id").cast("long")).where(
        "id IS NOT NULL")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([b"".join(x)], pa.binary()) for x in zip(*held)]
                + [pa.array([n_docs]), pa.array([n_words])],
                [*names, "n_docs", "n_words"])

        held, n_docs, n_words, n_postings = [], 0, 0, 0
        for batch in slices(batches):
            doc, term, count, length = term_counts(batch)
            held.append((batch.column("id").to_numpy().tobytes(), length.astype(np.int32).tobytes(),
                         term.tobytes(), (doc + n_docs).astype(np.int32).tobytes(),
                         count.astype(np.int32).tobytes()))
            n_docs, n_words = n_docs + batch.num_rows, n_words + int(length.sum())
            n_postings += len(doc)
            if n_postings >= SHARD_POSTINGS:
                yield row()
                held, n_docs, n_words, n_postings = [], 0, 0, 0
        if n_postings:
            yield row()

    def arrays(batch: pa.RecordBatch, i: int) -> list[np.ndarray]:
        return [np.frombuffer(batch.column(c)[i].as_buffer(), kind) for c, kind in zip(
            names, (np.int64, np.int32, np.uint64, np.int32, np.int32))]

    names = ["ids", "lengths", "terms", "docs", "counts"]
    shards = texts.mapInArrow(index, ", ".join(f"{c} binary" for c in names)
                               + ", n_docs long, n_words long").checkpoint()

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                term, n = np.unique(arrays(batch, i)[2], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n)],
                                                 ["term", "df"])

    def query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            doc, term, _, _ = term_counts(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("query").take(pa.array(doc)), pa.array(term.view(np.int64))],
                ["query", "term"])

    total = shards.agg(F.sum("n_docs").alias("docs"), F.sum("n_words").alias("words")).first()
    size, mean_length = total.docs or 0, (total.words or 0) / (total.docs or 1)

    asked = queries.select(queries[query_id_col].cast("long").alias("query"),
                           queries[text_col].alias("text")).where("query IS NOT NULL")
    df = shards.mapInArrow(frequencies, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    weighted = (asked.mapInArrow(query_terms, "query long, term long").distinct().join(df, "term")
                .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("term", "df"))).alias("t"))
                .select("query", "t.term", "t.df"))

    # A task that searches many shards in a row leaves out more and more of each, as it knows which
    # scores are too low. More blocks of queries make more tasks.
    in_turn = shards.coalesce(docs.sparkSession.sparkContext.defaultParallelism)

    def results(block: list) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast([
            (r.query, np.array(r.term, np.int64).view(np.uint64),
             np.log1p((size - np.array(r.df) + 0.5) / (np.array(r.df) + 0.5))) for r in block])

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries = [q[1:] for q in sent.value]
            best, least = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries), np.zeros(len(queries))
            for batch in batches:
                for i in range(batch.num_rows if queries else 0):
                    shard = Shard(*arrays(batch, i), mean_length, k)
                    for q, hits in enumerate(shard.search(queries, k, least)):
                        ids, scores = (np.concatenate(x) for x in zip(best[q], hits))
                        order = np.lexsort((ids, -scores))[:k]
                        best[q] = ids[order], scores[order]
                        least[q] = scores[order[-1]] if len(order) == k else 0
                    del shard  # before the next one is built
            if queries:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in sent.value], [len(x) for x, _ in best])),
                     *(pa.array(np.concatenate(x)) for x in zip(*best))], ["query", "id", "score"])

        return in_turn.mapInArrow(find, "query long, id long, score double")

    parts, block, n_terms = [], [], 0
    for r in weighted.toLocalIterator():
        block.append(r)
        n_terms += len(r.term)
        if n_terms >= QUERY_TERMS:
            parts.append(results(block))
            block, n_terms = [], 0
    if block or not parts:
        parts.append(results(block))
    # Spark hands shards to Python one by one; several at a time would take much memory.
    with with_setting(docs.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"):
        found = reduce(DataFrame.union, parts).checkpoint()
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("query").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"))
