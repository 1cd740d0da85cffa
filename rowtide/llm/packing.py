"""Packing documents into training sequences whose tokens keep the mixture of the sources.

Each source is a queue of its documents' tokens.  The sequences are filled
one after the other by deficit round-robin: in each, a source is due its
share of the tokens plus what it was short of before.  Any queue's place
after a given part of the corpus follows from its length alone, so the work
is cut into stretches that many tasks fill independently; what a source is
short of at the end of a stretch, by rounding, it gets in the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.text import slices
from rowtide.llm.tokens import read_ranks, token_ids, tokenizer
from rowtide.session import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Tokens that one task arranges at a time.
STRETCH_TOKENS = 1 << 20

_PLAN = "row long, start long, length long, sequence_id long, offset long"


def tokenized(df: DataFrame, ranks: bytes, id: str, text: str, source: str, end_id: int) -> DataFrame:
    """Documents as token ids: ``ids`` holds them as 4-byte (or for small vocabularies 2-byte) integers.

    ``row`` numbers the documents, ``queue`` stands for the source, ``part`` is
    the task and ``before`` how many tokens of the queue precede in that task.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, row, filled = tokenizer(ranks), TaskContext.get().partitionId(), 0, {}
        kind = _id_type(ranks)
        for batch in batches:
            for piece in slices(batch, "text"):
                ids, n, before = [], [], []
                for text_, queue in zip(piece.column("text").to_pylist(), piece.column("queue").to_pylist()):
                    found = token_ids(encoder, text_ or "")
                    found.append(end_id)
                    ids.append(np.array(found, kind).tobytes())
                    n.append(len(found))
                    before.append(filled.get(queue, 0))
                    filled[queue] = before[-1] + len(found)
                rows = np.arange(row, row + len(n)) + (part << 33)
                row += len(n)
                yield pa.record_batch([piece.column("id"), pa.array(rows), piece.column("queue"), pa.array([part] * len(n), pa.int64()),
                                       pa.array(before, pa.int64()), pa.array(n, pa.int64()), pa.array(ids, pa.binary())],
                                      names=["id", "row", "queue", "part", "before", "n", "ids"])

    rows = df.select(df[id].alias("id"), df[text].alias("text"), F.xxhash64(df[source]).alias("queue"))
    return rows.mapInArrow(encoded, f"id {df.schema[id].dataType.simpleString()}, row long, queue long, part long, before long, n long, ids binary")


def _id_type(ranks: bytes) -> np.dtype:
    return np.dtype("<u2" if tokenizer(ranks).split.n_vocab <= 1 << 16 else "<u4")


def sequences(total: int, length: int, start: int, end: int) -> np.ndarray:
    """Number, first token and end of the sequences that hold tokens start to end of the corpus.

    All sequences have ``length`` tokens but the last ones: what remains is
    split into powers of two, which need no padding.
    """
    full, rest = divmod(total, length)
    sizes = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    ends = list(accumulate(sizes, initial=full * length))[1:]
    tail = [(full + i, e - size, e) for i, (e, size) in enumerate(zip(ends, sizes))]
    whole = [(k, k * length, (k + 1) * length) for k in range(start // length, min(full, -(-end // length)))]
    return np.array([x for x in whole + tail if x[1] < end and x[2] > start], np.int64).reshape(-1, 3)


def round_robin(queued: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many tokens each round (of ``sizes`` tokens) takes from each queue, all queues being emptied at the end."""
    share, left = queued / max(1, queued.sum()), queued.copy()
    given, due = np.zeros((len(sizes), len(queued)), np.int64), np.zeros(len(queued))
    for i, size in enumerate(sizes):
        due += size * share
        give = np.clip(np.floor(due + 1e-6).astype(np.int64), 0, left)
        while short := int(size - give.sum()):
            can = np.flatnonzero(give < left if short > 0 else give > 0)
            order = can[np.argsort((give - due)[can] * np.sign(short), kind="stable")][:abs(short)]
            give[order] += np.sign(short)
        given[i] = give
        due -= give
        left -= give
    return given


def arrange(rows: dict[str, np.ndarray], start: int, held: np.ndarray) -> list[np.ndarray]:
    """Cut one stretch's documents (sorted by queue and place) into pieces and give each its place.

    The stretch begins at token ``start`` of the corpus, and ``held`` are the sequences it fills.
    """
    end = start + int(rows["n"].sum())
    opened = np.maximum(held[:, 1], start)
    _, begins = np.unique(rows["queue"], return_index=True)
    queued = np.add.reduceat(rows["n"], begins)
    given = round_robin(queued, np.minimum(held[:, 2], end) - opened)
    # Number the tokens queue by queue; a piece ends where a document or a queue's turn does.
    base = np.concatenate([[0], np.cumsum(queued)])
    documents = np.concatenate([[0], np.cumsum(rows["n"])])
    turns = base[:-1, None] + np.cumsum(given, axis=0).T - given.T
    edges = np.unique(np.concatenate([documents, turns.ravel()]))
    at, n = edges[:-1], np.diff(edges)
    doc = np.searchsorted(documents, at, "right") - 1
    queue, turn = np.divmod(np.searchsorted(turns.ravel(), at, "right") - 1, len(held))
    earlier = np.cumsum(given, axis=1) - given  # what the queues before this one have in the sequence
    offset = opened[turn] - held[turn, 1] + earlier[turn, queue] + at - turns[queue, turn]
    return [rows["row"][doc], rows["start"][doc] + at - documents[doc], n, held[turn, 0], offset]


def plan(documents: DataFrame, length: int, stretch: int) -> DataFrame:
    """Which tokens of each document go where: ``row``, ``start``, ``length``, ``sequence_id`` and ``offset``."""
    sums = documents.groupBy("queue", "part").agg(F.sum("n").alias("tokens"))
    total = sums.agg(F.sum("tokens")).first()[0] or 0
    # A source due less than one token in a sequence can't be controlled there: all of these share one queue.
    main = {r["queue"]: r["tokens"] for r in sums.groupBy("queue").agg(F.sum("tokens").alias("tokens"))
            .where(F.col("tokens") * length >= total).collect()}
    names = sorted(main)
    tokens = [main[q] for q in names] + [total - sum(main.values())]
    own = F.coalesce(F.array_position(F.array(*map(F.lit, names)), F.col("queue")), F.lit(0)) if names else F.lit(0)
    sums = sums.withColumn("main", F.when(own > 0, own - 1).otherwise(len(names)).cast("int"))
    tasks = sums.groupBy("main", "part").agg(F.sum("tokens").alias("tokens"))
    earlier = tasks.select("main", "part", F.coalesce(F.sum("tokens").over(
        Window.partitionBy("main").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    beside = F.coalesce(F.sum("tokens").over(
        Window.partitionBy("main", "part").orderBy("queue").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = (sums.withColumn("beside", beside).join(earlier, ["main", "part"])
             .select("queue", "part", "main", (F.col("earlier") + F.col("beside")).alias("base")))
    n = max(1, -(-total // stretch))
    whole = F.element_at(F.array(*[F.lit(t).cast("decimal(38,0)") for t in tokens]), F.col("main") + 1)
    placed = (documents.join(bases, ["queue", "part"]).withColumn("first", F.col("base") + F.col("before"))
              .withColumn("whole", whole))

    def stretch_of(place: Column) -> Column:  # the last stretch that begins at or before this token of the queue
        return ((place + 1).cast("decimal(19,0)") * n - 1) / F.col("whole")

    def begin(k: Column) -> Column:
        return F.floor(k.cast("decimal(12,0)") * F.col("whole").cast("decimal(19,0)") / F.lit(n)).cast("long")

    cut = (placed.withColumn("stretch", F.explode(F.sequence(F.floor(stretch_of(F.col("first"))).cast("long"),
                                                             F.floor(stretch_of(F.col("first") + F.col("n") - 1)).cast("long"))))
           .withColumn("from", F.greatest("first", begin(F.col("stretch"))))
           .withColumn("to", F.least(F.col("first") + F.col("n"), begin(F.col("stretch") + 1)))
           .select("stretch", F.col("main").alias("queue"), F.col("from").alias("place"), "row",
                   (F.col("from") - F.col("first")).alias("start"), (F.col("to") - F.col("from")).alias("n")))

    def arranged(table: pa.Table) -> pa.Table:
        table = table.sort_by([("queue", "ascending"), ("place", "ascending")])
        rows = {name: table.column(name).to_numpy() for name in table.column_names}
        k = int(rows["stretch"][0])
        start, end = (sum(j * t // n for t in tokens) for j in (k, k + 1))
        columns = arrange(rows, start, sequences(total, length, start, end))
        return pa.table(columns, names=["row", "start", "length", "sequence_id", "offset"])

    return cut.groupBy("stretch").applyInArrow(arranged, _PLAN)


def pack(df: DataFrame, ranks: str, id: str = "doc_id", text: str = "text", source: str = "source",
         length: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT, stretch: int = STRETCH_TOKENS) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens, without padding.

    ``ranks`` is the path of the vocabulary's rank file.  Each document is its
    tokens and ``end_id``; it may be cut anywhere.  Returns its pieces: ``id``,
    ``start`` (the document's tokens before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids``,
    the piece's token ids as little-endian unsigned 32-bit integers.  Null and
    empty texts are ``end_id`` alone, rows without source share a queue, and
    copies of a row are packed each.
    """
    spark = df.sparkSession
    vocabulary = read_ranks(spark, ranks)
    kind = _id_type(vocabulary)
    documents = materialize(tokenized(df, vocabulary, id, text, source, end_id), spark, "tokens")
    pieces = plan(documents.drop("id", "ids"), length, stretch)
    cut = F.substring(F.col("ids"), (F.col("start") * kind.itemsize + 1).cast("int"), (F.col("length") * kind.itemsize).cast("int"))
    joined = pieces.join(documents.select("id", "row", F.col("n").alias("doc_tokens"), "ids"), "row").select(
        "id", "start", "length", "doc_tokens", "sequence_id", "offset", cut.alias("ids"))

    def widened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("length").to_numpy()
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind).astype("<u4")
            offsets = np.concatenate([[0], np.cumsum(4 * sizes)]).astype(np.int32)
            column = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", column)

    return joined.mapInArrow(widened, joined.schema).withColumnRenamed("id", id)
