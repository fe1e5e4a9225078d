"""Remove passages that an earlier document holds, found by merging sorted runs of suffixes.

A passage counts from ``LENGTH`` bytes.  To find them all without sorting a suffix for every byte, each window of that
length names one *anchor*: of the places in it with at least ``KEY`` bytes to their right, the one whose next eight bytes hash
lowest.  Equal windows name equal anchors, so windows can only match where the suffixes at their anchors agree in the
first ``KEY`` bytes.  Neighbouring windows mostly share an anchor, which leaves about one suffix for every 19 bytes.

Tasks sort the suffixes of a stretch of documents into a run, write each one without the beginning it shares with the one
before, and deal them out by their key.  One task merges each part of all runs in a loser tree.  Its contenders are compared
by offset-value codes: how far they agree with the last winner, and what comes after that.  What is known to agree is never
read again.  Where suffixes of several runs agree, their windows are compared.

Within a run, only the earliest document with a given surrounding is passed on; the later ones are settled on the spot.  A
passage that a third of all documents share thus costs each merge one suffix a run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.shared import among, mixed, stored

LENGTH = 50
HALF = 7
KEY = 2 * HALF  # a key is two numbers of seven bytes, which leaves room for a code's rank in 64 bits
CHOICES = LENGTH - KEY + 1
PIECE = 1 << 19  # bytes of text looked at together
RUN = 1 << 23  # bytes of text in a run
MERGED = 1 << 21  # bytes of text whose suffixes one merge takes, on average
END = 3 << 8 * HALF
NO_ID = -(2**63)
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)
SPANS = "id long, mark int, start long, stop long"


def words_at(raw: bytes) -> np.ndarray:
    """The eight bytes from every place of ``raw`` (which has eight more at its end) as a big-endian number."""
    return np.ndarray((len(raw) - 7,), ">u8", raw, strides=(1,)).astype(np.uint64)


def window_hashes(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``LENGTH`` bytes from each place in ``at``."""
    total = np.zeros(len(at), np.uint64)
    for place, factor in zip([*range(0, LENGTH - 8, 8), LENGTH - 8], ODD):
        total = (total ^ words[at + place]) * factor
        total ^= total >> np.uint64(29)
    return total


def joined(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each document with those that overlap or touch joined."""
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order], stop[order]
    if not len(doc):
        return doc, start, stop
    # Shifting each document beyond the one before lets one running maximum serve all of them.
    shift = np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]])) * (int(stop.max()) + 2)
    reach = np.maximum.accumulate(stop + shift)
    first = np.concatenate([[True], (start + shift)[1:] > reach[:-1]])
    last = np.concatenate([first[1:], [True]])
    return doc[first], start[first], (reach - shift)[last]


def anchors(words: np.ndarray, size: int, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts at [starts, stops) of a buffer: each anchor, the first window that names it, and the number of those."""
    low = np.uint64((1 << 22) - 1)
    best = (mixed(words[:size]) & ~low) | np.arange(size, dtype=np.uint64)
    width = 1
    while width * 2 <= CHOICES:
        best, width = np.minimum(best[:-width], best[width:]), width * 2
    if width < CHOICES:
        best = np.minimum(best[: width - CHOICES], best[CHOICES - width :])
    named = (best & low).astype(np.int64)[: max(0, size - LENGTH + 1)]
    long_ = stops - starts >= LENGTH
    edge = np.zeros(len(named) + 1, np.int8)
    edge[starts[long_]], edge[stops[long_] - LENGTH + 1] = 1, -1
    inside = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    change = np.concatenate([[True], named[1:] != named[:-1]])
    first = np.flatnonzero(inside & (change | np.concatenate([[True], ~inside[:-1]])))
    last = np.flatnonzero(inside & np.concatenate([change[1:] | ~inside[1:], [True]]))
    return named[first], first, last - first + 1


def sorted_run(texts: list[tuple[int, int, int, bytes]], parts: int, together: int) -> Iterator[tuple[int, bytes, bytes]]:
    """(part, suffixes, settled spans) of one run over pieces of text (id, mark, offset in its text, bytes)."""
    ids = np.array([t[0] for t in texts], np.int64)
    marks = np.array([t[1] for t in texts], np.int32)
    offsets = np.array([t[2] for t in texts], np.int64)
    sizes = np.array([len(t[3]) for t in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    raw = b"".join(t[3] for t in texts) + bytes(64)
    found, at = [], 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(begins, begins[at] + together)))
        base, size = int(begins[at]), int(sizes[at:upto].sum())
        words = words_at(raw[base : base + size + 64])
        anchor, first, count = anchors(words, size, begins[at:upto] - base, begins[at:upto] - base + sizes[at:upto])
        around = (window_hashes(words, first) * ODD[0]) ^ window_hashes(words, first + count - 1)
        around = mixed(around + (anchor - first).astype(np.uint64) * ODD[1] + count.astype(np.uint64))
        found.append((words[anchor] >> np.uint64(8), words[anchor + HALF] >> np.uint64(8), around, anchor + base, first + base, count))
        at = upto
    high, low, around, anchor, first, count = (np.concatenate(c) for c in zip(*found))
    piece = np.searchsorted(begins, first, side="right") - 1
    doc, start = ids[piece], first - begins[piece] + offsets[piece]
    part = (mixed(high ^ (low * ODD[2])) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((start, marks[piece], doc, around, low, high, part))
    high, low, around, anchor, first, count, doc, start, part = (c[order] for c in (high, low, around, anchor, first, count, doc, start, part))
    mark = marks[piece][order]
    same = np.concatenate([[False], (high[1:] == high[:-1]) & (low[1:] == low[:-1]) & (around[1:] == around[:-1])])
    leader = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
    later = doc > doc[leader]
    spans = settled(doc[later], mark[later], start[later], start[later] + count[later] + LENGTH - 1)
    keep = ~later
    bounds = np.searchsorted(part[keep], np.arange(parts + 1))
    columns = [c[keep] for c in (high, low, same, anchor, first, count, doc, mark, start)]
    for n in np.flatnonzero(np.diff(bounds)):
        yield int(n), front_coded(raw, *(c[bounds[n] : bounds[n + 1]] for c in columns)), spans
        spans = b""
    if spans:
        yield 0, b"", spans


def packed(**columns) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.record_batch(columns)
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(raw: bytes) -> dict[str, pa.Array]:
    batch = pa.ipc.open_stream(raw).read_next_batch()
    return dict(zip(batch.schema.names, batch.columns))


def settled(doc: np.ndarray, mark: np.ndarray, start: np.ndarray, stop: np.ndarray) -> bytes:
    if not len(doc):
        return b""
    names, which = np.unique(np.stack([doc, mark.astype(np.int64)], axis=1), axis=0, return_inverse=True)
    which, start, stop = joined(which.ravel(), start, stop)
    return packed(id=names[which, 0], mark=names[which, 1].astype(np.int32), start=start, stop=stop)


def agreement(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """How many leading bytes each key shares with the one before; 0 for the first."""

    def leading(differ: np.ndarray) -> np.ndarray:
        return sum((differ >> np.uint64(8 * i) == 0).astype(np.int64) for i in range(HALF))

    upper, lower = leading(high[1:] ^ high[:-1]), leading(low[1:] ^ low[:-1])
    return np.concatenate([[0], np.where(upper == HALF, HALF + lower, upper)])


def slices(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The slices of ``data`` one after the other."""
    return data[np.repeat(start - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))]


def front_coded(raw: bytes, high, low, same, anchor, first, count, doc, mark, start) -> bytes:
    """Sorted suffixes, each with the text of its windows: what is left of the anchor, then the suffix without the bytes
    it shares with the suffix before.  One that repeats the one before within a document has no text."""
    shared = agreement(high, low)
    left, right = anchor - first, first + count + LENGTH - 1 - anchor - shared
    size = np.stack([np.where(same, 0, left), np.where(same, 0, right)], axis=1).ravel()
    text = slices(np.frombuffer(raw, np.uint8), np.stack([first, anchor + shared], axis=1).ravel(), size)
    ends = np.concatenate([[0], np.cumsum(size)[1::2]]).astype(np.int32)
    tail = pa.Array.from_buffers(pa.binary(), len(high), [None, pa.py_buffer(ends), pa.py_buffer(text)])
    return packed(
        shared=shared.astype(np.uint8), left=left.astype(np.uint8), count=count.astype(np.uint8), same=same.astype(np.uint8),
        id=doc, mark=mark, start=start, tail=tail,
    )


class Run:
    """A sorted run as received: keys, codes against the suffix before, and the text of each suffix's windows."""

    def __init__(self, raw: bytes):
        columns = unpacked(raw)
        tail = columns.pop("tail")
        shared, left, count, same, self.id, self.mark, self.start = (c.to_numpy(zero_copy_only=False) for c in columns.values())
        self.left, self.count, shared = left.astype(np.int64), count.astype(np.int64), shared.astype(np.int64)
        ends = np.frombuffer(tail.buffers()[1], np.int32)[: len(tail) + 1].astype(np.int64)
        self.text = np.frombuffer(tail.buffers()[2] or b"", np.uint8)
        rows = np.arange(len(shared))
        self.source = np.maximum.accumulate(np.where(same == 1, 0, rows))
        self.begin, self.shared = ends[:-1], shared
        key = np.zeros((len(rows), KEY), np.uint8)
        for byte in range(KEY):
            # The byte comes from the last suffix that did not share it with the one before.
            own = np.maximum.accumulate(np.where((shared <= byte) & (same == 0), rows, 0))
            key[:, byte] = self.text[self.begin[own] + self.left[own] + byte - shared[own]]
        self.key = key
        digits = 256 ** np.arange(HALF - 1, -1, -1, dtype=np.int64)
        high, low = key[:, :HALF] @ digits, key[:, HALF:] @ digits
        codes = np.where(shared < HALF, 2 << 8 * HALF | high, np.where(shared < KEY, 1 << 8 * HALF | low, 0))
        self.codes, self.low = [*codes.tolist(), END], low.tolist()

    def texts(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text of the windows of each suffix, one after the other, and the sizes."""
        rows = self.source[rows]
        left, right = self.left[rows], self.count[rows] + LENGTH - 1 - self.left[rows]
        shared, begin = self.shared[rows], self.begin[rows]
        size = np.stack([left, shared, right - shared], axis=1).ravel()
        place = np.stack([begin, len(self.text) + KEY * rows, begin + left], axis=1).ravel()
        return slices(np.concatenate([self.text, self.key.ravel()]), place, size), left + right


def agreeing(runs: list[Run]) -> list[tuple[int, int]]:
    """Merge the runs; return (run, row) of each suffix whose key another suffix has too, in merged order.

    The tree keeps at every node the loser of the match played there.  A loser's code is against the winner of that match,
    so when that winner's successor comes up the same way, comparing two codes decides without looking at the keys."""
    size = 1 << max(0, (len(runs) - 1).bit_length())
    codes = [r.codes for r in runs] + [[END]] * (size - len(runs))
    at = [0] * size
    held_code, held_run = [0] * size, [0] * size

    def match(code: int, run: int, rival: int) -> tuple[int, int, int]:
        """Winner, loser and the loser's new code, for two contenders with equal codes."""
        if code < 2 << 8 * HALF or code == END:  # both agree to the end, or both are used up
            return run, rival, 0 if code < END else END
        a, b = runs[run].low[at[run]], runs[rival].low[at[rival]]
        if b < a:
            run, rival, a, b = rival, run, b, a
        return run, rival, 1 << 8 * HALF | b if a != b else 0

    def play(node: int) -> tuple[int, int]:
        if node >= size:
            return codes[node - size][0], node - size
        (code, run), (other, rival) = play(2 * node), play(2 * node + 1)
        if code == other:
            run, rival, other = match(code, run, rival)
        elif other < code:
            code, run, other, rival = other, rival, code, run
        held_code[node], held_run[node] = other, rival
        return code, run

    code, run = play(1)
    result, before, open_ = [], (0, 0), False
    while code != END:
        here = at[run]
        if code:
            open_ = False
        else:
            if not open_:
                result.append(before)
                open_ = True
            result.append((run, here))
        before = run, here
        at[run] = here + 1
        code = codes[run][here + 1]
        node = (run + size) >> 1
        while node:
            other = held_code[node]
            if other < code:
                held_code[node], code = code, other
                held_run[node], run = run, held_run[node]
            elif other == code:
                run, held_run[node], held_code[node] = match(code, run, held_run[node])
            node >>= 1
    return result


def repeated(runs: list[Run]) -> Iterator[pa.RecordBatch]:
    """Spans of the windows that a document with a smaller id holds too."""
    found = np.array(agreeing(runs), np.int64).reshape(-1, 2)
    texts, sizes, columns = [], [], []
    for n, run in enumerate(runs):
        rows = found[found[:, 0] == n, 1]
        if len(rows):
            text, size = run.texts(rows)
            texts.append(text), sizes.append(size)
            columns.append((run.id[rows], run.mark[rows], run.start[rows], run.count[run.source[rows]]))
    if not texts:
        return
    size = np.concatenate(sizes)
    doc, mark, start, count = (np.concatenate(c) for c in zip(*columns))
    owner = np.repeat(np.arange(len(size)), count)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    words = words_at(np.concatenate([*texts, np.zeros(8, np.uint8)]).tobytes())
    hashes = window_hashes(words, (np.cumsum(size) - size)[owner] + step)
    order = np.argsort(hashes)
    hashes, holder = hashes[order], doc[owner[order]]
    groups = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    least = np.repeat(np.minimum.reduceat(holder, groups), np.diff(np.append(groups, len(hashes))))
    copy = np.zeros(len(order), bool)
    copy[order] = holder > least
    owner, step = owner[copy], step[copy]
    breaks = np.concatenate([[True], (owner[1:] != owner[:-1]) | (step[1:] != step[:-1] + 1), [True]])[: len(owner) + 1]
    first, last = np.flatnonzero(breaks[: len(owner)]), np.flatnonzero(breaks[1:])
    owner, stop = owner[first], step[last] + LENGTH
    spans = settled(doc[owner], mark[owner], start[owner] + step[first], start[owner] + stop)
    if spans:
        yield pa.ipc.open_stream(spans).read_next_batch()


def repeated_spans(docs: DataFrame, parts: int, run: int = RUN, piece: int = PIECE) -> DataFrame:
    """(id, mark, start, stop) of stretches of ``docs`` (id, mark, text) that documents with smaller ids hold too.

    Runs take ``run`` bytes of text, looked at ``piece`` bytes (at most 2**21) at a time, and are merged in ``parts`` parts."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, size = [], 0

        def finished() -> Iterator[pa.RecordBatch]:
            for part, suffixes, spans in sorted_run(texts, parts, piece):
                yield pa.record_batch({"part": [part], "suffixes": [suffixes], "spans": [spans]})

        for batch in batches:
            for doc, mark, text in zip(*(batch.column(n) for n in ("id", "mark", "text"))):
                raw = text.as_buffer()
                # Pieces of a long text overlap, so that every window is whole in one of them.
                for at in range(0, len(raw) - LENGTH + 1, piece - LENGTH):
                    texts.append((doc.as_py(), mark.as_py(), at, raw.slice(at, min(piece - 1, len(raw) - at)).to_pybytes()))
                    size += len(texts[-1][3])
                    if size >= run:
                        yield from finished()
                        texts, size = [], 0
        if texts:
            yield from finished()

    def merge(table: pa.Table) -> pa.Table:
        schema = pa.schema([("id", pa.int64()), ("mark", pa.int32()), ("start", pa.int64()), ("stop", pa.int64())])
        spans = [pa.ipc.open_stream(s.as_py()).read_next_batch() for s in table["spans"] if len(s.as_py())]
        received = [Run(s.as_py()) for s in table["suffixes"] if len(s.as_py())]
        result = pa.Table.from_batches([*spans, *repeated(received)], schema)
        # The worker lives on for later stages, which need the memory.
        pa.default_memory_pool().release_unused()
        return result

    sent = docs.select("id", "mark", F.col("text").cast("binary").alias("text")).mapInArrow(runs, "part long, suffixes binary, spans binary")
    return sent.groupBy("part").applyInArrow(merge, SPANS)


def without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each text's spans out."""
    for batch in batches:
        removed, count, kept = [], [], []
        for text, starts, stops in zip(*(batch.column(n) for n in ("text", "starts", "stops"))):
            raw, at, left = text.as_py(), 0, []
            start, stop = (np.array(s.as_py() or [], np.int64) for s in (starts, stops))
            _, start, stop = joined(np.zeros(len(start), np.int64), start, stop)
            for a, b in zip(start.tolist(), stop.tolist()):
                left.append(raw[at:a])
                at = b
            kept.append(b"".join([*left, raw[at:]]))
            removed.append(len(raw) - len(kept[-1])), count.append(len(start))
        yield pa.record_batch({
            "id": batch.column("id"), "n_bytes": pc.binary_length(batch.column("text")).cast(pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(count, pa.int64()), "kept_text": pa.array(kept, pa.binary()),
        })


def remove_repeats(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept_text) of every row: its text in UTF-8 without each byte of a ``LENGTH``-byte
    string that also starts in a row with a smaller key.

    The key is an integer; null counts as the smallest, -2**63, and comes back as null.  A null text counts as empty.  Repeats
    within a row, and between rows of the same key, stay.  Other columns are left out.  Windows are compared by 64-bit hashes."""
    rows = df.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    # Rows that share a key are told apart by a hash of the text; the others need no mark, which keeps runs small.
    shared = rows.groupBy("id").count().where("count > 1").select(_bucket().alias("__bucket")).distinct().withColumn("__shared", F.lit(True))
    rows = rows.withColumn("__bucket", _bucket()).join(F.broadcast(shared), "__bucket", "left")
    rows = rows.select("id", "text", F.when(F.col("__shared"), F.hash("text")).otherwise(0).alias("mark"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spans = stored(repeated_spans(rows, 1 + size // MERGED), "repeated-spans")
    return _cut(rows, spans).withColumn("id", F.when(F.col("id") != NO_ID, F.col("id"))).withColumnRenamed("id", key)


def _bucket() -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(1 << 18)).cast("int")


def _cut(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Rows without their spans.  Only rows that may have spans are shuffled and leave the JVM."""
    touched = spans.select("id").distinct()
    hit = touched.select(_bucket().alias("__bucket")).distinct()
    nothing = F.lit(0).cast("long")
    whole = rows.withColumn("__bucket", _bucket()).join(F.broadcast(hit), "__bucket", "left_anti").select(
        "id", F.octet_length("text").cast("long").alias("n_bytes"), nothing.alias("n_removed"), nothing.alias("n_spans"),
        F.col("text").cast("binary").alias("kept_text"),
    )
    lists = spans.groupBy("id", "mark").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    cut = among(rows, touched, "id").join(lists, ["id", "mark"], "left").withColumn("text", F.col("text").cast("binary"))
    cut = cut.select("id", "text", "starts", "stops").mapInArrow(
        without_spans, "id long, n_bytes long, n_removed long, n_spans long, kept_text binary"
    )
    return whole.unionByName(cut)
