"""Removal of passages that another document already has, found by suffix sorting.

Texts are handled as UTF-8 bytes. Every string of ``LENGTH`` = 50 bytes that also
starts in a document with a smaller doc_id is removed, all its bytes, however such
strings overlap; whether one repeats is judged on the input. A document with a NULL
id counts as larger than all others. Matches never cross documents.

1. Documents are packed into compressed chunks, written once.
2. Screening. Each 50-byte window has a key, the least hash among its 20-byte
   strings; neighbouring windows mostly share it. Keys that only one document has
   cannot belong to a repeated window. Chunks send their keys as sorted, packed
   numbers and get back which of them are shared.
3. Suffixes that start in windows with shared keys go, with the bytes they need, to
   buckets by key, so equal strings meet. A chunk sends each distinct stretch once, for
   its first document. Those of larger documents are settled on the spot; where the
   first document has the stretch again, it shares what is found for the one sent.
   That keeps passages that very many documents share small.
4. A task sorts one suffix bucket at a time. Positions of a difference cover modulo 7
   (residues 0, 1 and 3) are ranked first, by doubling. Any two suffixes have an offset
   below 7 at which both stand on the cover, so a long tie between them is settled by
   comparing two ranks. Among equal strings the smallest doc_id is the first.
5. Chunks take back what is repeated and cut it out.

NULL texts are empty; other columns stay as they are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ampwise.llm.bpe import BYTE_KEYS, MIX, ragged, scramble
from ampwise.llm.tables import stored

LENGTH, SEED = 50, 20
COVER, MODULUS = (0, 1, 3), 7
LAST_ID = (1 << 63) - 1
#: Text of a chunk, at least; windows whose keys are found together. Some 20 and 100 bytes of arrays for each.
CHUNK_BYTES, STEP = 4 << 20, 1 << 18
#: Text whose keys, or suffixes, are handled by one task.
RANGE_BYTES = 24 << 20
#: Bytes of suffixes that are sorted together.
BUCKET_BYTES = 1 << 20
#: Windows that one stretch holds at most.
STRETCH = 64


def squeezed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte position by byte position."""
    planes = np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def expanded(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def eights(data: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
    """The 8 bytes from each position on, as one number whose order is theirs."""
    every = np.lib.stride_tricks.as_strided(data, (len(data) - 7, 8), (1, 1))
    return np.ascontiguousarray(every if at is None else every[at]).view(">u8").ravel().astype(np.uint64)


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one key: key, first window, how many. ``ends``: of the documents in ``data``."""
    keys, starts, sizes = [], [], []
    width = LENGTH - SEED + 1
    for at in range(0, len(data) - LENGTH + 1, STEP):
        part = data[at : at + STEP + LENGTH - 1]
        value, n = eights(part), len(part) - SEED + 1
        low = scramble(value[:n] * MIX ^ scramble(value[8 : 8 + n]) ^ value[SEED - 8 : SEED - 8 + n])
        step = 1
        while 2 * step <= width:
            low, step = np.minimum(low[:-step], low[step:]), 2 * step
        if step < width:
            low = np.minimum(low[: step - width], low[width - step :])
        low |= np.uint64(1)
        # Windows that would run over a document's end have no key.
        change = np.zeros(len(low) + 1, np.int32)
        near = ends[(ends > at) & (ends < at + len(low) + LENGTH)] - at
        np.add.at(change, np.clip(near - LENGTH + 1, 0, len(low)), 1)
        np.add.at(change, np.minimum(near, len(low)), -1)
        low[np.cumsum(change[:-1]) > 0] = 0
        first = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
        n = np.diff(first, append=len(low))
        if n.max() > STRETCH:
            many = -(-n // STRETCH)
            offset = ragged(np.zeros(len(n), np.int64), many) * STRETCH
            n, first = np.minimum(STRETCH, np.repeat(n, many) - offset), np.repeat(first, many) + offset
        used = low[first] > 0
        keys.append(low[first][used])
        starts.append(first[used] + at)
        sizes.append(n[used])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(starts), np.concatenate(sizes)


def ranks(values: np.ndarray) -> np.ndarray:
    """Place of each value among the distinct ones."""
    order = np.argsort(values)
    ranked = values[order]
    out = np.empty(len(values), np.int64)
    out[order] = np.cumsum(np.append(False, ranked[1:] != ranked[:-1])[: len(values)])
    return out


def first_owner(data: np.ndarray, at: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For the string of LENGTH bytes at each position, the smallest owner of an equal one."""
    data = np.append(data, np.zeros(2 * LENGTH, np.uint8))
    # Ranks of the cover's suffixes by their first 7, 14, 28 and 42 bytes. Steps of 7 stay on the cover.
    on = np.isin(np.arange(MODULUS), COVER)
    sample = np.flatnonzero(np.resize(on, len(data) - LENGTH))
    rank = np.zeros(len(data) + LENGTH, np.int64)
    rank[sample] = ranks(eights(data, sample) >> np.uint64(8))
    seven = rank.copy()
    rank[sample] = ranks(seven[sample] << 32 | seven[sample + 7])
    fourteen = rank.copy()
    rank[sample] = ranks(fourteen[sample] << 32 | fourteen[sample + 14])
    rank[sample] = ranks(rank[sample] << 32 | fourteen[sample + 28])
    # What a rank from an offset below 7 on may leave out: the first 7 and the last 8 bytes.
    edge = ranks(eights(data, at) >> np.uint64(8)) << 32 | ranks(eights(data, at + LENGTH - 8))
    edge = ranks(edge)
    best = owner.copy()
    for offset in range(MODULUS):
        here = np.flatnonzero(on[(at + offset) % MODULUS])
        if not len(here):
            continue
        suffix = edge[here] << 32 | rank[at[here] + offset]
        order = np.argsort(suffix)
        ranked = suffix[order]
        first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        least = np.minimum.reduceat(owner[here[order]], first)
        best[here[order]] = np.minimum(best[here[order]], np.repeat(least, np.diff(first, append=len(order))))
    return best


def content_keys(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of ``data``."""
    out = np.zeros(len(starts), np.uint64)
    factors = scramble(np.arange(1, int(sizes.max(initial=0)) + 1, dtype=np.uint64) * MIX) | np.uint64(1)
    for i in range(0, len(starts), 1 << 14):
        s, n = starts[i : i + (1 << 14)], sizes[i : i + (1 << 14)]
        terms = BYTE_KEYS[data[ragged(s, n)]] * factors[ragged(np.zeros(len(n), np.int64), n)]
        out[i : i + (1 << 14)] = scramble(np.add.reduceat(terms, np.cumsum(n) - n) + n.astype(np.uint64))
    return out


def first_of_each(key: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of equal keys, an entry with the least owner; whether an entry's owner is larger than
    that; the other entries with the least owner, and for each of them the one chosen."""
    order = np.lexsort((owner, key))
    first = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1])) if len(key) else np.zeros(0, np.int64)
    chosen = np.empty(len(key), np.int64)
    chosen[order] = np.repeat(order[first], np.diff(first, append=len(key)))
    later = owner > owner[chosen]
    again = np.flatnonzero(~later & (chosen != np.arange(len(key))))
    return order[first], later, again, chosen[again]


def _chunks(docs: DataFrame, text: str) -> DataFrame:
    """Chunks of documents: their texts in one compressed array, the other columns as Arrow data."""

    def pack(batches):
        held, size = [], 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            sizes = pa.compute.fill_null(pa.compute.binary_length(table[text].cast(pa.large_binary())), 0).to_numpy()
            at = 0
            for end, n in enumerate(sizes.tolist(), 1):
                size += n
                if size >= CHUNK_BYTES or end == len(sizes):
                    held.append(table.slice(at, end - at))
                    at = end
                if size >= CHUNK_BYTES:
                    yield chunk(pa.concat_tables(held))
                    held, size = [], 0
        if held:
            yield chunk(pa.concat_tables(held))

    def chunk(table: pa.Table) -> pa.RecordBatch:
        texts = [t.encode() if t else b"" for t in table[text].to_pylist()]
        ids = pa.compute.fill_null(table["doc_id"].cast(pa.int64()), LAST_ID).to_numpy()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.drop_columns([text]).schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(table.drop_columns([text]))
        return pa.RecordBatch.from_pydict({
            "n_bytes": [sum(map(len, texts))], "ids": [squeezed(ids)], "sizes": [squeezed(np.array(list(map(len, texts))))],
            "data": [zstandard.ZstdCompressor(level=3).compress(b"".join(texts))], "others": [sink.getvalue().to_pybytes()]})

    return docs.mapInArrow(pack, "n_bytes bigint, ids binary, sizes binary, data binary, others binary")


def _opened(data: bytes, sizes: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8), np.cumsum(expanded(sizes))


def _by_range(part: np.ndarray) -> list[np.ndarray]:
    """Where each value of ``part`` stands, one array for each."""
    order = np.argsort(part, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(part) else []


def _distinct(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of a chunk, cut to ``bits``, and the number of each stretch's key."""
    return np.unique((keys >> np.uint64(64 - bits)).astype(np.int64), return_inverse=True)


def repeated(docs: DataFrame, text: str = "text", with_text: bool = True) -> DataFrame:
    """``docs`` with n_bytes, n_removed, n_spans (removed runs) and kept_sha256 (of the
    bytes left); ``text`` becomes what is left (characters cut in two are
    dropped) or, without ``with_text``, goes. Columns of these names are replaced."""
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    docs = docs.drop(*added)
    chunks = stored(_chunks(docs, text).withColumn("chunk", F.monotonically_increasing_id()), "repeats-chunks")
    total = chunks.agg(F.sum("n_bytes")).first()[0] or 0
    ranges = max(1, -(-total // RANGE_BYTES))
    # About one key in a thousand is shared by chance.
    bits = min(62, total.bit_length() + 10)

    def screen(batches):
        for batch in batches:
            for row in batch.itertuples():
                data, ends = _opened(row.data, row.sizes)
                keys, starts, _ = stretches(data, ends)
                distinct, which = _distinct(keys, bits)
                doc = np.searchsorted(ends, starts, "right")
                low, high = np.full(len(distinct), len(ends)), np.zeros(len(distinct), np.int64)
                np.minimum.at(low, which, doc)
                np.maximum.at(high, which, doc)
                part = distinct % ranges
                yield pd.DataFrame([(row.chunk, int(part[own[0]]), squeezed(np.diff(distinct[own], prepend=0)), np.packbits((low < high)[own]).tobytes())
                                    for own in _by_range(part)], columns=["chunk", "range", "keys", "several"])

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        each = [np.cumsum(expanded(k)) for k in rows["keys"]]
        several = [np.unpackbits(np.frombuffer(s, np.uint8), count=len(k)).astype(bool) for s, k in zip(rows["several"], each)]
        keys = np.concatenate(each)
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        hit = np.concatenate(several)
        hit[order[1:][same]] = True
        hit[order[:-1][same]] = True
        # A key that several documents of one chunk have is shared wherever else it is found: same is true there.
        masks = np.split(hit, np.cumsum([len(k) for k in each])[:-1])
        return pd.DataFrame({"chunk": rows["chunk"], "range": rows["range"], "shared": [np.packbits(m).tobytes() for m in masks]})

    keys = chunks.select("chunk", "data", "sizes").mapInPandas(screen, "chunk bigint, range bigint, keys binary, several binary")
    keys = keys.groupBy("range").applyInPandas(shared, "chunk bigint, range bigint, shared binary")

    def send(chunk: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in chunk.itertuples():
            data, ends = _opened(row.data, row.sizes)
            keys, starts, sizes = stretches(data, ends)
            distinct, which = _distinct(keys, bits)
            hit, part = np.zeros(len(distinct), bool), distinct % ranges
            held = {int(part[own[0]]): own for own in _by_range(part)}
            for r, mask in zip(known["range"], known["shared"]):
                own = held[r]
                hit[own] = np.unpackbits(np.frombuffer(mask, np.uint8), count=len(own)).astype(bool)
            used = np.flatnonzero(hit[which])
            keys, starts, sizes, part, bucket = keys[used], starts[used], sizes[used], part[which[used]], distinct[which[used]] // ranges
            owner = expanded(row.ids)[np.searchsorted(ends, starts, "right")]
            first, later, again, chosen = first_of_each(content_keys(data, starts, sizes + LENGTH - 1), owner)
            out.append((row.chunk, -1, squeezed(starts[later]), squeezed(sizes[later]), b"", b"", b"", None))
            out.append((row.chunk, -1, squeezed(starts[again]), squeezed(sizes[again]), b"", b"", b"", squeezed(starts[chosen])))
            first = first[np.lexsort((bucket[first], part[first]))]
            for own in np.split(first, np.flatnonzero(np.diff(part[first])) + 1):
                if len(own):
                    spans = data[ragged(starts[own], sizes[own] + LENGTH - 1)]
                    out.append((row.chunk, int(part[own[0]]), squeezed(starts[own]), squeezed(sizes[own]), squeezed(owner[own]),
                                squeezed(bucket[own] & 0xFFFF), zstandard.ZstdCompressor(level=1).compress(spans.tobytes()), None))
        return pd.DataFrame(out, columns=["chunk", "range", "starts", "sizes", "owners", "buckets", "spans", "same_as"])

    by_chunk = chunks.select("chunk", "ids", "sizes", "data").groupBy("chunk").cogroup(keys.groupBy("chunk"))
    sent = stored(by_chunk.applyInPandas(send, "chunk bigint, range bigint, starts binary, sizes binary, owners binary, buckets binary, spans binary, same_as binary"), "repeats-suffixes")

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        starts, sizes, owner, bucket = ([expanded(x) for x in rows[c]] for c in ("starts", "sizes", "owners", "buckets"))
        chunk = np.repeat(rows["chunk"].to_numpy(), list(map(len, starts)))
        starts, sizes, owner, bucket = map(np.concatenate, (starts, sizes, owner, bucket))
        data = np.frombuffer(b"".join(zstandard.ZstdDecompressor().decompress(x) for x in rows["spans"]), np.uint8)
        lengths = sizes + LENGTH - 1
        place = np.cumsum(lengths) - lengths
        first, later, again, chosen = first_of_each(content_keys(data, place, lengths), owner)
        found = [(chunk[later], starts[later], sizes[later])]
        # Rows of several chunks that have one id, or none, share what is found for one of them.
        again = again[np.argsort(chosen, kind="stable")]
        n_again = np.bincount(chosen, minlength=len(owner))
        first_again = np.cumsum(n_again) - n_again
        first = first[np.argsort(bucket[first], kind="stable")]
        # Buckets in order, as many together as BUCKET_BYTES allow.
        filled = np.cumsum(lengths[first]) // BUCKET_BYTES
        edges = np.flatnonzero(np.diff(bucket[first], prepend=-1))
        edges = edges[np.diff(filled[edges], prepend=-1) > 0]
        for own in np.split(first, edges[1:]):
            spans = data[ragged(place[own], lengths[own])]
            begin = np.cumsum(lengths[own]) - lengths[own]
            at, span = ragged(begin, sizes[own]), np.repeat(np.arange(len(own)), sizes[own])
            hit = np.flatnonzero(first_owner(spans, at, owner[own][span]) < owner[own][span])
            if len(hit):
                new = np.flatnonzero((np.diff(at[hit], prepend=-2) != 1) | (np.diff(span[hit], prepend=-1) != 0))
                one, n = own[span[hit[new]]], np.diff(new, append=len(hit))
                offset = at[hit[new]] - begin[span[hit[new]]]
                found.append((chunk[one], starts[one] + offset, n))
                other, many = again[ragged(first_again[one], n_again[one])], n_again[one]
                found.append((chunk[other], starts[other] + np.repeat(offset, many), np.repeat(n, many)))
        chunk, starts, sizes = map(np.concatenate, zip(*found))
        order = np.lexsort((starts, chunk))
        parts = np.split(order, np.flatnonzero(np.diff(chunk[order])) + 1) if len(order) else []
        return pd.DataFrame([(chunk[p[0]], squeezed(starts[p]), squeezed(sizes[p])) for p in parts], columns=["chunk", "starts", "sizes"])

    found = sent.where("range >= 0").groupBy("range").applyInPandas(sort, "chunk bigint, starts binary, sizes binary")
    found = found.withColumn("same_as", F.lit(None).cast("binary"))
    found = found.union(sent.where("range < 0").select("chunk", "starts", "sizes", "same_as"))

    schema = docs.drop(text).schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept_sha256", "string")
    schema = schema.add(text, "string") if with_text else schema
    arrow = to_arrow_schema(schema)

    def cut(chunk: pa.Table, removed: pa.Table) -> pa.Table:
        out = []
        for row in chunk.to_pylist():
            data, ends = _opened(row["data"], row["sizes"])
            depth, copied = np.zeros(len(data) + 1, np.int32), []
            for starts, sizes, same_as in zip(*(removed[c].to_pylist() for c in ("starts", "sizes", "same_as"))):
                starts, sizes = expanded(starts), expanded(sizes)
                if same_as is not None:
                    copied.append((starts, sizes, expanded(same_as)))
                    continue
                np.add.at(depth, starts, 1)
                np.add.at(depth, starts + sizes, -1)
            # Windows that are repeated, then the bytes in them.
            hit = np.cumsum(depth, dtype=np.int32) > 0
            for starts, sizes, same_as in copied:
                for i in range(0, len(starts), 1 << 14):
                    part = slice(i, i + (1 << 14))
                    hit[ragged(starts[part], sizes[part])] = hit[ragged(same_as[part], sizes[part])]
            edges = np.flatnonzero(np.diff(hit, prepend=False))
            depth[:] = 0
            depth[edges[::2]] = 1
            np.add.at(depth, edges[1::2] + LENGTH - 1, -1)
            gone = np.cumsum(depth[:-1], dtype=np.int32) > 0
            begins = ends - expanded(row["sizes"])
            sums = np.cumsum(np.append(False, gone), dtype=np.int32)
            new = gone & ~np.append(False, gone[:-1])
            new[begins[begins < len(data)]] = gone[begins[begins < len(data)]]
            runs = np.cumsum(np.append(False, new), dtype=np.int32)
            n_removed = (sums[ends] - sums[begins]).astype(np.int64)
            left = data[~gone].tobytes()
            stops = np.cumsum(ends - begins - n_removed)
            kept = [left[a:b] for a, b in zip((stops - (ends - begins - n_removed)).tolist(), stops.tolist())]
            table = pa.ipc.open_stream(row["others"]).read_all()
            columns = {c: table[c] for c in table.column_names}
            columns |= {"n_bytes": ends - begins, "n_removed": n_removed, "n_spans": runs[ends] - runs[begins],
                        "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept]}
            if with_text:
                columns[text] = [k.decode(errors="ignore") for k in kept]
            out.append(pa.table([pa.chunked_array(columns[f.name]).cast(f.type) if isinstance(columns[f.name], pa.ChunkedArray) else pa.array(columns[f.name], f.type)
                                 for f in arrow], schema=arrow))
        return pa.concat_tables(out) if out else arrow.empty_table()

    return chunks.drop("n_bytes").groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(cut, schema)
