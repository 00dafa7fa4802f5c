"""Probability of whole texts by a probabilistic suffix tree over words.

Words are runs of anything but ASCII white space, with A-Z lowered; a text ends
with one end token. The tree has two layers:

* Every word, and every two words in a row, that occur in training are a context of
  their own, however rare. What follows them is counted, and smoothed with what
  follows the next shorter context.
* Below these, contexts of up to three *symbols* serve for words not seen together in
  training. Words that hold at least 1/128 of the training tokens are symbols of their
  own; the others share 127 symbols by their last two bytes, which tell much about
  language and inflection, also for words never seen. Within a symbol, words have their
  share of its training tokens, half a token added to each and to an unknown word.

A text's probability is the mean of those that contexts of no, one and two words give
it: copied passages speak for long contexts, new ones for symbols, and a text loses no
more than the factor three to the best of these.

The contexts of symbols grow by a symbol at a time: one that holds at least 1/2048 of
the tokens is counted, and retained if what follows it diverges from what follows its
suffix by more than its parameters cost. Its distribution is smoothed with that of the
longest retained suffix. They fit into every task; the contexts of words do not, and
are counted where their hashes belong.

Tokens are counted and scored in chunks. A chunk sends each of its distinct words and
sequences of words once, by ranges of their hashes, to be counted over all chunks, and
gets the counts back. Long texts are cut at white space into parts that begin with the
last words of the part before.

A NULL text is empty: it has the end token only. Rows that repeat a doc_id, or have
none, are scored on their own. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampwise.llm.tables import stored

DEPTH = 3
SYMBOLS = 256
#: Symbols: the end token, words of their own, then classes of words by their last bytes.
END, OWN_WORDS, CLASSES = 0, 128, 127
STATES = 2048
#: Bytes hashed at once, and tokens whose distinct words are counted at once.
BLOCK_BYTES, CHUNK_TOKENS = 1 << 20, 5 << 17
#: Words in the longest context of words, and tokens' worth of the shorter context's distribution in that of a longer one.
WORD_DEPTH, PRIOR = 2, 4.0
#: Hashes are even: the lowest bit is free to mark what is learned. Those of sequences have 48 bits.
END_WORD, EVEN, SEQUENCE_SHIFT = 2, np.uint64(2**64 - 2), np.uint64(16)
#: Hashes that are counted in one group.
RANGE_KEYS = 1 << 20
SPACE = re.compile(rb"[ \t-\r]")
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
CHUNK = ("words binary, counts binary, forms binary, tokens binary, rows array<bigint>, doc_ids array<bigint>, learned array<boolean>, "
         "sizes array<int>, leads array<int>, n_words int, n_tokens int, n_learned bigint")
SENT = "chunk bigint, words_in_row int, hash_range int, size int, hashes binary, counts binary, forms binary"
#: Counts for each chunk; without a chunk, sums for each form and the counts of frequent words.
COUNTED = "chunk bigint, words_in_row int, hash_range int, size int, counts binary, form int, word bigint, n bigint, words bigint"
PIECE = "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base double, " + ", ".join(f"depth_{k} double" for k in range(WORD_DEPTH + 1))


@lru_cache(maxsize=4)
def _powers(factor: int, n: int) -> np.ndarray:
    powers = np.full(n, factor, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, 64-bit hash and form (class by the last two bytes) of each word in the bytes ``data``."""
    edges = np.diff(np.concatenate([[True], IS_SPACE[data], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges < 0), np.flatnonzero(edges > 0)
    values, size = data.astype(np.uint64) + np.uint64(1), max(BLOCK_BYTES * 2, len(data) + 1)
    found = []
    for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(factor, size)[: len(data)])])
        found.append((sums[ends] - sums[starts]) * _powers(pow(factor, -1, 1 << 64), size)[starts])
    hashes = (found[0] ^ (found[1] << np.uint64(32) | found[1] >> np.uint64(32))) & EVEN
    last = data[ends - 1].astype(np.int64)
    before = np.where(ends - starts > 1, data[ends - 2], 0)
    return starts, hashes.view(np.int64), ((last * 256 + before) * 40503 % 65521 % CLASSES).astype(np.int8)


def _parts(text: str | None) -> Iterator[tuple[bytes, int, bool]]:
    """Blocks of a text as (bytes, leading words that the block before has too, last)."""
    data, at, lead = (text or "").encode().translate(LOWER), 0, []
    while len(data) - at > BLOCK_BYTES and (cut := SPACE.search(data, at + BLOCK_BYTES)):
        block = data[at : cut.start()]
        yield b" ".join([*lead, block]), len(lead), False
        lead, at = block.split()[-DEPTH:], cut.end()
    yield b" ".join([*lead, data[at:]]), len(lead), True


def _packed(values: np.ndarray) -> bytes:
    """Numbers of 64 bits, compressed byte by byte: their high bytes are mostly zero."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=8 * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.uint64).ravel()


def _all_unpacked(rows: pa.Table, name: str) -> list[np.ndarray]:
    return [_unpacked(data, size) for data, size in zip(rows[name].to_pylist(), rows["size"].to_pylist())]


def _chunks(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Tokens of many texts, as numbers into the chunk's distinct words."""
    blocks: list[tuple] = []
    held: list[tuple] = []

    def hashed() -> None:
        """Turns the blocks into arrays of words, an end token after each text's last."""
        rows, doc_ids, learned, data, leads, last = zip(*blocks)
        offsets = np.cumsum([0, *[len(d) + 1 for d in data]])
        starts, words, forms = word_hashes(np.frombuffer(b" ".join(data), np.uint8))
        bounds, last = np.searchsorted(starts, offsets), np.array(last)
        held.append((np.insert(words, bounds[1:][last], END_WORD), np.insert(forms, bounds[1:][last], 0),
                     rows, doc_ids, learned, np.diff(bounds) + last, leads))
        blocks.clear()

    def chunk() -> pa.RecordBatch:
        tokens, forms, rows, doc_ids, learned, sizes, leads = (np.concatenate([np.asarray(x) if k != 3 else np.array(x, object) for x in part])
                                                               for k, part in enumerate(zip(*held)))
        held.clear()
        words, first, numbers = np.unique(tokens.view(np.uint64), return_index=True, return_inverse=True)
        within = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        counted = np.repeat(learned, sizes) & (within >= np.repeat(leads, sizes))
        counts = np.bincount(numbers[counted], minlength=len(words))
        columns = [_packed(np.diff(words, prepend=np.uint64(0))), _packed(counts), forms[first].tobytes(), _packed(numbers), rows, doc_ids, learned, sizes, leads,
                   len(words), len(tokens), int(counts.sum())]
        return pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(columns, schema)], schema=schema)

    row, size = TaskContext.get().partitionId() << 40, 0
    for batch in batches:
        for doc_id, learned, text in zip(*(c.to_pylist() for c in batch.columns)):
            for data, lead, last in _parts(text):
                blocks.append((row, doc_id, learned, data, lead, last))
                size += len(data)
                if size >= BLOCK_BYTES:
                    hashed()
                    size = 0
                    if sum(len(h[0]) for h in held) >= CHUNK_TOKENS:
                        yield chunk()
            row += 1
    if blocks:
        hashed()
    if held:
        yield chunk()


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value begins."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)])


class Chunk:
    """The tokens of a stored chunk."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        found = {name: row[name][0] for name in row.schema.names}
        n_words, n_tokens = found["n_words"].as_py(), found["n_tokens"].as_py()
        self.words = np.cumsum(_unpacked(found["words"].as_py(), n_words), dtype=np.uint64)
        self.forms = np.frombuffer(found["forms"].as_py(), np.int8)
        self.tokens = _unpacked(found["tokens"].as_py(), n_tokens).astype(np.int32)
        self.rows, self.doc_ids, self.learned = (found[name].values for name in ("rows", "doc_ids", "learned"))
        self.sizes, self.leads = (found[name].values.to_numpy() for name in ("sizes", "leads"))

    def places(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The piece of each token, its place there, and whether it is not just context."""
        piece = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        within = np.arange(len(piece), dtype=np.int32) - (np.cumsum(self.sizes, dtype=np.int32) - self.sizes)[piece]
        return piece, within, within >= self.leads[piece]

    def sequences(self, within: np.ndarray) -> Iterator[np.ndarray]:
        """Hashes of the two, three and more words that end with each token; 0 where a text has fewer."""
        mixed = (self.words ^ self.words >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)
        found = self.words[self.tokens]
        for k in range(1, WORD_DEPTH + 1):
            found[1:] = found[:-1]
            found ^= found >> np.uint64(29)
            found *= np.uint64(0x9E3779B97F4A7C15)
            found += mixed[self.tokens]
            found ^= found >> np.uint64(31)
            found *= np.uint64(0xBF58476D1CE4E5B9)
            found >>= SEQUENCE_SHIFT
            found <<= SEQUENCE_SHIFT
            found[within < k] = 0
            yield found

    def symbols(self, symbols: np.ndarray) -> list[bytes]:
        """Each piece as symbols, given those of the chunk's words, after ``DEPTH`` symbols of context."""
        data, pad = symbols[self.tokens].tobytes(), bytes([END]) * DEPTH
        return [pad[lead:] + data[end - size : end] for end, size, lead in zip(np.cumsum(self.sizes).tolist(), self.sizes.tolist(), self.leads.tolist())]


def _sent(batches: Iterable[pa.RecordBatch], ranges: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The distinct words and sequences of each chunk, by ranges of their hashes."""
    edges = np.arange(1, ranges, dtype=np.uint64) * np.uint64((2**64 - 1) // ranges)
    for row in (batch.slice(k, 1) for batch in batches for k in range(len(batch))):
        chunk = Chunk(row)
        piece, within, own = chunk.places()
        learned = own & chunk.learned.to_numpy(zero_copy_only=False)[piece]

        def rows(k: int, keys: np.ndarray, counts: np.ndarray, forms: np.ndarray | None = None) -> pa.RecordBatch:
            cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
            if k:
                keys = keys >> SEQUENCE_SHIFT
            made = [(row["chunk"][0].as_py(), k, part, end - start, _packed(np.diff(keys[start:end], prepend=np.uint64(0))), _packed(counts[start:end]),
                     forms[start:end].tobytes() if forms is not None else None) for part, (start, end) in enumerate(zip(cuts, cuts[1:])) if end > start]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), schema)], schema=schema)

        yield rows(0, chunk.words, _unpacked(row["counts"][0].as_py(), len(chunk.words)), chunk.forms)
        for k, keys in enumerate(chunk.sequences(within), 1):
            marked = keys | learned
            marked.sort()
            first = _firsts(marked & EVEN)
            yield rows(k, marked[first] & EVEN, np.add.reduceat(marked & np.uint64(1), first))


def _counted(sent: pa.Table, n: int, schema: pa.Schema) -> pa.Table:
    """Counts over all chunks for the hashes that each chunk sent, ``n`` being all learned tokens."""
    sizes = sent["size"].to_pylist()
    keys = np.concatenate([np.cumsum(k, dtype=np.uint64) for k in _all_unpacked(sent, "hashes")])
    order = np.argsort(keys)
    first = _firsts(keys[order])
    sums = np.add.reduceat(np.concatenate(_all_unpacked(sent, "counts"))[order], first)
    counts = np.empty_like(keys)
    counts[order] = np.repeat(sums, np.diff(first, append=len(keys)))
    ends = np.cumsum(sizes).tolist()
    rows = sent.select(["chunk", "words_in_row", "hash_range", "size"]).to_pylist()
    for row, end, size in zip(rows, ends, sizes):
        row["counts"] = _packed(counts[end - size : end])
    if not rows[0]["words_in_row"]:
        forms = np.frombuffer(b"".join(sent["forms"].to_pylist()), np.int8)[order[first]]
        words, sums = keys[order[first]].view(np.int64), sums.astype(np.int64)
        frequent = (words == END_WORD) | (sums > 0) & (sums * OWN_WORDS >= n)
        rows += [{"word": w, "form": f, "n": c} for w, f, c in zip(words[frequent].tolist(), forms[frequent].tolist(), sums[frequent].tolist())]
        for form in np.unique(forms).tolist():
            of_form = sums[(forms == form) & (words != END_WORD)]
            rows.append({"form": form, "n": int(of_form.sum()), "words": int((of_form > 0).sum())})
    return pa.Table.from_pylist(rows, schema)


@dataclass
class Vocabulary:
    """What the scores need to know of all training words together."""
    n: int
    distinct: int
    own: dict[int, int]  # word -> its count; symbols follow in this order
    class_tokens: np.ndarray
    class_words: np.ndarray

    def symbols(self, words: np.ndarray, forms: np.ndarray) -> np.ndarray:
        found = forms.astype(np.int64) + 1 + OWN_WORDS
        own = np.array([END_WORD, *self.own], np.int64)
        order = np.argsort(own)
        at = order[np.minimum(np.searchsorted(own, words, sorter=order), len(own) - 1)]
        return np.where(own[at] == words, at, found).astype(np.uint8)

    def symbol_weights(self, ends: int) -> np.ndarray:
        """Training tokens of each symbol, half a token added for each word it has, and for an unknown one."""
        w = np.zeros(SYMBOLS)
        w[: 1 + len(self.own)] = np.array([ends, *self.own.values()]) + 0.5
        w[1 + OWN_WORDS :] = self.class_tokens + 0.5 * (self.class_words + 1)
        return w


def vocabulary(counted: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """What the symbols need to know; what is collected is bounded by their number."""
    sums = counted.where(F.col("chunk").isNull() & F.col("word").isNull()).groupBy("form").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    forms = {r["form"]: r for r in sums.collect()}
    tokens, distinct = (np.array([forms[k][c] if k in forms else 0 for k in range(CLASSES)], np.int64) for c in ("n", "words"))
    own = counted.where(F.col("word").isNotNull()).select("word", "form", "n").orderBy("word").collect()
    ends = sum(r["n"] for r in own if r["word"] == END_WORD)
    own = [r for r in own if r["word"] != END_WORD]
    n = int(tokens.sum()) + ends
    known = Vocabulary(n, int(distinct.sum()) + (ends > 0), {r["word"]: r["n"] for r in own}, tokens, distinct)
    for r in own:
        tokens[r["form"]] -= r["n"]
        distinct[r["form"]] -= 1
    return known, known.symbol_weights(ends)


@dataclass
class SuffixTree:
    """For each length of context: the next symbol's log10 probabilities by context, and the
    longer contexts by (context, symbol before it). Context 0 stands for none."""
    log_p: list[np.ndarray]
    longer: list[np.ndarray] = field(default_factory=list)

    def contexts(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """The context of each symbol, for each length from 0."""
        at = np.ones(len(symbols), np.int32)
        yield at
        for k, longer in enumerate(self.longer, 1):
            at = longer[at, np.concatenate([symbols[:k], symbols[:-k]])[: len(symbols)]]
            yield at

    def score(self, symbols: np.ndarray) -> np.ndarray:
        found = np.zeros(len(symbols))
        for at, log_p in zip(self.contexts(symbols), self.log_p):
            found = np.where(at > 0, log_p[at, symbols], found)
        return found


def _slices(pieces: pa.Array) -> Iterator[pa.Array]:
    """The pieces in slices of about ``BLOCK_BYTES`` symbols, which bounds what is held for each symbol."""
    ends = np.cumsum(pc.binary_length(pieces).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // BLOCK_BYTES)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(pieces)]):
        yield pieces.slice(start, end - start)


def _joined(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of all pieces in a row, the piece of each, and which are not just context."""
    data = pieces.to_pylist()
    sizes = np.array([len(d) for d in data], np.int64)
    piece = np.repeat(np.arange(len(data)), sizes)
    return np.frombuffer(b"".join(data), np.uint8), piece, np.arange(len(piece)) - (np.cumsum(sizes) - sizes)[piece] >= DEPTH


def grow(pieces: DataFrame, weights: np.ndarray) -> SuffixTree:
    """Learns the tree from the symbols of the training texts."""
    root = weights / weights.sum()
    tree = SuffixTree([np.log10(np.maximum(np.tile(root, (2, 1)), 1e-300))])
    spread = {(): root}  # context, oldest symbol first -> distribution of the next symbol
    least = weights.sum() / STATES
    level = [(int(s),) for s in np.flatnonzero(weights >= least)]
    numbers = {(): 1}
    for _ in range(DEPTH):
        longer = np.zeros((len(tree.log_p[-1]), SYMBOLS), np.int32)
        level = [c for c in level if c[1:] in numbers]
        for k, c in enumerate(level, 1):
            longer[numbers[c[1:]], c[0]] = k
        numbers = {c: k for k, c in enumerate(level, 1)}
        tree.longer.append(longer)
        counts = _next_symbols(pieces, tree, len(level) + 1)
        log_p = np.zeros((len(level) + 1, SYMBOLS))
        made = {}
        for k, c in enumerate(level, 1):
            after, n, parent = counts[k], counts[k].sum(), spread[c[1:]]
            seen = after > 0
            divergence = (after[seen] * np.log(after[seen] / n / parent[seen])).sum()
            # Half a logarithm of the sample for each free parameter.
            retained = divergence > 0.5 * seen.sum() * np.log(max(n, 2))
            made[c] = (after + seen.sum() * parent) / (n + seen.sum()) if retained else parent
            log_p[k] = np.log10(np.maximum(made[c], 1e-300))
        tree.log_p.append(log_p)
        spread = made
        level = [(*c, int(s)) for k, c in enumerate(level, 1) for s in np.flatnonzero(counts[k] >= least)]
    return tree


def _next_symbols(pieces: DataFrame, tree: SuffixTree, states: int) -> np.ndarray:
    """How often each symbol follows each of the longest contexts of ``tree``."""
    sent = pieces.sparkSession.sparkContext.broadcast(tree)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(states * SYMBOLS, np.int64)
        for part in (part for batch in batches for part in _slices(batch.column(0))):
            symbols, _, own = _joined(part)
            *_, at = sent.value.contexts(symbols)
            total += np.bincount((at.astype(np.int64) * SYMBOLS + symbols)[own], minlength=len(total))
        total[:SYMBOLS] = 0
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"k": used, "n": total[used]})

    found = pieces.where("learned").select("symbols").mapInArrow(count, "k bigint, n bigint").groupBy("k").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(states * SYMBOLS)
    counts[found["k"].to_numpy()] = found["n"].to_numpy()
    return counts.reshape(states, SYMBOLS)


def _arrow_schema(df: DataFrame, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(df.sparkSession.createDataFrame([], ddl).schema)


def text_scores(docs: DataFrame, learned: Column) -> DataFrame:
    """``docs`` (doc_id, text) -> doc_id, n_tokens, n_known (tokens of words seen in training),
    train_tokens, base_score and score: the log10 probability of the text by word
    frequencies alone, and by the model. It learns from the rows where ``learned`` holds."""
    sc = docs.sparkSession.sparkContext
    schema, sent_schema, counted_schema, piece_schema = (_arrow_schema(docs, ddl) for ddl in (CHUNK, SENT, COUNTED, PIECE))
    texts = docs.select("doc_id", F.coalesce(learned, F.lit(False)).alias("learned"), "text")
    chunks = texts.mapInArrow(lambda batches: _chunks(batches, schema), CHUNK)
    chunks = stored(chunks.withColumn("chunk", F.monotonically_increasing_id()), "suffix-tree-chunks", large_rows=True)

    n, tokens = chunks.agg(F.sum("n_learned"), F.sum("n_tokens")).first()
    ranges = (tokens or 0) // RANGE_KEYS + 1
    sent = chunks.mapInArrow(lambda batches: _sent(batches, ranges, sent_schema), SENT)
    counted = sent.groupBy("words_in_row", "hash_range").applyInArrow(lambda rows: _counted(rows, n, counted_schema), COUNTED)
    counted = stored(counted, "suffix-tree-counts")
    known, weights = vocabulary(counted)
    shared = sc.broadcast((known, weights))

    def symbols(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (Chunk(batch.slice(k, 1)) for batch in batches for k in range(len(batch))):
            pieces = chunk.symbols(shared.value[0].symbols(chunk.words.view(np.int64), chunk.forms))
            yield pa.RecordBatch.from_pydict({"learned": chunk.learned, "symbols": pieces})

    tree = sc.broadcast(grow(chunks.mapInArrow(symbols, "learned boolean, symbols binary"), weights))

    def score(row: pa.Table, counts: pa.Table) -> pa.Table:
        """The sums of each piece of a chunk."""
        (known, weights), chunk = shared.value, Chunk(row)
        counts = counts.sort_by([("words_in_row", "ascending"), ("hash_range", "ascending")])
        counts = [np.concatenate(_all_unpacked(c, "counts")).astype(np.float64)
                  for c in (counts.filter(pc.equal(counts["words_in_row"], k)) for k in range(WORD_DEPTH + 1))]
        n, tokens = counts[0], chunk.tokens
        piece, within, own = chunk.places()
        symbols = known.symbols(chunk.words.view(np.int64), chunk.forms)
        base = np.log10((n + 0.5) / (known.n + 0.5 * (known.distinct + 1)))
        share = np.where(symbols > OWN_WORDS, (n + 0.5) / np.maximum(weights[symbols], 0.5), 1)
        p = np.ones(len(tokens))
        data, _, scored = _joined(pa.array(chunk.symbols(symbols), pa.binary()))
        p[own] = 10 ** tree.value.score(data)[scored] * share[tokens[own]]
        del data, scored

        def summed(values: np.ndarray) -> np.ndarray:
            return np.bincount(piece[own], values[own], len(chunk.sizes))

        by_depth, context = [summed(np.log10(p))], n[tokens]
        for k, keys in enumerate(chunk.sequences(within), 1):
            order = np.argsort(keys)
            first, found = _firsts(keys[order]), np.empty(len(keys))
            found[order] = np.repeat(counts[k], np.diff(first, append=len(keys)))
            before = np.concatenate([context[:1], context[:-1]])
            p = np.where(within >= k, (found + PRIOR * p) / (before + PRIOR), p)
            by_depth.append(summed(np.log10(p)))
            context = found
        found = [summed(v).astype(np.int64) for v in (np.ones(len(p)), n[tokens] > 0)]
        columns = [chunk.rows, chunk.doc_ids, *found, summed(base[tokens]), *by_depth]
        return pa.table([pa.array(v, f.type) if not isinstance(v, pa.Array) else v for v, f in zip(columns, piece_schema)], schema=piece_schema)

    back = counted.where(F.col("chunk").isNotNull()).select("chunk", "words_in_row", "hash_range", "size", "counts")
    pieces = chunks.drop("counts").groupBy("chunk").cogroup(back.groupBy("chunk")).applyInArrow(score, PIECE)
    depths = [f"depth_{k}" for k in range(WORD_DEPTH + 1)]
    whole = pieces.groupBy("row").agg(F.first("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", *depths)])
    best = F.greatest(*depths)
    mean = sum(F.pow(F.lit(10.0), F.col(c) - best) for c in depths) / len(depths)
    return whole.select("doc_id", "n_tokens", "n_known", F.lit(known.n).cast("bigint").alias("train_tokens"), F.col("base").alias("base_score"),
                        (best + F.log10(mean)).alias("score"))
