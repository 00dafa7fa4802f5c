"""Fill-in-the-middle training texts.

A text is cut into lines, two of the cuts between them are drawn, and its three
parts are written in another order, so that a model learns to fill a gap from
what stands on both sides:

* psm: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
* spm: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle;
* plain: the text as it is, where it is empty or NULL, holds one of the three
  marks, or is not drawn for reordering.

The draws are the first four 32-bit numbers of SHA-256 over ``seed:doc_id``, so
a document gets the same cuts in every run and rows that share a doc_id share
them; a NULL id counts as an empty string. Batches are reordered with
pyarrow.compute: all lines of a batch lie in one array with the number of their
text beside them. Only doc_id and text are read; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Text whose lines are held apart at once; a longer text is held alone.
SLICE_BYTES = 1 << 24


def line_count(text: Column) -> Column:
    """Lines of a text: each ends with a line feed or with the text."""
    ends = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    return (ends + F.when(text.endswith("\n") | (text == ""), 0).otherwise(1)).cast("bigint")


def _reordered(text: pa.Array, low: pa.Array, high: pa.Array, form: pa.Array) -> pa.StructArray:
    """Cuts texts before their lines number ``low`` and ``high`` (from 0) and joins the parts by ``form``."""
    parts = pc.split_pattern(text, "\n")
    parent = pc.list_parent_indices(parts).to_numpy()
    sizes = pc.list_value_length(parts).to_numpy()
    ordinal = np.arange(len(parent)) - (np.cumsum(sizes) - sizes)[parent]
    # What follows a text's last line feed has none; it is empty if the text ends there.
    feeds = pa.array(np.where(ordinal == sizes[parent] - 1, "", "\n"), pa.string())
    lines = pc.binary_join_element_wise(pc.list_flatten(parts), feeds, "")
    role = (ordinal >= low.to_numpy()[parent]).astype(np.int8) + (ordinal >= high.to_numpy()[parent])

    def part(k: int) -> pa.Array:
        own = role == k
        ends = np.cumsum(np.bincount(parent[own], minlength=len(text)))
        offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, lines.filter(pa.array(own))), "")

    prefix, middle, suffix = map(part, range(3))
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    return pa.StructArray.from_arrays(
        [pc.if_else(pc.equal(form, "psm"), psm, spm), pc.cast(pc.utf8_length(prefix), pa.int64()), pc.cast(pc.utf8_length(middle), pa.int64())],
        ["output", "prefix_chars", "middle_chars"])


def reordered(text: pa.Array, low: pa.Array, high: pa.Array, form: pa.Array) -> pa.Array:
    sizes = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(sizes // SLICE_BYTES)) + 1
    bounds = [0, *cuts.tolist(), len(text)]
    return pa.concat_arrays([_reordered(*[a.slice(i, j - i) for a in (text, low, high, form)]) for i, j in zip(bounds, bounds[1:])])


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, percent_spm: int = 50) -> DataFrame:
    """``docs`` (doc_id, text) -> doc_id, text, n_lines, form, output, prefix_chars and
    middle_chars (both NULL for plain texts). ``percent`` of the texts are reordered,
    ``percent_spm`` of these with the suffix first."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]
    text = F.col("text")
    whole = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE) | (drawn[2] % 100 >= percent)
    t = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    t = t.withColumns({"n_lines": line_count(text),
                       "form": F.when(whole, "plain").when(drawn[3] % 100 < percent_spm, "spm").otherwise("psm")})
    cuts = [d % (F.col("n_lines") + 1) for d in drawn[:2]]
    plain = F.col("form") == "plain"
    reorder = F.arrow_udf(reordered, "output string, prefix_chars bigint, middle_chars bigint")
    made = reorder(F.when(plain, "").otherwise(text), F.least(*cuts), F.greatest(*cuts), "form")
    t = t.withColumn("made", made)
    return t.select("doc_id", "text", "n_lines", "form", F.when(plain, text).otherwise(F.col("made.output")).alias("output"),
                    *[F.when(~plain, F.col(f"made.{c}")).alias(c) for c in ("prefix_chars", "middle_chars")])


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that a reordered one was made from."""
    parts = F.split(F.col(output), "|".join((PREFIX, SUFFIX, MIDDLE)))
    prefix, suffix = (F.when(F.col(form) == "psm", parts[i]).otherwise(parts[3 - i]) for i in (1, 2))
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(prefix, parts[3], suffix))
