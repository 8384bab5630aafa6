"""Document quality by perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model over four-byte grams. There is one for
each half of all texts, trained on the trusted ones of the other half, so that no text is rated
by a model that has seen it. Documents are dealt into blocks of bounded size. Each block names its
distinct grams; their counts in trusted text are summed and turned into probabilities in shards,
joined back to the blocks that need them, and give each document's bits per byte. Limits come from quantiles of each language and
are wider for short texts, whose bits per byte vary more by chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.common import saved, text_of
from roadflow.llm.kneser_ney import order_tables
from roadflow.llm.language_id import START
from roadflow.llm.texts import four_grams, text_chunks

BLOCK_BYTES = 16 << 20
# Text length at which chance and real differences between texts spread bits per byte equally.
CHANCE_BYTES = 2_000
GRAM_COUNTS = "block long, gram long, n0 int, n1 int"


def needed_grams(docs: pa.Table, trusted: pa.Table) -> pa.Table:
    """The distinct grams of a block's documents with their counts in trusted ones of each half."""
    if not docs.num_rows:
        return pa.table({name: pa.array([], kind) for name, kind in
                         (("block", pa.int64()), ("gram", pa.int64()), ("n0", pa.int32()), ("n1", pa.int32()))})
    good = np.isin(docs["doc_id"].to_numpy(), trusted["doc_id"].to_numpy())
    used = np.stack([good & (docs["half"].to_numpy() == half) for half in (0, 1)])
    text, grams, counts = docs["text"].combine_chunks(), [], []
    for i, j, data, ends in text_chunks(text):
        found, first = four_grams(data, ends)
        keys, place = np.unique(found, return_inverse=True)
        grams.append(keys)
        counts.append([np.bincount(place, np.repeat(half[i:j], np.diff(first)), len(keys)) for half in used])
    keys, place = np.unique(np.concatenate(grams), return_inverse=True)
    n0, n1 = (np.bincount(place, n, len(keys)).astype(np.int32) for n in np.concatenate(counts, 1))
    return pa.table({"block": np.full(len(keys), docs["block"][0].as_py()), "gram": keys.astype(np.int64), "n0": n0, "n1": n1})


def gram_bits(shard: pa.Table) -> pa.Table:
    """Bits of each gram of a shard for texts of either half, from counts in the other. Its grams share the byte before the last, so that a shard
    holds every shorter gram and context that theirs depend on."""
    order = np.argsort(shard["gram"].to_numpy())
    grams = shard["gram"].to_numpy()[order]
    counts = np.stack([shard[n].to_numpy()[order] for n in ("n1", "n0")], 1).astype(float)
    bits = -np.log2(order_tables(grams, counts, 4, lowest=2, modified=True)[0][1]).astype(np.float32)
    return pa.table({"gram": grams, "bits0": bits[:, 0], "bits1": bits[:, 1]})


def score_block(docs: pa.Table, model: pa.Table) -> pa.Table:
    """Length and bits per byte of a block's documents; null bits for those without text."""
    known = model["gram"].to_numpy()
    order = np.argsort(known)
    known, bits = known[order], np.stack([model[name].to_numpy()[order] for name in ("bits0", "bits1")])
    half, out, sizes = docs["half"].to_numpy(), [], []
    for i, j, data, ends in text_chunks(docs["text"].combine_chunks() if docs.num_rows else pa.array([], pa.string())):
        grams, first = four_grams(data, ends)
        own = bits[np.repeat(half[i:j], np.diff(first)), np.searchsorted(known, grams)]
        sums = np.r_[0, np.cumsum(own, dtype=float)]
        sizes.append(np.maximum(np.diff(first), 1))
        out.append((sums[first[1:]] - sums[first[:-1]]) / sizes[-1])
    bits, size = (np.concatenate(x) if x else np.zeros(0) for x in (out, sizes))
    return pa.table({"doc_id": docs["doc_id"], "lang": docs["lang"], "size": size.astype(np.int64),
                     "bits": pa.array(bits, mask=bits == 0)})


def document_bits(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id, lang, size, bits`` of ``doc_id, text, lang`` rows under a model of the ``trusted`` ids' texts."""
    size = docs.select(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id"), F.lit(-(-size // BLOCK_BYTES) or 1)).alias("block")
    half = F.pmod(F.xxhash64(text_of("text")), F.lit(2)).alias("half")  # equal texts share theirs
    placed = docs.select(block, "doc_id", F.concat(F.lit(START), text_of("text")).alias("text"), "lang", half).groupBy("block")
    needed = (placed.cogroup(trusted.select(block, "doc_id").groupBy("block"))
              .applyInArrow(needed_grams, GRAM_COUNTS).repartition("gram"))
    model = (needed.groupBy("gram").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
             .groupBy(F.shiftright("gram", 8).bitwiseAND(F.lit(255)).alias("shard"))
             .applyInArrow(gram_bits, "gram long, bits0 float, bits1 float"))
    wanted = needed.select("block", "gram").join(model, "gram")
    return placed.cogroup(wanted.groupBy("block")).applyInArrow(score_block, "doc_id long, lang string, size long, bits double")


def rate_quality(docs: DataFrame, labels: DataFrame, quantile: float = 0.997,
                 id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Rate every document by its perplexity under a model of trusted text.

    Trusted are documents whose label says quality 1 and not toxic. Returns ``doc_id, lang,
    perplexity, limit, accepted`` per input row; perplexity is per byte. Distances from the median
    of a language's trusted documents (in bits) are measured in the spread usual for a text's
    length; the limit is their ``quantile``, so about one clean document in 300 is rejected. Documents
    without text have no perplexity and are accepted, as are those of a language without trusted
    documents. Null is a language of its own.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    trusted = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select(F.col(id_col).cast("long").alias("doc_id")).distinct()
    scores = saved(document_bits(rows, trusted)).withColumn("spread", F.sqrt(1 + CHANCE_BYTES / F.col("size")))
    known = scores.join(trusted, "doc_id")
    middle = known.groupBy(F.col("lang").alias("of")).agg(F.percentile_approx("bits", F.lit(0.5)).alias("middle"))
    usual = (known.join(middle, F.col("lang").eqNullSafe(F.col("of"))).groupBy("of", "middle")
             .agg(F.percentile_approx((F.col("bits") - F.col("middle")) / F.col("spread"), F.lit(quantile)).alias("high")))
    return (scores.join(usual, F.col("lang").eqNullSafe(F.col("of")), "left")
            .withColumn("most", F.col("middle") + F.col("high") * F.col("spread"))
            .select("doc_id", "lang", F.pow(F.lit(2.0), "bits").alias("perplexity"), F.pow(F.lit(2.0), "most").alias("limit"),
                    F.coalesce(F.col("bits") <= F.col("most"), F.lit(True)).alias("accepted")))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with all their columns.

    Rows that share an id go together if one is rejected. Rows without an id stay.
    """
    rejected = rate_quality(docs, labels).where("not accepted").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti")
