"""Text features: unigram and bigram counts, a pruned TF-IDF vocabulary, and
sublinear, L2-normalised TF-IDF weights in long form or as sparse vectors.

Tokens are runs of two or more Unicode letters, digits or underscores of the
lower-cased text; bigrams join neighbouring tokens with a space, across any
dropped characters.  The vocabulary keeps terms with ``min_df <= df <= max_df
* n`` and then the ``max_terms`` with the largest total count (ties by term),
so its size is bounded by ``max_terms`` and it may be broadcast.  The weight is
``(1 + ln tf) * idf`` with ``idf = 1 + ln((1 + n) / (1 + df))``, normalised per
post; terms outside the vocabulary are ignored and a post without any known
term is a zero vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ordscale.functions.text import WORD_CLASS
from ordscale.operators import vectors
from ordscale.operators.ordering import top_rows

TOKEN_PATTERN = f"[{WORD_CLASS}]{{2,}}"
# Text whose terms one task counts.
TEXT_BYTES_PER_TASK = 4 << 20


def tokens(text: Column | str) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(t), F.lit(TOKEN_PATTERN), 0)


def bigrams(toks: Column) -> Column:
    nxt = F.slice(toks, 2, F.greatest(F.size(toks), F.lit(1)))
    pairs = F.zip_with(toks, nxt, lambda a, b: F.when(b.isNotNull(), F.concat(a, F.lit(" "), b)))
    return F.filter(pairs, lambda x: x.isNotNull())


def terms(text: Column | str, ngrams: tuple[int, int] = (1, 2)) -> Column:
    """All unigrams and/or bigrams of a text, in order, repeats kept."""
    toks = tokens(text)
    lo, hi = ngrams
    parts = []
    if lo <= 1 <= hi:
        parts.append(toks)
    if lo <= 2 <= hi:
        parts.append(bigrams(toks))
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def term_counts(corpus: DataFrame, id_col: str = "post_id", text_col: str = "text",
                ngrams: tuple[int, int] = (1, 2)) -> DataFrame:
    """(post_id, text_hash, term, tf) for every distinct term of every post.

    Two texts may share a post id, so a post is known by its id and text.
    The corpus is hash-partitioned by post id first, so counting per post and
    later per-post windows need no further shuffle of the (larger) term rows.
    Longer tables get more partitions, so that a task's terms fit in memory.
    """
    size = corpus.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = max(corpus.sparkSession.sparkContext.defaultParallelism, -(-size // TEXT_BYTES_PER_TASK))
    exploded = corpus.repartition(parts, id_col).select(
        id_col, F.xxhash64(text_col).alias("text_hash"), F.explode(terms(text_col, ngrams)).alias("term")
    )
    return exploded.groupBy(id_col, "text_hash", "term").agg(F.count(F.lit(1)).cast("int").alias("tf"))


def fit_vocabulary(counts: DataFrame, n_docs: int, min_df: int = 3, max_df: float = 0.95,
                   max_terms: int = 30_000) -> DataFrame:
    """term, term_id (rank in term order), df, total, idf over the given posts."""
    stats = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").cast("bigint").alias("total"))
    kept = stats.filter((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n_docs)))
    top = top_rows(kept, max_terms, "total", "term")
    idf = F.lit(1.0) + F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df")))
    # At most max_terms rows: a single ordered window over them is bounded.
    return top.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_id"),
        "df",
        "total",
        idf.alias("idf"),
    )


def tfidf_long(counts: DataFrame, vocab: DataFrame, id_col: str = "post_id") -> DataFrame:
    """(post_id, term, weight) over the vocabulary, L2-normalised per post."""
    j = counts.join(F.broadcast(vocab.select("term", "idf")), "term")
    raw = (F.lit(1.0) + F.log(F.col("tf").cast("double"))) * F.col("idf")
    w = j.withColumn("raw", raw)
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(id_col, "text_hash")))
    return w.select(id_col, "term", (F.col("raw") / norm).alias("weight"))


class Vocabulary:
    """A fitted vocabulary held on the driver (bounded by ``max_terms``)."""

    def __init__(self, terms_in_order: list[str], idf: np.ndarray):
        self.terms = terms_in_order
        self.idf = idf

    @classmethod
    def from_frame(cls, vocab: DataFrame) -> "Vocabulary":
        rows = vocab.select("term_id", "term", "idf").orderBy("term_id").collect()
        return cls([r["term"] for r in rows], np.array([r["idf"] for r in rows], dtype=float))

    @property
    def size(self) -> int:
        return len(self.terms)


def tfidf_vectors(df: DataFrame, vocab: Vocabulary, text_col: str = "text", out_col: str = "features",
                  ngrams: tuple[int, int] = (1, 2), sign_col: str | None = None,
                  extra: int = 0, extra_value: float = 1.0) -> DataFrame:
    """Append a sparse TF-IDF vector column, row-locally (no shuffle).

    Term counts come from ``CountVectorizerModel.from_vocabulary`` on the JVM;
    one pandas UDF applies the sublinear weighting, the IDF and the L2 norm to
    a whole Arrow batch at once.  With ``extra`` > 0, that many trailing slots are added, the first
    holding ``extra_value`` (a constant column for a penalised intercept), and
    a row's whole vector is multiplied by ``sign_col`` when given.
    """
    spark = df.sparkSession
    cv = CountVectorizerModel.from_vocabulary(vocab.terms, inputCol="_terms", outputCol="_tf")
    with_terms = df.withColumn("_terms", terms(text_col, ngrams))
    counted = cv.transform(with_terms) if vocab.size else with_terms.withColumn("_tf", F.lit(None))
    idf_b = spark.sparkContext.broadcast(vocab.idf)
    size = vocab.size + extra
    base = vocab.size

    @F.pandas_udf(VectorUDT())
    def reweight(tf: pd.DataFrame, sign: pd.Series) -> pd.DataFrame:
        idf = idf_b.value
        n = len(tf)
        if not isinstance(tf, pd.DataFrame):  # no vocabulary: every count vector is NULL
            tf = pd.DataFrame({"type": np.full(n, np.nan), "size": np.full(n, np.nan),
                               "indices": [None] * n, "values": [None] * n})
        ok, owner, idx, val = vectors.flatten(tf)
        w = (1.0 + np.log(val)) * idf[idx]
        norm = np.sqrt(np.bincount(owner, weights=w * w, minlength=n))
        w = w / norm[owner] if len(w) else w
        counts = np.bincount(owner, minlength=n)
        if extra:
            idx, w, counts = vectors.append_last(idx, w, counts, np.full(n, base), np.full(n, extra_value))
        flip = np.where(sign.to_numpy(dtype=float) < 0, -1.0, 1.0)
        return vectors.sparse_frame(size, idx, w * np.repeat(flip, counts), counts)

    sign = F.col(sign_col) if sign_col else F.lit(None).cast("double")
    return counted.withColumn(out_col, reweight(F.col("_tf"), sign)).drop("_terms", "_tf")


def top_terms_per_class(corpus: DataFrame, top: int = 10, text_col: str = "text") -> DataFrame:
    """Per label the ``top`` unigrams contained in most of its posts."""
    labelled = corpus.select("label", F.explode(F.array_distinct(tokens(text_col))).alias("term"))
    per = labelled.groupBy("label", "term").agg(F.count(F.lit(1)).alias("posts"))
    class_posts = corpus.groupBy("label").agg(F.count(F.lit(1)).alias("class_posts"))
    w = Window.partitionBy("label").orderBy(F.desc("posts"), F.asc("term"))
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(class_posts), "label").select(
        "label", "rank", "term", "posts", (F.col("posts") / F.col("class_posts")).alias("share")
    )


def hashing_encoder(dim: int = 24, seed: int = 0):
    """A deterministic stand-in sentence encoder: signed feature hashing of the
    tokens into ``dim`` values, L2-normalised.  It has no pretrained meaning and
    only serves as a batch encoder where no model weights are available."""
    import zlib

    def encode(texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), dim), dtype=np.float32)
        for i, t in enumerate(texts):
            for tok in (t or "").lower().split():
                h = zlib.crc32(f"{seed}:{tok}".encode())
                out[i, h % dim] += 1.0 if (h >> 16) & 1 else -1.0
            n = np.linalg.norm(out[i])
            if n > 0:
                out[i] /= n
        return out

    return encode


def embed_texts(df: DataFrame, encoder_factory, text_col: str = "text", out_col: str = "embedding",
                batch_size: int = 32) -> DataFrame:
    """Batch inference of a frozen encoder over a table.

    ``encoder_factory()`` runs once per Python worker (an iterator pandas UDF)
    and returns a function from a list of texts to an (n, d) array; texts are
    encoded ``batch_size`` at a time.  Empty texts get NULL.
    """

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = encoder_factory()
        for s in batches:
            texts = s.fillna("").tolist()
            vecs: list = [None] * len(texts)
            for start in range(0, len(texts), batch_size):
                chunk = texts[start : start + batch_size]
                arr = model(chunk)
                for i, t in enumerate(chunk):
                    vecs[start + i] = arr[i].astype(np.float32).tolist() if t else None
            yield pd.Series(vecs)

    return df.withColumn(out_col, encode(F.col(text_col)))
