"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections apart gives other tokens than the model will see.  Here the whole text
is encoded once; each token's character span is then joined to the section spans, and a
token that crosses a border is allotted by a stated rule:

* ``start``: to the section in which it starts,
* ``share``: in proportion to its characters in each section.

Under either rule the counts of a document's sections add up to its tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strandline.llm.tokens import default_tokenizer, encoder

RULES = ("start", "share")


def allot(starts: np.ndarray, borders: np.ndarray, size: int, rule: str = "start") -> np.ndarray:
    """Tokens per section; ``starts`` and ``borders`` are ascending first characters, the latter from 0.

    Tokens that share a character (parts of one letter) count for where that letter is.
    """
    if rule == "start" or not len(starts):
        return np.diff(np.append(np.searchsorted(starts, borders), len(starts))).astype(float)
    ends = np.append(starts[1:], size)
    width = np.maximum(ends - starts, 1)
    # Tokens begun before a position, counting the one it falls into by its share.
    at = np.maximum(np.searchsorted(starts, borders, side="left") - 1, 0)
    inside = np.clip((borders - starts[at]) / width[at], 0, 1)
    before = np.where(borders > 0, at + inside, 0.0)
    return np.diff(np.append(before, float(len(starts))))


def attribute(docs: DataFrame, tokenizer: str, rule: str = "start", text: str = "text",
              borders: str = "borders") -> DataFrame:
    """Explode each row into its sections: ``section``, ``start``, ``chars``, ``tokens``.

    ``borders`` holds the first character of each section, ascending and from 0; the last
    section ends with the text.  All other columns are kept, the text and the borders are
    not.  Null and empty texts have one empty section without tokens.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    @F.pandas_udf("array<double>")
    def counts(texts, cuts):
        import pandas as pd

        starts = encoder(tokenizer).starts
        return pd.Series([allot(starts(t), np.asarray(c, np.int64), len(t or ""), rule)
                          for t, c in zip(texts, cuts)])

    kept = [c for c in docs.columns if c not in (text, borders, "section", "start", "chars", "tokens", "_sections")]
    size = F.coalesce(F.length(text), F.lit(0))
    ends = F.concat(F.slice(F.col(borders), F.lit(2), F.size(borders)), F.array(size))
    found = docs.withColumn("_tokens", counts(F.col(text), F.col(borders))).withColumn("_ends", ends)
    return (found.select(*kept, F.posexplode(F.arrays_zip(F.col(borders).alias("start"), F.col("_ends").alias("end"),
                                                          F.col("_tokens").alias("tokens"))).alias("section", "_s"))
            .select(*kept, "section", F.col("_s.start").cast("long").alias("start"),
                    (F.col("_s.end") - F.col("_s.start")).cast("long").alias("chars"), F.col("_s.tokens").alias("tokens")))


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def line_borders(texts):
    """First character of every line; a line feed belongs to the line that it ends."""
    import pandas as pd

    return pd.Series([np.cumsum([0, *(len(line) + 1 for line in (t or "").split("\n")[:-1])]) for t in texts])


def document_line_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every line of every document, as part of its whole encoding."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return attribute(docs.withColumn("borders", line_borders(F.col("text"))), tokenizer or default_tokenizer())
