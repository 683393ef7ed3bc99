"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it left, as a stored table, and returns
documents again; the last returns where their tokens lie in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strandline.llm import line_quality, sequence_packing, simhash_neighbours, source_mix, toxicity_chain
from strandline.llm.tokens import default_tokenizer
from strandline.session import stage_table

MIN_QUALITY = 0.3
SEQUENCE_TOKENS = 2048


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose lines are good on the whole."""
    model = line_quality.train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return line_quality.add_quality(docs, model, "_quality").where(f"_quality >= {MIN_QUALITY}").drop("_quality")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the last model of the toxicity chain lets pass."""
    model = toxicity_chain.train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return toxicity_chain.add_toxicity(docs, model, "_toxicity").where("not _toxicity.is_toxic").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group linked by fingerprints that differ in at most 4 bits."""
    return simhash_neighbours.keep_one_per_group(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them: weights 5, 2, 1 in turn, 150 % of all words, two passes at most."""
    return source_mix.mixed_documents(docs, [5.0, 2.0, 1.0], share=1.5, max_epochs=2.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sequence and offset of every piece of every document."""
    pieces = stage_table(sequence_packing.encode_pieces(docs, default_tokenizer(), SEQUENCE_TOKENS), "token-pieces")
    return sequence_packing.pack(pieces, sequence_packing.Capacity(tokens=SEQUENCE_TOKENS))


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``, storing the table between each two."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, root), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, root)
