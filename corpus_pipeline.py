"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
return exactly the columns of the documents table; extra input columns are dropped. Every stage returns an
empty table for empty input, and texts of any length are processed without truncation.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from cohort_catalog.llm.corpus import DOCUMENT_COLUMNS, read_documents
from cohort_catalog.llm.frames import select_exact_columns
from cohort_catalog.llm.language_id import filter_identified_documents
from cohort_catalog.llm.language_model import fit_language_model
from cohort_catalog.llm.line_dedup import dedup_lines
from cohort_catalog.llm.mixing import assign_cyclic_weights, plan_mix
from cohort_catalog.llm.near_dedup import drop_near_duplicates
from cohort_catalog.llm.packing import tokenize_and_chunk, pack
from cohort_catalog.llm.stages import run_stages, read_stage_row_counts
from cohort_catalog.llm.text import has_word, word_count
from cohort_catalog.llm.tokenizing import Vocabulary
from cohort_catalog.session import build_session
from cohort_catalog.storage import Location, resolve_output_folder

RESULTS = "corpus"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is confidently identified and set `lang` to the prediction.

    The model is trained on the input's own labels. Documents whose text is null, empty or has no letters are
    dropped. A null `lang` is filled in. Null ids, null sources and duplicate rows are retained.
    """
    docs = select_exact_columns(docs, *DOCUMENT_COLUMNS)
    return filter_identified_documents(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and drop documents left with no words as a result.

    `n_chars` is recomputed. Null and empty texts are unchanged, and duplicate rows get identical output text.
    """
    cleaned = dedup_lines(select_exact_columns(docs, *DOCUMENT_COLUMNS))
    remaining = cleaned.filter(
        (col("n_exact_lines") + col("n_near_lines") == 0) | has_word(col("text"))
    )
    return remaining.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Exact duplicate rows also form a cluster. Null texts and texts with no words are not clustered and are retained.
    """
    return drop_near_duplicates(select_exact_columns(docs, *DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources with cyclic weights 3, 1, 2 and a budget of 150% of the input word count.

    A document appears once each time it is sampled, at most twice. The null source sorts last. Null texts and
    texts with no words are dropped. Duplicate rows and rows with null ids count as separate documents.
    """
    docs = select_exact_columns(docs, *DOCUMENT_COLUMNS)
    mix = plan_mix(
        docs.withColumn("size", word_count("text")),
        assign_cyclic_weights(docs, (3, 1, 2)),
        total_share=1.5,
    )
    return mix.whole_documents().drop("size")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the chunks, with their token `ids`, into sequences of at most 2048 tokens.

    A null text encodes to just the end-of-text token. Each copy of a duplicate row is packed separately.
    """
    return pack(tokenize_and_chunk(docs, Vocabulary.load("word_bpe_49k.json"))).pieces


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output as Parquet.

    Output is written to `<output_dir>/corpus/<stage>`, or by default to a new workspace under the shared folder.
    Rerunning with the same `output_dir` resumes after the last completed stage.
    """
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_stages(
        read_documents(spark, sf_dir),
        stages,
        resolve_output_folder(spark, RESULTS, output_dir),
    )


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print the number of rows after each stage as JSON."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="where to keep the result of each stage")
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohort_catalog").setLevel(logging.INFO)

    spark = build_session()
    run(spark, args.data_dir, args.output_dir)
    print(
        json.dumps(read_stage_row_counts(Location.of(spark, args.output_dir) / RESULTS))
    )


if __name__ == "__main__":
    main()
