"""Ready-made runs of the corpus operators over a folder with `documents.parquet` and `pages.parquet`."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, struct

from cohort_catalog.llm import (
    language_id,
    main_text,
    mixing,
    packing,
    quality,
    spotsigs,
    token_files,
    warc,
)
from cohort_catalog.llm.corpus import read_documents, read_pages
from cohort_catalog.llm.language_model import fit_language_model
from cohort_catalog.llm.line_dedup import dedup_lines
from cohort_catalog.llm.near_dedup import SimilarityConfig, find_near_duplicates
from cohort_catalog.llm.text import word_count
from cohort_catalog.llm.tokenizing import Vocabulary
from cohort_catalog.storage import resolve_output_folder


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, cycling source weights through 3, 1, 2."""
    documents = read_documents(spark, data_dir)
    sizes = documents.select("doc_id", "source", word_count("text").alias("size"))
    return mixing.plan_mix(
        sizes,
        mixing.assign_cyclic_weights(documents, (3, 1, 2)),
        total_share=1.5,
        max_epochs=2,
    ).usage()


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back and summarize the records."""
    folder = resolve_output_folder(spark, "warc", output_dir)
    now = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    warc.write_archives(
        warc.build_page_chunks(read_pages(spark, data_dir), captured_at=now), folder
    )
    return warc.summarize_page_records(warc.read_archives(folder))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its cleaned text, and whether it passes the quality filter."""
    return quality.clean_lines(read_documents(spark, data_dir))


def packed_token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as bit-packed token ids, then read it back and return each document's offset and checksum."""
    folder = resolve_output_folder(spark, "tokens", output_dir)
    token_files.write_token_files(
        read_documents(spark, data_dir), folder, Vocabulary.load("byte_bpe_50k.json")
    )
    return token_files.read_token_files(folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack document chunks into as few 2048-token sequences as can be found, and return each chunk's position."""
    chunks = packing.tokenize_and_chunk(
        read_documents(spark, data_dir), Vocabulary.load("word_bpe_49k.json")
    )
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")).pieces


def fused_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document (keyed by `doc_id`) and each page (keyed by `page_id`).

    Document labels are used only to train the text model, on a sample.
    """
    documents = read_documents(spark, data_dir)
    null_id = lit(None).cast("long")
    document_signals = language_id.extract_document_signals(
        documents, struct("doc_id", null_id.alias("page_id"))
    )
    page_signals = language_id.extract_page_signals(
        read_pages(spark, data_dir), struct(null_id.alias("doc_id"), "page_id")
    )
    predictions = language_id.identify_languages(
        document_signals.union(page_signals), fit_language_model(documents)
    )
    return predictions.select(
        "id.*", "language", "confidence", col("accepted").alias("kept"), "text_language"
    )


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SpotSigs fingerprint and its duplicate class at 80% similarity."""
    return spotsigs.cluster_by_signatures(read_documents(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line in the corpus."""
    return dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles at 85% similarity."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=3, percent=85)
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, excluding menus, ads, notices and comments."""
    pages = read_pages(spark, data_dir)
    model = main_text.fit_extractor(
        main_text.generate_synthetic_pages(spark).union(
            main_text.label_pages_from_markup(pages)
        )
    )
    return main_text.extract_main_text(pages, model)
