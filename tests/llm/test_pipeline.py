"""Test each pipeline stage on a synthetic corpus with known edge cases."""

import json
from collections import Counter
from random import Random

from cohort_catalog.llm.corpus import DOCUMENT_COLUMNS
from cohort_catalog.operators.frames import local_table
from corpus_pipeline import STAGES, main, run
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    generate_prose,
    perturb_words,
    table,
    split_words,
)
from tests.support import assert_same_rows

FOOTER = "The same footer is printed below all of these pages."


def make_synthetic_corpus():
    rng = Random(14)
    clean_texts = [
        generate_prose(rng, rng.randint(150, 300), "aeinrst") for _ in range(60)
    ] + [generate_prose(rng, 9000, "aeinrst")]
    texts = {
        **dict(enumerate(clean_texts)),
        100: f"{generate_prose(rng, 80, 'aeinrst')}\n{FOOTER}",
        101: f"{generate_prose(rng, 80, 'aeinrst')}\n{FOOTER.replace('pages.', 'page')}",
        102: clean_texts[0],
        103: perturb_words(rng, clean_texts[1], 2),
        104: "1234 5678",
        105: None,
        106: "",
        107: generate_prose(rng, 90, "aeinrst"),
        None: generate_prose(rng, 70, "aeinrst"),
    }
    rows = [
        (doc_id, text, "en", rng.choice(["a", "a", "b", "c", None]), None)
        for doc_id, text in texts.items()
    ]
    return [
        *rows,
        rows[-2],
        (108, generate_prose(rng, 60, "aeinrst"), None, None, None),
    ]


def test_each_stage_transforms_corpus_and_preserves_clean_documents(spark):
    results = [make_synthetic_corpus()]
    for _, stage in STAGES:
        result_df = stage(spark, table(spark, results[-1], DOCUMENT_SCHEMA), "")
        assert (
            stage is STAGES[-1][1]
            or result_df.dtypes == local_table(spark, [], DOCUMENT_SCHEMA).dtypes
        )
        results.append(result_df.collect())
    input_ids, lang_filtered_ids, line_deduped_ids, doc_deduped_ids, mixed_ids = (
        Counter(row[0] for row in rows) for rows in results[:5]
    )

    assert set(input_ids - lang_filtered_ids) == {104, 105, 106} and {
        row.lang for row in results[1]
    } == {"en"}
    assert set(lang_filtered_ids - line_deduped_ids) == {102}
    original_texts = {row[0]: row[1] for row in results[0]}
    assert [
        row.doc_id for row in results[2] if row.text != original_texts[row.doc_id]
    ] == [101]
    assert all(row.n_chars == len(row.text) for row in results[2])
    assert line_deduped_ids - doc_deduped_ids == Counter([103, 107])

    n_words_before, n_words_mixed = (
        sum(len(split_words(row.text)) for row in rows) for rows in results[3:5]
    )
    assert set(results[4]) <= set(results[3]) and max(mixed_ids.values()) == 2
    assert 1.25 < n_words_mixed / n_words_before < 1.75
    assert_same_rows(
        [(chunk.doc_id,) for chunk in results[5] if chunk.piece == 0],
        list(zip(mixed_ids.elements())),
    )
    assert all(
        chunk.offset + chunk.length <= 2048 and len(chunk.ids) == 4 * chunk.length
        for chunk in results[5]
    )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path, capsys):
    local_table(spark, [], DOCUMENT_SCHEMA).select(*DOCUMENT_COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert run(spark, str(tmp_path)).collect() == []

    main([str(tmp_path), str(tmp_path / "results")])
    assert json.loads(capsys.readouterr().out) == {name: 0 for name, _ in STAGES}
