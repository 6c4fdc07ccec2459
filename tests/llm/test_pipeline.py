"""Test the corpus pipeline end to end on synthetic documents with one defect each."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from matchledger.llm.queries import tokenizer_file
from tests.compare import assert_same_rows
from tests.llm.corpus import apply_random_edits, prose

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def make_data_folder(make, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        make(schema, tables.get(name, [])).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, make, tmp_path):
    rng = random.Random(16)
    clean = [prose(rng, 150) for _ in range(60)]
    question = prose(rng, 20)
    suffix = prose(rng, 150)
    junk = [prose(rng, 100).upper().replace(" ", "!! ") for _ in range(21)]
    toxic = [prose(rng, 100) + " rude insult" * 4 for _ in range(21)]
    duplicate_or_contaminated = [
        clean[0],
        apply_random_edits(rng, clean[1], 1),
        f"{prose(rng, 150)} {question}",
    ]
    secret_or_null = [f"token={'x' * 12} {suffix}", None]
    groups = {
        0: clean,
        100: junk,
        200: toxic,
        300: duplicate_or_contaminated,
        400: secret_or_null,
    }
    docs = [
        row for start_id, texts in groups.items() for row in enumerate(texts, start_id)
    ]
    labels = [
        (doc_id, doc_id // 100 != 1, doc_id // 100 == 2)
        for doc_id, _ in docs
        if doc_id % 100 < 20
    ]
    data_dir = make_data_folder(
        make,
        tmp_path,
        documents=[*docs, docs[2]],
        labels=[tuple(map(int, label)) for label in labels],
        benchmark=[(1, question)],
    )
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected_docs = [*enumerate(clean), (400, f"[SECRET] {suffix}"), (401, "")]
    expected = [(doc_id, tokenizer.encode(text).ids) for doc_id, text in expected_docs]
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "token_ids"), expected
    )


def test_stages_preserve_schema_on_empty_input(spark, make, tmp_path):
    data_dir = make_data_folder(make, tmp_path)
    docs = make(SCHEMAS["documents"])
    results = [stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
