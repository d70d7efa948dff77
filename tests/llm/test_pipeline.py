"""Each stage's output feeds the next. The low-quality documents are deliberately corrupted."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import documents, reference_token_ids, random_sentence
from tests.shop import make_df


def write_tables(spark, folder, rows, labels) -> str:
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_drops_low_quality_and_near_duplicate_documents_before_packing(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(14)
    clean = [(n, random_sentence(rng, 80), "a" if n < 50 else None) for n in range(200)]
    corrupted = [
        (n, random_sentence(rng, 80).upper().replace(" ", "!! "), "a")
        for n in range(200, 260)
    ]
    near_duplicates = [
        (300 + n, f"{text} More.", source) for n, text, source in clean[:30]
    ]
    rows = [
        *clean,
        *corrupted,
        *near_duplicates,
        clean[0],
        (400, None, "a"),
        (401, "", None),
    ]
    data_dir = write_tables(
        spark, tmp_path, rows, [(n, int(n < 200)) for n in range(0, 260, 2)]
    )
    stage_inputs = {}

    def capture_input(name, stage):
        return lambda spark, df, folder: stage(
            spark, stage_inputs.setdefault(name, df), folder
        )

    stages = [
        (name, capture_input(name, stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, data_dir).collect()

    assert all(df.dtypes == documents(spark, []).dtypes for df in stage_inputs.values())
    _, filtered_ids, deduplicated_ids, mixed_ids = (
        sorted(r.doc_id for r in df.collect()) for df in stage_inputs.values()
    )
    assert filtered_ids == [0, *range(200), *range(300, 330)]
    assert deduplicated_ids == list(range(200))
    assert (sum(n < 50 for n in mixed_ids), len(mixed_ids)) == (round(200 * 5 / 7), 200)
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        n: mixed_ids.count(n) * (len(reference_token_ids(clean[n][1])) + 1)
        for n in set(mixed_ids)
    }


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
