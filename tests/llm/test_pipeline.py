from collections import Counter
from itertools import accumulate

import corpus_pipeline
from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.llm.made_up import mutate_words, prose

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = prose(30, 99)


def write_tables(frame, folder, rows) -> str:
    frame(DOCUMENTS_SCHEMA, rows).write.parquet(f"{folder}/documents.parquet")
    frame("item_id long, text string", [(1, BENCHMARK_TEXT)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_drops_targeted_documents_and_keeps_clean_ones(
    spark, frame, tmp_path
):
    clean = [
        (doc_id, prose(200, doc_id), None, ["a", "b", None][doc_id % 3])
        for doc_id in range(30)
    ]
    low_quality = [(100, None), (101, "too short"), (102, "again and again " * 50)]
    duplicates = [
        (200, prose(200, 0)),
        (201, mutate_words(prose(200, 1), 2, 0)),
        clean[2],
    ]
    contaminated = [(300, f"{prose(200, 50)} {BENCHMARK_TEXT}")]
    folder = write_tables(
        frame, tmp_path, clean + low_quality + duplicates + contaminated
    )

    stage_dfs = []
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1] if stage_dfs else docs_df, folder).write.parquet(
            f"{folder}/{name}"
        )
        stage_dfs.append(spark.read.parquet(f"{folder}/{name}"))
    *filtered_dfs, mixed_df, tokens_df = stage_dfs

    assert all(df.schema == docs_df.schema for df in (*filtered_dfs, mixed_df))
    for df, expected_rows in zip(
        filtered_dfs, (clean + duplicates + contaminated, clean + contaminated, clean)
    ):
        assert collect_sorted_values(df, "doc_id") == sorted(
            row[0] for row in expected_rows
        )
    assert Counter(collect_sorted_values(mixed_df, "source")) == {
        "a": 20,
        "b": 17,
        None: 8,
    }
    offsets, doc_ids, lengths = zip(
        *collect_sorted_rows(tokens_df, "start", "doc_id", "n_tokens")
    )
    assert list(doc_ids) == collect_sorted_values(mixed_df, "doc_id")
    assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder)
    ) == collect_sorted_rows(tokens_df)


def test_returns_no_rows_when_all_documents_are_filtered_out(spark, frame, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(frame, tmp_path, [(1, "short")])
        ).collect()
        == []
    )
