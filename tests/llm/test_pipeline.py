"""End-to-end tests that each pipeline stage is reflected in the output shards."""

import random

import corpus_pipeline
from balancete.distributed.scratch import new_scratch_path
from balancete.filesystem import Folder
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    replace_random_words,
    random_text,
    table,
    with_colliding_columns,
)


def write_corpus_dir(
    spark, corpus_dir, texts: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in texts
    ]
    docs_df = table(
        spark,
        rows,
        doc_id="int64",
        text="string",
        lang="string",
        source="string",
        n_chars="int64",
    )
    with_colliding_columns(docs_df, "score", "kept").write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, labels, doc_id="int64", quality="int32").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(spark, items, item_id="int64", text="string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_drops_spam_duplicates_and_leaks_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    item = random_text(rng, 25)
    clean_rows = [
        (doc_id, random_text(rng, 50_000 if doc_id == 9 else rng.randrange(150, 250)))
        for doc_id in range(40)
    ]
    spam_rows = [
        (doc_id, "SPAM!! " * rng.randrange(150, 250)) for doc_id in range(40, 60)
    ]
    injected_rows = [
        (60, clean_rows[0][1]),
        (61, replace_random_words(rng, clean_rows[1][1], 1)),
        (62, f"{random_text(rng, 150)} {item}"),
    ]
    texts = [
        *clean_rows,
        clean_rows[2],
        *spam_rows,
        *injected_rows,
        (63, None),
        (64, ""),
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(0, 60, 2)]
    result = corpus_pipeline.run(
        spark, write_corpus_dir(spark, tmp_path, texts, labels, [(0, item)])
    ).collect()

    assert {row.doc_id for row in result} == set(range(40))
    assert set(clean_rows) <= {(row.doc_id, row.text) for row in result}
    n_words = sum(len(text.split()) for _, text in clean_rows)
    assert abs(sum(len(row.text.split()) for row in result) - 1.5 * n_words) <= 0.5
    assert len({(row.shard, row.slot) for row in result}) == len(result)
    assert all(row.n_chars == len(row.text) and row.score == "mine" for row in result)
    assert_colliding_columns_preserved(result)


def test_handles_empty_corpus_and_cleans_up_intermediate_outputs(spark, tmp_path):
    scratch_dir = Folder(spark, new_scratch_path(spark, "unused").rpartition("/")[0])
    names_before = set(scratch_dir.names(""))
    assert (
        corpus_pipeline.run(
            spark, write_corpus_dir(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
    assert [
        name.partition("-")[0] for name in set(scratch_dir.names("")) - names_before
    ] == ["sharding"]
    assert (tmp_path / "documents.parquet").exists()
