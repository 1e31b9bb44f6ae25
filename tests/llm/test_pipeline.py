from collections import Counter

import pytest

import corpus_pipeline
from broadsheet.llm.frames import stored
from tests.llm import corpus, plain

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint"
ITEM = corpus.generate_text(40, 5000)


@pytest.fixture(scope="module")
def rows():
    # "blarg" is a made-up insult.
    texts = [
        (n, corpus.generate_text(150, n) + " blarg" * (n % 4 == 0)) for n in range(200)
    ]
    texts += [
        (201, texts[1][1]),
        (202, corpus.replace_random_words(texts[2][1], 1, 0)),
        (203, f"{corpus.generate_text(90, 203)} {ITEM}"),
    ]
    texts += corpus.make_edge_case_rows()
    return [
        (*row, [None, "a", "b"][n % 3], row[1] and len(row[1]) or 0)
        for n, row in enumerate(texts)
    ]


def write_tables(spark, data_dir, docs):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = docs.selectExpr("doc_id", "int(text LIKE '%blarg') AS toxic").filter(
        "doc_id BETWEEN 0 AND 150"
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    corpus.make_df(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path, rows):
    docs = corpus.with_clashing_columns(corpus.make_df(spark, rows, SCHEMA))
    write_tables(spark, tmp_path, docs)
    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        outputs[name] = docs.collect()
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")
        assert corpus.preserves_clashing_columns(outputs[name])

    ids = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    assert Counter(row[0] for row in rows) - ids["toxicity"] == Counter(
        range(0, 200, 4)
    )
    assert ids["toxicity"] - ids["near_dedup"] == Counter([201, 202, 901, 904, None])
    assert ids["near_dedup"] - ids["decontamination"] == Counter([203])
    n_words = {
        name: sum(len(plain.words(row.text)) for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    assert n_words["mixing"] == pytest.approx(n_words["decontamination"], abs=2)
    assert ids["mixing"].keys() < ids["decontamination"].keys()
    assert all(row.n_chars == len(row.text) for row in outputs["mixing"])
    assert ids["sharding"] == ids["mixing"] and len(
        {row[-2:] for row in outputs["sharding"]}
    ) == len(outputs["mixing"])


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    write_tables(spark, tmp_path, corpus.make_df(spark, [], SCHEMA))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.collect()) == (
        ["doc_id", "text", "source", "n_chars", "shard", "slot"],
        [],
    )
